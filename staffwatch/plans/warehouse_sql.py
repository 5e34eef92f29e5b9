"""DuckDB SQL that states what the daily batch logs."""

import re

from staffwatch.plans.leave_sql import HOLIDAY_CALENDAR_LOAD_SQL, LEAVE_LOAD_SQL, QUOTA_LOAD_SQL
from staffwatch.plans.workforce_sql import ACTIVE_HEADCOUNT_REPORT_SQL, EMPLOYEE_LOAD_SQL, TIMEFRAME_HISTORY_LOAD_SQL


def _run(day: str, after: str, script_type: str) -> str:
    """A run's rows: each table is built anew from all files landed up to its day."""
    count = lambda sql: "(SELECT count(*) FROM (" + re.sub(
        r"\b(\w+_feed)\b(?! AS)", rf"(SELECT * FROM \1 WHERE landed_on <= DATE '{day}')", sql) + "))"
    loads = [("employee", "emp_feed", EMPLOYEE_LOAD_SQL), ("timeframe", "timeframe_feed", TIMEFRAME_HISTORY_LOAD_SQL),
             ("leave_quota", "quota_feed", QUOTA_LOAD_SQL), ("holiday", "holiday_feed", HOLIDAY_CALENDAR_LOAD_SQL),
             ("leave", "leave_feed", LEAVE_LOAD_SQL)]
    upcoming = (f"SELECT DISTINCT emp_id FROM ({LEAVE_LOAD_SQL}) WHERE status = 'ACTIVE' "
                f"AND leave_date BETWEEN DATE '{day}' AND DATE '{day[:4]}-12-31'")
    usage = (f"SELECT l.emp_id FROM ({LEAVE_LOAD_SQL}) l JOIN ({QUOTA_LOAD_SQL}) q ON q.emp_id = l.emp_id "
             f"WHERE q.quota_year = {day[:4]} AND q.leave_quota > 0 AND status = 'ACTIVE' "
             f"AND leave_date BETWEEN DATE '{day[:4]}-01-01' AND DATE '{day}' "
             "GROUP BY l.emp_id, q.leave_quota HAVING count(*) * 100 > 80 * q.leave_quota")
    reports = [("headcount_report", "First Load", ACTIVE_HEADCOUNT_REPORT_SQL),
               ("upcoming_leave_report", "First Load", upcoming), ("quota_report", script_type, usage)]
    rows = [f"SELECT DATE '{day}' AS run_day, '{name}' AS dataset, 'Success' AS status, '{script_type}' AS script_type, "
            f"count(DISTINCT file_name) AS files, {count(sql)} AS rows_stored FROM {feed} "
            f"WHERE landed_on > DATE '{after}' AND landed_on <= DATE '{day}' HAVING count(*) > 0" for name, feed, sql in loads]
    rows += [f"SELECT DATE '{day}', '{name}', 'Success', '{kind}', 0, {count(sql)}" for name, kind, sql in reports]
    return " UNION ALL ".join(rows)


DAILY_WAREHOUSE_RUN_SQL = (_run("2024-12-31", "0001-01-01", "First Load") + " UNION ALL "
                           + _run("2025-06-01", "2024-12-31", "Incremental"))
