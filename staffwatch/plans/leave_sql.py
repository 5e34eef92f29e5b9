"""DuckDB SQL that states what the leave jobs return, by brute force where that is clearer."""

from staffwatch.plans.workforce_sql import EMPLOYEE_LOAD_SQL, VALID_PERIODS_CTE, history_cte

HOLIDAYS_CTE = """
hol AS (SELECT DISTINCT holiday_date FROM holiday_feed WHERE holiday_date IS NOT NULL)"""


def leave_cte(landed_until: str | None = None, name: str = "leave") -> str:
    cut = f"AND landed_on <= DATE '{landed_until}'" if landed_until else ""
    return f"""
{name} AS (
  SELECT emp_id, leave_date, status, CAST(year(leave_date) AS INTEGER) AS leave_year,
         CAST(month(leave_date) AS INTEGER) AS leave_month FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id, leave_date ORDER BY seq DESC) AS rn
    FROM leave_feed
    WHERE emp_id IS NOT NULL AND leave_date IS NOT NULL {cut}
      AND isodow(leave_date) <= 5
      AND leave_date NOT IN (SELECT holiday_date FROM hol))
  WHERE rn = 1
)"""


def quota_cte(landed_until: str | None = None, name: str = "quota") -> str:
    cut = f"AND landed_on <= DATE '{landed_until}'" if landed_until else ""
    return f"""
{name} AS (
  SELECT emp_id, quota_year, leave_quota, landed_on FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id, quota_year
                                 ORDER BY landed_on ASC, seq DESC) AS rn
    FROM quota_feed WHERE emp_id IS NOT NULL AND quota_year IS NOT NULL {cut})
  WHERE rn = 1
)"""


def working_days_sql(start: str, end: str) -> str:
    """Scalar SQL: weekdays in [start, end] less distinct weekday holidays, day by day."""
    return f"""(SELECT count(*) FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) g(d)
   WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM hol))"""


QUOTA_LOAD_SQL = "WITH " + quota_cte() + """
SELECT emp_id, quota_year, leave_quota FROM quota
"""

HOLIDAY_CALENDAR_LOAD_SQL = """
SELECT holiday_date, CAST(year(holiday_date) AS INTEGER) AS holiday_year, reason FROM (
  SELECT *, row_number() OVER (PARTITION BY holiday_date ORDER BY seq) AS rn
  FROM holiday_feed WHERE holiday_date IS NOT NULL AND isodow(holiday_date) <= 5)
WHERE rn = 1
"""

LEAVE_LOAD_SQL = "WITH " + HOLIDAYS_CTE + "," + leave_cte() + "\nSELECT * FROM leave"

LEAVE_QUARANTINE_SQL = """
SELECT seq, emp_id, leave_date,
       CASE WHEN emp_id IS NULL THEN 'null_emp_id' ELSE 'null_date' END AS reason
FROM leave_feed WHERE emp_id IS NULL OR leave_date IS NULL
"""

LEAVE_TOUCHED_MONTHS_SQL = "WITH " + HOLIDAYS_CTE + """
SELECT DISTINCT landed_on, CAST(year(leave_date) AS INTEGER) AS leave_year,
       CAST(month(leave_date) AS INTEGER) AS leave_month
FROM leave_feed
WHERE emp_id IS NOT NULL AND leave_date IS NOT NULL AND isodow(leave_date) <= 5
  AND leave_date NOT IN (SELECT holiday_date FROM hol)
"""

LEAVE_NONWORKING_REQUESTS_SQL = "WITH " + HOLIDAYS_CTE + """
SELECT seq, emp_id, leave_date, status,
       CASE WHEN isodow(leave_date) >= 6 THEN 'weekend' ELSE 'holiday' END AS kind
FROM leave_feed
WHERE leave_date IS NOT NULL
  AND (isodow(leave_date) >= 6 OR leave_date IN (SELECT holiday_date FROM hol))
"""

WORKING_DAYS_BY_MONTH_SQL = "WITH " + HOLIDAYS_CTE + """
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start,
       CAST(count(*) FILTER (WHERE isodow(d) <= 5
                             AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM hol))
            AS INTEGER) AS working_days
FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) g(d)
GROUP BY 1
"""

UPCOMING_LEAVE_REPORT_SQL = "WITH " + HOLIDAYS_CTE + "," + leave_cte("2024-07-01") + """
SELECT emp_id, count(*) AS upcoming_leaves,
       CASE WHEN count(*) * 100 > 8 * """ + working_days_sql("2024-07-01", "2024-12-31") + """
            THEN 'yes' ELSE 'no' END AS exceeds
FROM leave
WHERE status = 'ACTIVE' AND leave_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'
GROUP BY emp_id
"""

UPCOMING_LEAVE_YEAR_BASIS_SQL = "WITH " + HOLIDAYS_CTE + "," + leave_cte("2024-07-01") + """
SELECT emp_id, count(*) AS upcoming_leaves
FROM leave
WHERE status = 'ACTIVE' AND leave_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'
GROUP BY emp_id
HAVING count(*) * 100 > 8 * """ + working_days_sql("2024-01-01", "2024-12-31") + "\n"

QUOTA_USAGE_REPORT_SQL = ("WITH " + HOLIDAYS_CTE + "," + leave_cte("2025-06-01") + ","
                          + quota_cte("2025-06-01") + """
SELECT l.emp_id, l.availed / q.leave_quota * 100 AS percent
FROM (SELECT emp_id, count(*) AS availed FROM leave
      WHERE status = 'ACTIVE' AND leave_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-01'
      GROUP BY emp_id) l
JOIN quota q ON q.emp_id = l.emp_id AND q.quota_year = 2025
WHERE q.leave_quota > 0 AND l.availed * 100 > 80 * q.leave_quota
""")

# Brute force: rebuild the leave table and the quotas as of every run day.
QUOTA_BREACH_NOTICES_SQL = "WITH " + HOLIDAYS_CTE + """,
runs AS (SELECT CAST(r AS DATE) AS run_day
         FROM generate_series(DATE '2024-02-01', DATE '2025-06-01', INTERVAL 1 MONTH) g(r)),
leave_asof AS (
  SELECT run_day, emp_id, leave_date, status FROM (
    SELECT r.run_day, f.*, row_number() OVER (PARTITION BY r.run_day, f.emp_id, f.leave_date
                                             ORDER BY f.seq DESC) AS rn
    FROM runs r JOIN leave_feed f ON f.landed_on <= r.run_day
    WHERE f.emp_id IS NOT NULL AND f.leave_date IS NOT NULL AND isodow(f.leave_date) <= 5
      AND f.leave_date NOT IN (SELECT holiday_date FROM hol))
  WHERE rn = 1),
quota_asof AS (
  SELECT run_day, emp_id, quota_year, leave_quota FROM (
    SELECT r.run_day, q.*, row_number() OVER (PARTITION BY r.run_day, q.emp_id, q.quota_year
                                             ORDER BY q.landed_on ASC, q.seq DESC) AS rn
    FROM runs r JOIN quota_feed q ON q.landed_on <= r.run_day
    WHERE q.emp_id IS NOT NULL AND q.quota_year IS NOT NULL)
  WHERE rn = 1),
availed AS (
  SELECT run_day, emp_id, count(*) AS availed FROM leave_asof
  WHERE status = 'ACTIVE' AND leave_date BETWEEN make_date(year(run_day), 1, 1) AND run_day
  GROUP BY run_day, emp_id),
usage AS (
  SELECT a.run_day, a.emp_id, a.availed / q.leave_quota * 100 AS percent
  FROM availed a JOIN quota_asof q
    ON q.run_day = a.run_day AND q.emp_id = a.emp_id AND q.quota_year = year(a.run_day)
  WHERE q.leave_quota > 0 AND a.availed * 100 > 80 * q.leave_quota)
SELECT strftime(run_day, '%Y-%m') AS period, emp_id, percent,
       'Leave quota alert ' || strftime(run_day, '%Y-%m') || ': employee ' || CAST(emp_id AS VARCHAR)
       || ' has used ' || CAST(round(percent, 2) AS VARCHAR) || '% of this year''s leave quota'
       AS notice
FROM usage
"""

LEAVE_BALANCE_SQL = "WITH " + HOLIDAYS_CTE + "," + leave_cte() + "," + quota_cte() + """
SELECT q.emp_id, q.leave_quota,
       CAST(count(l.emp_id) FILTER (WHERE l.leave_date <= DATE '2025-06-30') AS BIGINT) AS availed,
       CAST(count(l.emp_id) FILTER (WHERE l.leave_date > DATE '2025-06-30') AS BIGINT) AS booked,
       q.leave_quota - count(l.emp_id) FILTER (WHERE l.leave_date <= DATE '2025-06-30')
                     - count(l.emp_id) FILTER (WHERE l.leave_date > DATE '2025-06-30') AS remaining
FROM quota q LEFT JOIN leave l
  ON l.emp_id = q.emp_id AND l.status = 'ACTIVE'
 AND l.leave_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
WHERE q.quota_year = 2025
GROUP BY q.emp_id, q.leave_quota
"""

MONTHLY_LEAVE_SUMMARY_SQL = "WITH " + HOLIDAYS_CTE + "," + leave_cte() + """
SELECT emp_id, leave_year, leave_month,
       count(*) FILTER (WHERE status = 'ACTIVE') AS active_days,
       count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled_days
FROM leave GROUP BY emp_id, leave_year, leave_month
"""

ORPHAN_LEAVE_REQUESTS_SQL = "WITH " + HOLIDAYS_CTE + "," + leave_cte() + """,
emp AS (""" + EMPLOYEE_LOAD_SQL + """)
SELECT emp_id, leave_date, status FROM leave WHERE emp_id NOT IN (SELECT emp_id FROM emp)
"""

LEAVE_STATUS_VARIANTS_SQL = """
SELECT status, count(*) AS rows, count(DISTINCT emp_id) AS employees,
       min(landed_on) AS first_landed, max(landed_on) AS last_landed
FROM leave_feed WHERE status IS NULL OR status NOT IN ('ACTIVE', 'CANCELLED')
GROUP BY status
"""

ABSENCE_SPELLS_SQL = "WITH " + HOLIDAYS_CTE + "," + leave_cte() + """,
cal AS (SELECT CAST(d AS DATE) AS d FROM (
          SELECT unnest(generate_series(min(leave_date), max(leave_date), INTERVAL 1 DAY)) AS d FROM leave)
        WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM hol)),
days AS (SELECT emp_id, leave_date, lag(leave_date) OVER (PARTITION BY emp_id ORDER BY leave_date) AS prev
         FROM leave WHERE status = 'ACTIVE'),
gaps AS (SELECT DISTINCT prev, leave_date FROM days WHERE prev IS NOT NULL),
breaks AS (SELECT DISTINCT g.prev, g.leave_date FROM gaps g JOIN cal ON d > g.prev AND d < g.leave_date),
marked AS (SELECT days.emp_id, days.leave_date, sum(CASE WHEN days.prev IS NULL OR b.prev IS NOT NULL THEN 1 ELSE 0 END)
             OVER (PARTITION BY days.emp_id ORDER BY days.leave_date) AS spell
           FROM days LEFT JOIN breaks b ON b.prev = days.prev AND b.leave_date = days.leave_date)
SELECT emp_id, min(leave_date) AS first_day, max(leave_date) AS last_day, count(*) AS work_days,
       max(leave_date) - min(leave_date) + 1 AS calendar_days
FROM marked GROUP BY emp_id, spell"""

LEAVE_QUOTA_NOTICE_FILES_SQL = f"SELECT period, emp_id, notice FROM ({QUOTA_BREACH_NOTICES_SQL})"

DAILY_ABSENCE_BY_DESIGNATION_SQL = ("WITH " + HOLIDAYS_CTE + "," + leave_cte() + "," + VALID_PERIODS_CTE + ","
                                    + history_cte() + """,
days AS (
  SELECT CAST(d AS DATE) AS work_day
  FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) g(d)
  WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM hol)
)
SELECT work_day, h.designation, count(*) AS headcount, count(l.emp_id) AS absent,
       count(l.emp_id) / count(*) AS absent_share
FROM days JOIN history h ON h.start_date <= work_day AND (h.end_date IS NULL OR h.end_date > work_day)
LEFT JOIN leave l ON l.emp_id = h.emp_id AND l.leave_date = work_day AND l.status = 'ACTIVE'
GROUP BY work_day, h.designation
""")
