import pytest

from oracle import assert_same, duck
from staffwatch.plans import leave, leave_sql

JOBS = [
    ("quota_load", leave_sql.QUOTA_LOAD_SQL),
    ("holiday_calendar_load", leave_sql.HOLIDAY_CALENDAR_LOAD_SQL),
    ("leave_load", leave_sql.LEAVE_LOAD_SQL),
    ("leave_quarantine", leave_sql.LEAVE_QUARANTINE_SQL),
    ("leave_touched_months", leave_sql.LEAVE_TOUCHED_MONTHS_SQL),
    ("leave_nonworking_requests", leave_sql.LEAVE_NONWORKING_REQUESTS_SQL),
    ("working_days_by_month", leave_sql.WORKING_DAYS_BY_MONTH_SQL),
    ("upcoming_leave_report", leave_sql.UPCOMING_LEAVE_REPORT_SQL),
    ("upcoming_leave_year_basis", leave_sql.UPCOMING_LEAVE_YEAR_BASIS_SQL),
    ("quota_usage_report", leave_sql.QUOTA_USAGE_REPORT_SQL),
    ("quota_breach_notices", leave_sql.QUOTA_BREACH_NOTICES_SQL),
    ("leave_balance", leave_sql.LEAVE_BALANCE_SQL),
    ("monthly_leave_summary", leave_sql.MONTHLY_LEAVE_SUMMARY_SQL),
    ("orphan_leave_requests", leave_sql.ORPHAN_LEAVE_REQUESTS_SQL),
    ("absence_spells", leave_sql.ABSENCE_SPELLS_SQL),
    ("daily_absence_by_designation", leave_sql.DAILY_ABSENCE_BY_DESIGNATION_SQL),
    ("leave_quota_notice_files", leave_sql.LEAVE_QUOTA_NOTICE_FILES_SQL),
    ("leave_status_variants", leave_sql.LEAVE_STATUS_VARIANTS_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_sql(spark, tables, name, sql):
    assert_same(getattr(leave, name)(spark, tables), duck(tables), sql)
