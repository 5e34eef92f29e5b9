import pytest

from oracle import assert_same, duck
from staffwatch.plans import workforce, workforce_sql

JOBS = [
    ("employee_load", workforce_sql.EMPLOYEE_LOAD_SQL),
    ("employee_quarantine", workforce_sql.EMPLOYEE_QUARANTINE_SQL),
    ("timeframe_quarantine", workforce_sql.TIMEFRAME_QUARANTINE_SQL),
    ("timeframe_normalize", workforce_sql.TIMEFRAME_NORMALIZE_SQL),
    ("timeframe_history_load", workforce_sql.TIMEFRAME_HISTORY_LOAD_SQL),
    ("timeframe_daily_batches", workforce_sql.TIMEFRAME_DAILY_BATCHES_SQL),
    ("timeframe_history_changes", workforce_sql.TIMEFRAME_HISTORY_CHANGES_SQL),
    ("open_period_conflicts", workforce_sql.OPEN_PERIOD_CONFLICTS_SQL),
    ("salary_changes_extract", workforce_sql.SALARY_CHANGES_EXTRACT_SQL),
    ("active_headcount_report", workforce_sql.ACTIVE_HEADCOUNT_REPORT_SQL),
    ("headcount_as_of", workforce_sql.HEADCOUNT_AS_OF_SQL),
    ("headcount_by_month", workforce_sql.HEADCOUNT_BY_MONTH_SQL),
    ("designation_tenure", workforce_sql.DESIGNATION_TENURE_SQL),
    ("salary_raises", workforce_sql.SALARY_RAISES_SQL),
    ("promotions_by_month", workforce_sql.PROMOTIONS_BY_MONTH_SQL),
    ("designation_variants", workforce_sql.DESIGNATION_VARIANTS_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_sql(spark, tables, name, sql):
    assert_same(getattr(workforce, name)(spark, tables), duck(tables), sql)
