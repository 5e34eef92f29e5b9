import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from staffwatch.functions import keyed
from staffwatch.operators import strikes as ops
from staffwatch.operators import timeframes
from staffwatch.plans import messages, strikes, strikes_sql
from staffwatch.sources.feeds import read_table

JOBS = [
    ("ledger_seed", strikes_sql.LEDGER_SEED_SQL),
    ("strike_log", strikes_sql.STRIKE_LOG_SQL),
    ("strike_accrual", strikes_sql.STRIKE_ACCRUAL_SQL),
    ("strike_ledger_monthly", strikes_sql.STRIKE_LEDGER_MONTHLY_SQL),
    ("strike_ledger_rolling", strikes_sql.STRIKE_LEDGER_ROLLING_SQL),
    ("strike_deactivation", strikes_sql.STRIKE_DEACTIVATION_SQL),
    ("strike_count_timeline", strikes_sql.STRIKE_COUNT_TIMELINE_SQL),
    ("ledger_snapshot_daily", strikes_sql.LEDGER_SNAPSHOT_DAILY_SQL),
    ("salary_reconciliation", strikes_sql.SALARY_RECONCILIATION_SQL),
    ("salary_ledger_upkeep", strikes_sql.SALARY_LEDGER_UPKEEP_SQL),
    ("strike_count_view", strikes_sql.STRIKE_COUNT_VIEW_SQL),
    ("salary_view", strikes_sql.SALARY_VIEW_SQL),
    ("employee_profile", strikes_sql.EMPLOYEE_PROFILE_SQL),
    ("payroll_deduction_by_designation", strikes_sql.PAYROLL_DEDUCTION_BY_DESIGNATION_SQL),
    ("headcount_net_of_deactivation", strikes_sql.HEADCOUNT_NET_OF_DEACTIVATION_SQL),
    ("placeholder_senders", strikes_sql.PLACEHOLDER_SENDERS_SQL),
    ("payroll_register", strikes_sql.PAYROLL_REGISTER_SQL),
    ("strikes_by_designation_month", strikes_sql.STRIKES_BY_DESIGNATION_MONTH_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_sql(spark, tables, name, sql):
    assert_same(getattr(strikes, name)(spark, tables), duck(tables), sql)


def test_strikes_are_found_without_shuffling_words(spark, tables, low_broadcast_threshold):
    records, words = read_table(spark, tables, "message_feed"), messages.words(spark, tables)
    plan = ops.strikes_in(records, words)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_months_without_strikes_take_no_row(spark, tables):
    """The live count folds the months that have strikes, however many years lie between."""
    months = spark.createDataFrame([(1, 0, 12, 0), (1, 600, 2, 0), (2, 0, 9, 0), (2, 2, 3, 0), (2, 600, 2, 0),
                                    (3, 0, 3, 0), (3, 600, 2, 0)], "emp_id long, m long, n long, n_at_start long")
    counts = ops.monthly_counts_from_months(months, dt.datetime(2020, 2, 1, tzinfo=dt.timezone.utc))
    assert "Generate" not in counts._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in counts.collect()} == {(1, 14, "INACTIVE"), (2, 12, "INACTIVE"), (3, 1, "ACTIVE")}


def rows_per_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_large_histories_take_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 100)
    feed = spark.range(4000).selectExpr(
        "id AS emp_id", "'Clerk' AS designation", "1704067200L AS start_date", "CAST(NULL AS long) AS end_date",
        "1000L AS salary", "date'2024-01-01' AS landed_on", "'a.csv' AS file_name", "id AS seq")
    per_task = rows_per_task(timeframes.build_history(feed))
    assert sum(per_task) == 4000 and max(per_task) < 200


def test_many_strikes_take_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 100)
    strikes_df = spark.range(4000).selectExpr("0 AS msg_partition", "id AS msg_offset", "id % 400 AS emp_id",
                                              "timestamp_seconds(1704067200 + id * 60) AS strike_time")
    numbered = ops.number_strikes(strikes_df)
    per_task = rows_per_task(numbered)
    assert sum(per_task) == 4000 and max(per_task) < 250
    hits = ops.deactivations(numbered).collect()
    assert len(hits) == 400 and {r.strike_no for r in hits} == {10}
