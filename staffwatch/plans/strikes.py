"""Strike log and strike ledger jobs, and the reports that read the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwatch.functions.dates import lit_date
from staffwatch.operators import headcount
from staffwatch.operators import messages as message_ops
from staffwatch.operators import strikes as ops
from staffwatch.operators import timeframes
from staffwatch.plans import messages, workforce
from staffwatch.session import work_root
from staffwatch.sources.feeds import read_table

UTC = dt.timezone.utc
LEDGER_AS_OF = dt.datetime(2025, 7, 1, tzinfo=UTC)
SNAPSHOT_AT = dt.datetime(2025, 6, 30, 7, tzinfo=UTC)
RECONCILE_DAY = dt.date(2025, 1, 2)
RECONCILE_AT = dt.datetime(2025, 1, 2, 7, tzinfo=UTC)
TIMELINE_FIRST, TIMELINE_LAST = dt.datetime(2024, 2, 1, tzinfo=UTC), LEDGER_AS_OF
ROLLING_DAYS = 30


def strike_events(spark: SparkSession, root: str) -> DataFrame:
    """One strike per flagged message, written once to the shared checkpoint folder.

    Every ledger reads the strikes several times (members, counts, numbering); the
    checkpoint keeps message decoding to one pass and cuts the lineage, so a lost executor
    does not send the ledger back to the raw topic.
    """
    work_root(spark)
    records = message_ops.spread(read_table(spark, root, "message_feed"))
    return ops.strikes_in(records, messages.words(spark, root)).checkpoint()


def strikes(spark: SparkSession, root: str) -> DataFrame:
    """The numbered strike log."""
    return ops.number_strikes(strike_events(spark, root))


def monthly(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    return ops.monthly_ledger(workforce.history(spark, root), strike_events(spark, root), as_of)


def ledger_seed(spark: SparkSession, root: str) -> DataFrame:
    return ops.seed_ledger(workforce.history(spark, root))


def strike_log(spark: SparkSession, root: str) -> DataFrame:
    return strikes(spark, root)


def strike_accrual(spark: SparkSession, root: str) -> DataFrame:
    return ops.accrual_ledger(workforce.history(spark, root), strike_events(spark, root))


def strike_ledger_monthly(spark: SparkSession, root: str) -> DataFrame:
    return monthly(spark, root)


def strike_ledger_rolling(spark: SparkSession, root: str) -> DataFrame:
    return ops.rolling_ledger(workforce.history(spark, root), strike_events(spark, root),
                              LEDGER_AS_OF, ROLLING_DAYS)


def strike_deactivation(spark: SparkSession, root: str) -> DataFrame:
    return ops.deactivations(strikes(spark, root))


def strike_count_timeline(spark: SparkSession, root: str) -> DataFrame:
    return ops.count_timeline(strikes(spark, root), TIMELINE_FIRST, TIMELINE_LAST)


def ledger_snapshot_daily(spark: SparkSession, root: str) -> DataFrame:
    return ops.snapshot(monthly(spark, root, SNAPSHOT_AT), SNAPSHOT_AT.date())


def salary_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The 07:00 ledger of the day before applying that day's salary changes."""
    before_history = workforce.history(spark, root, RECONCILE_DAY - dt.timedelta(days=1))
    before = ops.monthly_ledger(before_history, strike_events(spark, root), RECONCILE_AT)
    changes = timeframes.salary_changes(workforce.timeframe_feed(spark, root)).where(
        F.col("landed_on") == lit_date(RECONCILE_DAY))
    return ops.reconcile_salaries(before, changes)


def salary_ledger_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """The stored ledger after every landing day's salary changes were applied to it once."""
    feed = workforce.timeframe_feed(spark, root)
    first = F.col("landed_on") == feed.agg(F.min("landed_on")).scalar()
    seed = ops.seed_ledger(timeframes.build_history(feed.where(first)))
    strikes_df = strike_events(spark, root)
    stored = ops.keep_up_salaries(seed, timeframes.salary_changes(feed.where(~first)), strikes_df)
    return ops.stored_ledger(stored, strikes_df, LEDGER_AS_OF)


def strike_count_view(spark: SparkSession, root: str) -> DataFrame:
    return monthly(spark, root).select("emp_id", "strike_cnt")


def salary_view(spark: SparkSession, root: str) -> DataFrame:
    return monthly(spark, root).select("emp_id", "designation", "salary", "active_salary")


def employee_profile(spark: SparkSession, root: str) -> DataFrame:
    """Employee table joined to the current salary and the strike ledger."""
    history = workforce.history(spark, root)
    emps = workforce.employee_load(spark, root)
    current = ops.active_salaries(history)
    ledger = ops.monthly_ledger(history, strike_events(spark, root), LEDGER_AS_OF).select(
        "emp_id", F.col("active_salary").alias("_active"), F.col("strike_cnt").alias("_cnt"),
        F.col("status").alias("_status"), F.lit(True).alias("_in_ledger"))
    j = emps.join(current, "emp_id", "left").join(ledger, "emp_id", "left")
    in_ledger = F.coalesce("_in_ledger", F.lit(False))
    return j.select(
        "emp_id", "emp_name", "age", "designation", "salary",
        F.when(in_ledger, F.col("_active")).otherwise(F.col("salary")).alias("active_salary"),
        F.when(in_ledger, F.col("_cnt")).otherwise(F.lit(0)).alias("strike_cnt"),
        F.when(in_ledger, F.col("_status")).otherwise(F.lit("ACTIVE")).alias("strike_status"))


def payroll_deduction_by_designation(spark: SparkSession, root: str) -> DataFrame:
    ledger = monthly(spark, root).where(F.col("salary").isNotNull())
    out = ledger.groupBy("designation").agg(
        F.count(F.lit(1)).alias("employees"), F.sum("salary").alias("base_total"),
        F.sum("active_salary").alias("active_total"),
        F.count_if(F.col("strike_cnt") > 0).alias("struck"))
    return out.select("designation", "employees", "base_total", "active_total",
                      (F.col("base_total") - F.col("active_total")).alias("deduction"), "struck")


def headcount_net_of_deactivation(spark: SparkSession, root: str) -> DataFrame:
    history = workforce.history(spark, root)
    report = headcount.active_by_designation(history)
    inactive = ops.monthly_ledger(history, strike_events(spark, root), LEDGER_AS_OF).where(
        F.col("status") == "INACTIVE").select("emp_id")
    deactivated = (ops.active_salaries(history).join(inactive, "emp_id", "left_semi")
                   .groupBy("designation").agg(F.count(F.lit(1)).alias("deactivated")))
    j = report.join(deactivated, report.designation.eqNullSafe(deactivated.designation), "left")
    d = F.coalesce(deactivated.deactivated, F.lit(0)).cast("long")
    return j.select(report.designation, report.no_of_active_emp, d.alias("deactivated"),
                    (report.no_of_active_emp - d).alias("net_active"))


def placeholder_senders(spark: SparkSession, root: str) -> DataFrame:
    active = ops.active_salaries(workforce.history(spark, root)).select("emp_id")
    per_sender = strike_events(spark, root).groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("strikes"), F.min("strike_time").alias("first_strike"),
        F.max("strike_time").alias("last_strike"))
    return per_sender.join(active, "emp_id", "left_anti")


def strikes_by_designation_month(spark: SparkSession, root: str) -> DataFrame:
    return ops.strikes_by_designation_month(workforce.history(spark, root), strike_events(spark, root))


def payroll_register(spark: SparkSession, root: str) -> DataFrame:
    return ops.payroll_register(workforce.history(spark, root), strikes(spark, root),
                                workforce.TREND_FIRST_MONTH, workforce.TREND_LAST_MONTH)
