"""Employee, salary-history and headcount jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwatch.functions.dates import lit_date
from staffwatch.operators import employees, headcount, timeframes
from staffwatch.sources.feeds import read_table

FIRST_LOAD_DAY = "2024-01-01"
HEADCOUNT_DAY = "2025-01-01"
TREND_FIRST_MONTH, TREND_LAST_MONTH = "2024-01-01", "2025-06-01"
TENURE_AS_OF = "2025-07-01"
CHANGES_BEFORE, CHANGES_AFTER = "2024-12-31", "2025-01-31"


def timeframe_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "timeframe_feed")


def history(spark: SparkSession, root: str, landed_until=None) -> DataFrame:
    """The salary history built from every timeframe file landed on or before a day."""
    feed = timeframe_feed(spark, root)
    if landed_until is not None:
        feed = feed.where(F.col("landed_on") <= lit_date(landed_until))
    return timeframes.build_history(feed)


def employee_load(spark: SparkSession, root: str) -> DataFrame:
    return employees.load_employees(read_table(spark, root, "emp_feed"))


def employee_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return employees.employee_quarantine(read_table(spark, root, "emp_feed"))


def timeframe_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return timeframes.timeframe_quarantine(timeframe_feed(spark, root))


def timeframe_normalize(spark: SparkSession, root: str) -> DataFrame:
    return timeframes.normalize_day(timeframe_feed(spark, root), lit_date(FIRST_LOAD_DAY))


def timeframe_history_load(spark: SparkSession, root: str) -> DataFrame:
    return history(spark, root)


def timeframe_daily_batches(spark: SparkSession, root: str) -> DataFrame:
    """The stored salary history as it stood after every landing day."""
    return timeframes.history_versions(timeframe_feed(spark, root))


def timeframe_history_changes(spark: SparkSession, root: str) -> DataFrame:
    return timeframes.history_changes(history(spark, root, CHANGES_BEFORE),
                                      history(spark, root, CHANGES_AFTER))


def open_period_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return timeframes.open_period_conflicts(timeframe_feed(spark, root))


def salary_changes_extract(spark: SparkSession, root: str) -> DataFrame:
    return timeframes.salary_changes(timeframe_feed(spark, root))


def active_headcount_report(spark: SparkSession, root: str) -> DataFrame:
    return headcount.active_by_designation(history(spark, root))


def headcount_as_of(spark: SparkSession, root: str) -> DataFrame:
    return headcount.headcount_as_of(history(spark, root), HEADCOUNT_DAY)


def headcount_by_month(spark: SparkSession, root: str) -> DataFrame:
    return headcount.headcount_by_month(history(spark, root), TREND_FIRST_MONTH, TREND_LAST_MONTH)


def designation_tenure(spark: SparkSession, root: str) -> DataFrame:
    return headcount.designation_tenure(history(spark, root), TENURE_AS_OF)


def salary_raises(spark: SparkSession, root: str) -> DataFrame:
    return headcount.salary_raises(history(spark, root)).drop("designation")


def promotions_by_month(spark: SparkSession, root: str) -> DataFrame:
    return headcount.promotions_by_month(headcount.salary_raises(history(spark, root)))


def designation_variants(spark: SparkSession, root: str) -> DataFrame:
    return timeframes.designation_variants(timeframe_feed(spark, root))
