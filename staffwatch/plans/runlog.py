"""Run-log jobs: load scheduling decisions and operational summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from staffwatch.operators import runlog as ops
from staffwatch.plans import streams
from staffwatch.sources.feeds import read_table
from staffwatch.streaming import loads

STATUS_DAY = "2025-03-03"

LANDED_FEEDS = ["emp_feed", "timeframe_feed", "quota_feed", "holiday_feed", "leave_feed"]


def run_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_log")


def next_load_mode(spark: SparkSession, root: str) -> DataFrame:
    return ops.next_load_mode(run_log(spark, root))


def load_status_on_date(spark: SparkSession, root: str) -> DataFrame:
    return ops.status_on_date(run_log(spark, root), STATUS_DAY)


def run_failures_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    return ops.failures_by_dataset(run_log(spark, root))


def failed_run_recovery(spark: SparkSession, root: str) -> DataFrame:
    return ops.failed_run_recovery(run_log(spark, root))


def run_log_append(spark: SparkSession, root: str) -> DataFrame:
    """The run log and, after it, the runs that ingesting every landed file has just recorded."""
    out = streams.ingest_landed_files(spark, root)
    return run_log(spark, root).unionByName(loads.read_ingest_runs(spark, out))


def landed_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Files no successful run reports, and reported files that never landed."""
    landed = reduce(DataFrame.union, [read_table(spark, root, table).select("file_name")
                                      for table in LANDED_FEEDS])
    return ops.landed_file_audit(landed, run_log(spark, root))
