"""The whole daily batch: every load in the order the tables depend on each other, then the reports.

A run takes all landed files up to its day that no successful run has taken. The run log is the record:
a load's single row says that it succeeded and names its files, so a load that stopped takes them again,
and every load can take files twice without changing its table.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwatch.functions.dates import as_date
from staffwatch.operators import employees, headcount, runlog
from staffwatch.operators import leave as leave_ops
from staffwatch.plans import daily
from staffwatch.session import fresh_dir
from staffwatch.sources.feeds import RUN_LOG, read_table
from staffwatch.sources.sinks import ensure_table, replace_table, write_batch

FIRST_RUN, NEXT_RUN = "2024-12-31", "2025-06-01"


@dataclass(frozen=True)
class Job:
    """A step of the batch; ``needs`` names steps that must not have failed."""

    dataset: str
    run: Callable[..., DataFrame]  # stores its table and returns it
    feed: str | None = None  # a load's feed; reports have none
    needs: tuple[str, ...] = ()
    from_scratch: bool = False  # built anew by every run, so each counts as a first load


def _employees(spark: SparkSession, warehouse: str, batch: DataFrame) -> DataFrame:
    write_batch(employees.employee_quarantine(batch), f"{warehouse}/employee_quarantine", daily.newest_day(batch))
    daily.store_employees(spark, warehouse, batch)
    return spark.read.parquet(f"{warehouse}/employees")


def _timeframes(spark: SparkSession, warehouse: str, batch: DataFrame) -> DataFrame:
    daily.store_timeframes(spark, warehouse, batch)
    return daily.read_history(spark, warehouse)


def _quota(spark: SparkSession, warehouse: str, batch: DataFrame) -> DataFrame:
    daily.store_quota(spark, warehouse, batch)
    return spark.read.parquet(f"{warehouse}/quota")


def _holidays(spark: SparkSession, warehouse: str, batch: DataFrame) -> DataFrame:
    daily.store_holidays(spark, warehouse, batch)
    return spark.read.parquet(f"{warehouse}/holidays")


def _leave(spark: SparkSession, warehouse: str, batch: DataFrame) -> DataFrame:
    daily.store_leave(spark, warehouse, batch)
    return daily.read_leave(spark, warehouse)


def _report(name: str, build: Callable[[SparkSession, str, str], DataFrame]) -> Callable[..., DataFrame]:
    def run(spark: SparkSession, warehouse: str, day) -> DataFrame:
        replace_table(build(spark, warehouse, day), f"{warehouse}/reports/{name}")
        return spark.read.parquet(f"{warehouse}/reports/{name}")

    return run


JOBS = (
    Job("leave_quota", _quota, "quota_feed"),
    Job("holiday", _holidays, "holiday_feed"),
    Job("employee", _employees, "emp_feed"),
    Job("timeframe", _timeframes, "timeframe_feed"),
    Job("leave", _leave, "leave_feed", ("leave_quota", "holiday")),
    Job("headcount_report", _report("active_emp_by_designation", lambda spark, w, day: headcount.active_by_designation(
        daily.read_history(spark, w))), needs=("timeframe",), from_scratch=True),
    Job("upcoming_leave_report", _report("upcoming_leave", lambda spark, w, day: leave_ops.upcoming_leave(
        daily.read_leave(spark, w), spark.read.parquet(f"{w}/holidays"), day)), needs=("holiday", "leave"), from_scratch=True),
    Job("quota_report", _report("quota_usage", lambda spark, w, day: leave_ops.quota_usage(
        daily.read_leave(spark, w), spark.read.parquet(f"{w}/quota"), day)), needs=("leave_quota", "leave")),
)


def new_files(feed: DataFrame, log: DataFrame, dataset: str, day) -> list[str]:
    """Files landed up to ``day`` that no successful run of the dataset names."""
    taken = log.where((F.col("dataset") == dataset) & (F.col("status") == runlog.SUCCESS)).select(
        F.explode(F.split("file_processed", ",")).alias("file_name"))
    landed = feed.where(F.col("landed_on") <= F.lit(as_date(day))).select("file_name").distinct()
    return sorted(r[0] for r in landed.join(taken, "file_name", "left_anti").collect())


def run_batch(spark: SparkSession, feeds: dict[str, DataFrame], warehouse: str, day, script_type: str,
              jobs: tuple[Job, ...] = JOBS) -> None:
    """Run every job for ``day``: a load when it has files, a report always.

    A failed job is logged; jobs that need it don't start, others do, and then the first error is
    raised. Running the batch again takes what is left.
    """
    warehouse, log_path = warehouse.rstrip("/"), f"{warehouse.rstrip('/')}/run_log"
    ensure_table(spark, log_path, RUN_LOG)
    failed: dict[str, Exception | None] = {}
    for job in jobs:
        if failed.keys() & set(job.needs):
            failed[job.dataset] = None
            continue
        files = new_files(feeds[job.feed], spark.read.parquet(log_path), job.dataset, day) if job.feed else []
        if job.feed and not files:
            continue
        try:
            kind = runlog.FIRST_LOAD if job.from_scratch else script_type
            with runlog.recorded_run(spark, log_path, job.dataset, "run_batch.py", kind, files) as run:
                # As many names as files landed since the last run, so the list is short.
                given = feeds[job.feed].where(F.col("file_name").isin(files)) if job.feed else day
                rows = job.run(spark, warehouse, given).count()
                run["details"] = json.dumps({"run_day": as_date(day).isoformat(), "rows_stored": rows})
        except Exception as error:
            failed[job.dataset] = error
    for error in failed.values():
        if error:
            raise error


def read_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """What the batch's runs logged: day, dataset, status, load type, files taken and rows stored."""
    log = spark.read.parquet(f"{warehouse.rstrip('/')}/run_log")
    detail = lambda name: F.get_json_object("details", f"$.{name}")
    return log.select(detail("run_day").cast("date").alias("run_day"), "dataset", "status", "script_type",
                      F.when(F.col("file_processed").isNull(), 0).otherwise(F.size(F.split("file_processed", ","))).cast("long").alias("files"),
                      detail("rows_stored").cast("long").alias("rows_stored"))


def daily_warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """The run log of a first load at the end of 2024 and an incremental one five months later."""
    warehouse = fresh_dir(spark, "warehouse")
    feeds = {job.feed: read_table(spark, root, job.feed) for job in JOBS if job.feed}
    run_batch(spark, feeds, warehouse, FIRST_RUN, runlog.FIRST_LOAD)
    run_batch(spark, feeds, warehouse, NEXT_RUN, runlog.INCREMENTAL)
    return read_runs(spark, warehouse)
