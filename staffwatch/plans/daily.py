"""Scheduled load and report jobs that write the warehouse tables.

A warehouse is a folder of Parquet tables. Each job reads one landing folder (one day's or
one year's CSV files), merges it into its table, writes only what changed, and records the
run — with its files and row count, or the error — in the run log. Loading the days one by
one gives the same tables as loading them all at once, and rerunning a day changes nothing.

| Table | Partitioned by | Write |
| --- | --- | --- |
| employees | – | append new employees |
| timeframe_picks | emp_bucket | rewrite touched buckets |
| salary_changes | batch_id (landing day) | replace the day |
| quota | quota_year | append new (employee, year) pairs |
| holidays | holiday_year | append new dates |
| leave | leave_year, leave_month | rewrite touched months |
| reports/<name> | – | overwrite |
| ledger_snapshot | snapshot_date | replace the day |
| salary_ledger | applied_on | replace the day |
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffwatch.functions.dates import as_date
from staffwatch.operators import employees, headcount, runlog, strikes
from staffwatch.operators import leave as leave_ops
from staffwatch.sources.feeds import EMP_CSV, read_feed_csv
from staffwatch.sources.sinks import (append_table, ensure_table, export_jdbc, replace_partitions,
                                      replace_table, write_text_by_period)
from staffwatch.streaming import loads

EMPLOYEE_TABLE = T.StructType(list(EMP_CSV.fields))
QUOTA_TABLE = T.StructType([T.StructField("emp_id", T.LongType()),
                            T.StructField("leave_quota", T.IntegerType()),
                            T.StructField("landed_on", T.DateType()),
                            T.StructField("quota_year", T.IntegerType())])
HOLIDAY_TABLE = T.StructType([T.StructField("holiday_date", T.DateType()),
                              T.StructField("reason", T.StringType()),
                              T.StructField("holiday_year", T.IntegerType())])

SALARY_LEDGER = T.StructType([T.StructField("emp_id", T.LongType()), T.StructField("designation", T.StringType()),
                              T.StructField("salary", T.LongType()), T.StructField("applied_on", T.DateType())])


def _path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def _landed(spark: SparkSession, landing: str, feed: str, run: dict) -> DataFrame:
    """The feed's landed rows; ``run`` gets the files that hold them, none on an empty day."""
    batch = read_feed_csv(spark, landing, feed)
    files = batch.select("file_name").distinct().orderBy("file_name").collect()
    run["file_processed"] = ",".join(r[0] for r in files) or None
    return batch


def _day_id(day) -> int:
    d = as_date(day)
    return d.year * 10000 + d.month * 100 + d.day


def newest_day(batch: DataFrame) -> int:
    """A batch's last landing day as a number, under which what belongs to the batch is kept."""
    return _day_id(batch.agg(F.max("landed_on")).first()[0])


def load_employee_day(spark: SparkSession, landing: str, warehouse: str, script_type: str) -> int:
    """Append the employees first seen in one landing folder; returns rows written."""
    with runlog.recorded_run(spark, _path(warehouse, "run_log"), "employee", "load_employees.py",
                             script_type) as run:
        batch = _landed(spark, landing, "emp", run)
        rows = store_employees(spark, warehouse, batch)
        run["details"] = f"rows written: {rows}"
    return rows


def store_employees(spark: SparkSession, warehouse: str, batch: DataFrame) -> int:
    """Append the employees that ``batch`` brings for the first time; returns their number."""
    path = _path(warehouse, "employees")
    ensure_table(spark, path, EMPLOYEE_TABLE)
    before = spark.read.parquet(path)
    append_table(employees.append_employees(before, batch).select("emp_name", "age", "emp_id"), path)
    return spark.read.parquet(path).count() - before.count()


def load_timeframe_day(spark: SparkSession, landing: str, warehouse: str, script_type: str) -> None:
    """Merge one day's salary-history files; export the day's salary changes."""
    with runlog.recorded_run(spark, _path(warehouse, "run_log"), "timeframe", "load_timeframes.py",
                             script_type) as run:
        batch = _landed(spark, landing, "timeframe", run)
        if run["file_processed"]:
            store_timeframes(spark, warehouse, batch)
        else:
            _ensure_timeframes(spark, warehouse)


def _ensure_timeframes(spark: SparkSession, warehouse: str) -> None:
    picks = loads.timeframe_paths(_path(warehouse, "timeframe"))["picks"]
    ensure_table(spark, picks, loads.PICKS_SCHEMA, {"emp_bucket": -1})


def store_timeframes(spark: SparkSession, warehouse: str, batch: DataFrame) -> None:
    """Merge salary-history rows into the stored history; keep their rejects and salary changes."""
    _ensure_timeframes(spark, warehouse)
    loads.timeframe_batch(_path(warehouse, "timeframe"))(batch, newest_day(batch))


def read_history(spark: SparkSession, warehouse: str) -> DataFrame:
    return loads.read_history(spark, _path(warehouse, "timeframe"))


def load_leave_day(spark: SparkSession, landing: str, warehouse: str, script_type: str) -> None:
    """Upsert one day's leave requests, rewriting only the touched year-month partitions."""
    _ensure_leave(spark, warehouse)
    with runlog.recorded_run(spark, _path(warehouse, "run_log"), "leave", "load_leave.py",
                             script_type) as run:
        batch = _landed(spark, landing, "leave", run)
        if run["file_processed"]:
            store_leave(spark, warehouse, batch)


def _ensure_leave(spark: SparkSession, warehouse: str) -> None:
    ensure_table(spark, loads.leave_paths(_path(warehouse, "leave_load"))["table"], loads.LEAVE_TABLE_SCHEMA,
                 {"leave_year": 0, "leave_month": 0})


def store_leave(spark: SparkSession, warehouse: str, batch: DataFrame) -> None:
    """Upsert leave requests on the working days of the stored calendar; keep their rejects."""
    _ensure_leave(spark, warehouse)
    holidays = spark.read.parquet(_path(warehouse, "holidays")).select("holiday_date")
    loads.leave_batch(holidays, _path(warehouse, "leave_load"))(batch, newest_day(batch))


def read_leave(spark: SparkSession, warehouse: str) -> DataFrame:
    return loads.read_leave(spark, _path(warehouse, "leave_load"))


def load_quota_year(spark: SparkSession, landing: str, warehouse: str, script_type: str) -> None:
    """Append the (employee, year) quotas a yearly file brings for the first time."""
    with runlog.recorded_run(spark, _path(warehouse, "run_log"), "quota", "load_quota.py",
                             script_type) as run:
        batch = _landed(spark, landing, "quota", run)
        store_quota(spark, warehouse, batch)


def store_quota(spark: SparkSession, warehouse: str, batch: DataFrame) -> None:
    """Append the (employee, year) quotas that ``batch`` brings for the first time."""
    path = _path(warehouse, "quota")
    ensure_table(spark, path, QUOTA_TABLE, {"quota_year": 0})
    stored = spark.read.parquet(path).select("emp_id", "quota_year")
    fresh = leave_ops.load_quota(batch).join(stored, ["emp_id", "quota_year"], "left_anti")
    append_table(fresh.select("emp_id", "leave_quota", "landed_on", "quota_year"), path, ["quota_year"])


def load_holiday_year(spark: SparkSession, landing: str, warehouse: str, script_type: str) -> None:
    """Append a year's weekday holidays not yet in the calendar; leave stored for them goes."""
    with runlog.recorded_run(spark, _path(warehouse, "run_log"), "holiday", "load_holidays.py",
                             script_type) as run:
        batch = _landed(spark, landing, "holiday", run)
        store_holidays(spark, warehouse, batch)


def store_holidays(spark: SparkSession, warehouse: str, batch: DataFrame) -> None:
    """Append the weekday holidays that ``batch`` brings, and drop leave that was stored for them.

    The leave goes first, so a stop in between is mended by a rerun, which finds the dates unknown.
    """
    path = _path(warehouse, "holidays")
    ensure_table(spark, path, HOLIDAY_TABLE, {"holiday_year": 0})
    _ensure_leave(spark, warehouse)
    stored = spark.read.parquet(path).select("holiday_date")
    fresh = leave_ops.load_holidays(batch).join(stored, "holiday_date", "left_anti")
    loads.retract_leave(spark, fresh, _path(warehouse, "leave_load"))
    append_table(fresh.select("holiday_date", "reason", "holiday_year"), path, ["holiday_year"])


def publish_daily_reports(spark: SparkSession, warehouse: str, as_of) -> None:
    """Overwrite the daily reports: active headcount and upcoming leave."""
    day = as_date(as_of)
    history = read_history(spark, warehouse)
    replace_table(headcount.active_by_designation(history), _path(warehouse, "reports/active_emp_by_designation"))
    holidays = spark.read.parquet(_path(warehouse, "holidays")).select("holiday_date")
    report = leave_ops.upcoming_leave(read_leave(spark, warehouse), holidays, day)
    replace_table(report, _path(warehouse, "reports/upcoming_leave"))


def publish_quota_notices(spark: SparkSession, warehouse: str, run_day) -> DataFrame:
    """The monthly quota report and its notices; a rerun rewrites the period, never adds."""
    day = as_date(run_day)
    leave = read_leave(spark, warehouse)
    quota = spark.read.parquet(_path(warehouse, "quota"))
    usage = leave_ops.quota_usage(leave, quota, day)
    replace_table(usage, _path(warehouse, "reports/quota_usage"))
    period = day.strftime("%Y-%m")
    notices = usage.select(F.lit(period).alias("period"), "emp_id", "percent",
                           leave_ops.notice_text(F.lit(period), F.col("emp_id"), F.col("percent"))
                           .alias("notice"))
    write_text_by_period(notices, _path(warehouse, "notices"), "period", "notice")
    return notices


def export_ledger_seed(spark: SparkSession, warehouse: str, jdbc_url: str | None = None,
                       jdbc_table: str = "emp_slry_strike_cnt") -> DataFrame:
    """Write the seed ledger (every active employee, full salary, no strikes) before the
    message stream starts: to the warehouse, and to a relational store when one is named."""
    seed = strikes.seed_ledger(read_history(spark, warehouse))
    replace_table(seed, _path(warehouse, "ledger_seed"))
    if jdbc_url:
        export_jdbc(seed, jdbc_url, jdbc_table, "overwrite")
    return spark.read.parquet(_path(warehouse, "ledger_seed"))


def snapshot_ledger(spark: SparkSession, warehouse: str, strike_log: DataFrame, at: dt.datetime) -> None:
    """Replace the snapshot partition of ``at``'s day with the ledger at that moment."""
    ledger = strikes.monthly_ledger(read_history(spark, warehouse), strike_log, at)
    replace_partitions(strikes.snapshot(ledger, at.date()), _path(warehouse, "ledger_snapshot"),
                       ["snapshot_date"])


def apply_salary_changes(spark: SparkSession, warehouse: str, strike_log: DataFrame, day, loaded_on=None) -> None:
    """Apply one landing day's salary changes to the stored ledger, keeping strikes.

    Refuses to run unless the latest salary-history load of ``loaded_on`` (the day itself by
    default) succeeded. The 07:00 snapshot is stored first. Each day's ledger is built from
    the one of the day before, never from itself, so a rerun applies no change twice. The
    first day starts from the exported seed ledger.
    """
    day = as_date(day)
    at = dt.datetime.combine(day, dt.time(7), dt.timezone.utc)
    path, log_path = _path(warehouse, "salary_ledger"), _path(warehouse, "run_log")
    ensure_table(spark, path, SALARY_LEDGER, {"applied_on": "1970-01-01"})
    with runlog.recorded_run(spark, log_path, "salary_ledger", "apply_salary_changes.py", runlog.INCREMENTAL):
        loads_of_day = runlog.status_on_date(spark.read.parquet(log_path), loaded_on or day)
        if loads_of_day.where((F.col("dataset") == "timeframe") & (F.col("status") == runlog.SUCCESS)).isEmpty():
            raise RuntimeError(f"no successful salary-history load on {loaded_on or day}")
        earlier = read_salary_ledger(spark, warehouse, day - dt.timedelta(days=1))
        if earlier.isEmpty():
            earlier = spark.read.parquet(_path(warehouse, "ledger_seed"))
        stored = earlier.select("emp_id", "designation", "salary", F.lit("ACTIVE").alias("status"))
        before = strikes.monthly_ledger(stored, strike_log, at)
        replace_partitions(strikes.snapshot(before, day), _path(warehouse, "ledger_snapshot"), ["snapshot_date"])
        changes = spark.read.parquet(loads.timeframe_paths(_path(warehouse, "timeframe"))["changes"])
        after = strikes.reconcile_salaries(before, changes.where(F.col("landed_on") == F.lit(day)))
        replace_partitions(after.select("emp_id", "designation", "salary", F.lit(day).alias("applied_on")),
                           path, ["applied_on"])


def read_salary_ledger(spark: SparkSession, warehouse: str, until) -> DataFrame:
    """Designation and salary per employee after the last changes applied on or before a day."""
    stored = spark.read.parquet(_path(warehouse, "salary_ledger")).where(F.col("applied_on") <= F.lit(as_date(until)))
    last = stored.agg(F.max("applied_on")).first()[0]
    return stored.where(F.col("applied_on") == F.lit(last)).drop("applied_on")
