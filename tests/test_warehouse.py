"""The daily batch: tables equal full loads, failures hold back what needs them, calendars may come late."""

import datetime as dt
import os
import tempfile
from dataclasses import replace

import pytest
import pyspark.sql.functions as F
from oracle import assert_same, duck, rows_of_spark

from staffwatch.operators import employees, leave, timeframes
from staffwatch.plans import daily, warehouse, warehouse_sql
from staffwatch.sources.feeds import FEED_TABLES, read_table


def test_matches_sql(spark, tables):
    assert_same(warehouse.daily_warehouse_run(spark, tables), duck(tables), warehouse_sql.DAILY_WAREHOUSE_RUN_SQL)


def full_loads(feeds, day):
    f = {k: v.where(F.col("landed_on") <= day) for k, v in feeds.items()}
    holidays = leave.load_holidays(f["holiday_feed"])
    return {"employees": employees.load_employees(f["emp_feed"]).select("emp_name", "age", "emp_id"),
            "history": timeframes.build_history(f["timeframe_feed"]), "holidays": holidays.select("holiday_date", "reason", "holiday_year"),
            "quota": leave.load_quota(f["quota_feed"]).select("emp_id", "leave_quota", "landed_on", "quota_year"),
            "leave": leave.load_leave(f["leave_feed"], leave.holiday_dates(f["holiday_feed"]))}


def stored(spark, wh):
    tables = {name: spark.read.parquet(f"{wh}/{name}") for name in ("employees", "holidays", "quota")}
    return tables | {"history": daily.read_history(spark, wh), "leave": daily.read_leave(spark, wh)}


def test_tables_equal_full_loads_after_a_failure_and_a_rerun(spark):
    root, wh = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), tempfile.mkdtemp(prefix="wh-")
    feeds = {job.feed: read_table(spark, root, job.feed) for job in warehouse.JOBS if job.feed}

    def broken(*_):
        raise RuntimeError("no calendar today")

    jobs = tuple(replace(j, run=broken) if j.dataset == "holiday" else j for j in warehouse.JOBS)
    with pytest.raises(RuntimeError, match="no calendar"):
        warehouse.run_batch(spark, feeds, wh, "2024-06-30", "First Load", jobs)
    runs = {(r.dataset, r.status) for r in spark.read.parquet(f"{wh}/run_log").collect()}
    assert runs == {("leave_quota", "Success"), ("holiday", "Failed"), ("employee", "Success"), ("timeframe", "Success"),
                    ("headcount_report", "Success")}
    for day in ("2024-06-30", "2025-02-28", "2025-02-28"):
        warehouse.run_batch(spark, feeds, wh, day, "Incremental")
        got, want = stored(spark, wh), full_loads(feeds, day)
        for name in want:
            assert rows_of_spark(got[name].select(want[name].columns)) == rows_of_spark(want[name]), (day, name)
    last = spark.read.parquet(f"{wh}/run_log").orderBy(F.desc("run_id")).limit(3).collect()
    assert {r.dataset for r in last} == {"headcount_report", "upcoming_leave_report", "quota_report"}  # no file twice


def calendar(spark, *days):
    return spark.createDataFrame([("feast", d, dt.date(2024, 3, 1), "h.csv", k) for k, d in enumerate(days)], FEED_TABLES["holiday_feed"])
