"""Later files of a day win over earlier ones, and an unknown salary still seeds zeros."""

import calendar
import os

import pytest

from staffwatch.operators import leave, strikes
from staffwatch.sources.feeds import read_feed_csv

HEADER = "emp_id,leave_date,status\n"
ASKED = HEADER + "8,2024-03-12,ACTIVE\n9,2024-03-12,ACTIVE\n7,2024-03-12,ACTIVE\n"
CANCELLED = HEADER + "7,2024-03-12,CANCELLED\n"


def land(root, name, text, hour):
    folder = root / "2024-03-05"
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(text)
    at = calendar.timegm((2024, 3, 5, hour, 0, 0))
    os.utime(folder / name, (at, at))


@pytest.mark.parametrize("batches", [1, 2])
def test_a_cancellation_in_a_second_file_of_the_day_wins(spark, tmp_path, batches):
    holidays = spark.createDataFrame([], "holiday_date date")
    stored = spark.createDataFrame([], "emp_id long, leave_date date, status string, leave_year int, leave_month int, seq long")
    # As the jobs do, every batch reads the table that the one before it wrote.
    written = lambda df: spark.createDataFrame(df.collect(), df.schema)
    # The names sort against the order in which the files came.
    land(tmp_path, "b.csv", ASKED, 7)
    if batches == 2:
        stored = written(leave.upsert_leave(stored, read_feed_csv(spark, str(tmp_path / "*"), "leave"), holidays))
    land(tmp_path, "a.csv", CANCELLED, 9)
    for _ in range(2):  # a rerun changes nothing
        stored = written(leave.upsert_leave(stored, read_feed_csv(spark, str(tmp_path / "*"), "leave"), holidays))
        assert {r.emp_id: r.status for r in stored.collect()} == {7: "CANCELLED", 8: "ACTIVE", 9: "ACTIVE"}


def test_seed_of_an_unknown_salary_has_nine_zeros(spark):
    history = spark.createDataFrame(
        [(1, None, None, "Analyst", None, "ACTIVE")],
        "emp_id long, start_date date, end_date date, designation string, salary int, status string")
    row = strikes.seed_ledger(history).first()
    assert row.salary is None and [row[f"strike_{i}_salary"] for i in range(1, 10)] == [0] * 9
