"""Employee feed: the append-only employee table and its rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwatch.functions.keyed import pick_first


def employee_quarantine(feed: DataFrame) -> DataFrame:
    """Feed rows without a usable id (missing or unparsable in the landing file)."""
    return feed.where(F.col("emp_id").isNull()).select("seq", "landed_on", "file_name", "emp_name", "age")


def load_employees(feed: DataFrame) -> DataFrame:
    """One row per employee: the last row (highest ``seq``) of the first day it landed.

    Later deliveries never add or change an employee, so the result of loading days one by
    one equals loading them all at once, and replaying a day changes nothing.
    """
    valid = feed.where(F.col("emp_id").isNotNull())
    return pick_first(valid, ["emp_id"], [F.col("landed_on"), -F.col("seq")], ["emp_name", "age"])


def append_employees(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of a landing batch to append to the stored employee table: unknown ids only."""
    fresh = load_employees(batch)
    return fresh.join(stored.select("emp_id"), "emp_id", "left_anti")
