"""Headcount and career reports over the validity periods of the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwatch.functions.dates import is_weekend, lit_date


def active_by_designation(history: DataFrame) -> DataFrame:
    """Currently active employees per designation (exact text; null is its own group)."""
    return (history.where(F.col("status") == "ACTIVE")
            .groupBy("designation").agg(F.count(F.lit(1)).alias("no_of_active_emp")))


def _covers(day: F.Column) -> F.Column:
    """A half-open period [start, end) covers ``day``."""
    return (F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") > day))


def headcount_as_of(history: DataFrame, day) -> DataFrame:
    """Headcount per designation on one day from the validity periods."""
    return (history.where(_covers(lit_date(day)))
            .groupBy("designation").agg(F.count(F.lit(1)).alias("headcount")))


def at_month_starts(history: DataFrame, first_month, last_month) -> DataFrame:
    """The period in force of each employee at every month start in [first_month, last_month].

    Each period is expanded to the month starts it covers within the range — at most the
    number of months in the range; no join against a month table.
    """
    lo, hi = lit_date(first_month), lit_date(last_month)
    first_ms = F.greatest(lo, F.add_months(F.trunc(F.date_sub("start_date", 1), "month"), 1))
    # Last covered month start: on or before hi and strictly before end_date.
    last_ms = F.least(hi, F.trunc(F.coalesce(F.date_sub("end_date", 1), hi), "month"))
    months = F.when(first_ms <= last_ms,
                    F.sequence(first_ms, last_ms, F.expr("INTERVAL 1 MONTH")))
    return history.select(F.explode(months).alias("month_start"), "emp_id", "designation", "salary")


def headcount_by_month(history: DataFrame, first_month, last_month) -> DataFrame:
    """Headcount per designation at every month start in [first_month, last_month]."""
    return (at_month_starts(history, first_month, last_month)
            .groupBy("month_start", "designation").agg(F.count(F.lit(1)).alias("headcount")))


def daily_absence(history: DataFrame, leave: DataFrame, holidays: DataFrame, first_day, last_day) -> DataFrame:
    """Employees and absentees per working day and designation, in [first_day, last_day].

    Headcount is a running sum of arrivals less departures, so a period adds two rows however
    long it lasts, and a designation has one row a day. Leave counts for the designation held
    on its day, only while a period is in force. Days on which a designation has nobody are left out.
    """
    lo, hi = lit_date(first_day), lit_date(last_day)
    none = F.lit(0).cast("long")
    inside = history.where((F.col("start_date") <= hi) & (F.col("end_date").isNull() | (
        F.col("end_date") > F.greatest("start_date", lo))))
    step = F.array(F.struct(F.greatest("start_date", lo).alias("work_day"), F.lit(1).cast("long").alias("change")),
                   F.struct(F.col("end_date").alias("work_day"), F.lit(-1).cast("long").alias("change")))
    moves = inside.select("designation", F.inline(step)).where(F.col("work_day") <= hi)
    away = leave.where((F.col("status") == "ACTIVE") & F.col("leave_date").between(lo, hi)).select("emp_id", "leave_date")
    away = away.join(inside, "emp_id").where(_covers(F.col("leave_date")))
    days = inside.select("designation").distinct().select("designation", F.explode(F.sequence(lo, hi)).alias("work_day"))
    daily = (moves.select("designation", "work_day", "change", none.alias("away"))
             .unionAll(away.select("designation", "leave_date", none, F.lit(1).cast("long")))
             .unionAll(days.select("designation", "work_day", none, none))
             .groupBy("designation", "work_day").agg(F.sum("change").alias("change"), F.sum("away").alias("absent")))
    so_far = Window.partitionBy("designation").orderBy("work_day").rowsBetween(Window.unboundedPreceding, 0)
    out = daily.select("work_day", "designation", F.sum("change").over(so_far).alias("headcount"), "absent")
    return (out.where((F.col("headcount") > 0) & ~is_weekend("work_day"))
            .join(holidays.select(F.col("holiday_date").alias("work_day")), "work_day", "left_anti")
            .withColumn("absent_share", F.col("absent") / F.col("headcount")))


def designation_tenure(history: DataFrame, as_of) -> DataFrame:
    """Days and periods per (employee, designation); open periods run to ``as_of``."""
    end = F.coalesce(F.col("end_date"), lit_date(as_of))
    days = F.greatest(F.datediff(end, F.col("start_date")), F.lit(0)).cast("long")
    return (history.groupBy("emp_id", "designation")
            .agg(F.sum(days).alias("days"), F.count(F.lit(1)).alias("periods")))


def salary_raises(history: DataFrame) -> DataFrame:
    """Salary change and promotion at each step of every employee's history."""
    w = Window.partitionBy("emp_id").orderBy("start_date")
    prev_salary = F.lag("salary").over(w)
    prev_designation = F.lag("designation").over(w)
    has_prev = F.lag("start_date").over(w).isNotNull()
    out = history.select("emp_id", "start_date", "salary", "designation",
                         prev_salary.alias("prev_salary"),
                         prev_designation.alias("prev_designation"), has_prev.alias("_has_prev"))
    pct = F.when(F.col("prev_salary") != 0,
                 (F.col("salary") - F.col("prev_salary")).cast("double")
                 / F.col("prev_salary").cast("double") * F.lit(100.0))
    promoted = F.col("designation") != F.col("prev_designation")
    return out.where("_has_prev").select(
        "emp_id", "start_date", "prev_salary", "salary", pct.alias("raise_pct"),
        promoted.alias("promoted"), "designation")


def promotions_by_month(raises: DataFrame) -> DataFrame:
    return (raises.where(F.col("promoted"))
            .groupBy(F.trunc("start_date", "month").alias("month_start"), "designation")
            .agg(F.count(F.lit(1)).alias("promotions")))
