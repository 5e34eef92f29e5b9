"""Leave quota, holiday calendar, leave requests and the leave reports.

A leave request counts only on a working day: Monday to Friday and not a listed holiday.
Later requests for the same employee and day (higher ``seq``) replace earlier ones, so a
cancellation wins over the request it cancels. Holidays are few per year, so the holiday
dates are a calendar-bounded side that is broadcast to the leave rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwatch.functions.dates import as_date, is_weekend, lit_date, weekdays_before, weekdays_between
from staffwatch.functions.keyed import calendar_broadcast, pick_first

LEAVE_COLUMNS = ["emp_id", "leave_date", "status", "leave_year", "leave_month"]


# --- holidays -----------------------------------------------------------------------------

def holiday_dates(holiday_feed: DataFrame) -> DataFrame:
    """Every distinct listed holiday date, weekend or not (one column, ``holiday_date``)."""
    return holiday_feed.where(F.col("holiday_date").isNotNull()).select("holiday_date").distinct()


def load_holidays(holiday_feed: DataFrame) -> DataFrame:
    """The holiday calendar: weekday holidays only, one row per date.

    The reason is the first-landed row's (lowest ``seq``), which may be null.
    """
    weekday = holiday_feed.where(F.col("holiday_date").isNotNull() & ~is_weekend("holiday_date"))
    picked = pick_first(weekday, ["holiday_date"], [F.col("seq")], ["reason"])
    return picked.select("holiday_date", F.year("holiday_date").alias("holiday_year"), "reason")


def weekday_holidays(holiday_feed: DataFrame) -> DataFrame:
    return holiday_dates(holiday_feed).where(~is_weekend("holiday_date"))


def holidays_between(holiday_feed: DataFrame, start, end) -> int | F.Column:
    """Scalar subquery: distinct weekday holidays in the inclusive range [start, end]."""
    hol = weekday_holidays(holiday_feed).where(
        F.col("holiday_date").between(lit_date(start), lit_date(end)))
    return hol.agg(F.count(F.lit(1))).scalar()


def working_days(holiday_feed: DataFrame, start, end) -> F.Column:
    """Scalar column: weekdays in [start, end] less the distinct weekday holidays in it."""
    weekdays = weekdays_between(lit_date(start), lit_date(end))
    return weekdays - holidays_between(holiday_feed, start, end)


def working_days_by_month(holiday_feed: DataFrame, first_month, last_month) -> DataFrame:
    """Working days of every month in [first_month, last_month].

    Holidays are counted per month and joined on the month — an equi-join against a table
    with one row per month — so no range join is needed.
    """
    spark = holiday_feed.sparkSession
    lo, hi = as_date(first_month), as_date(last_month)
    n_months = (hi.year - lo.year) * 12 + hi.month - lo.month + 1
    months = spark.range(n_months).select(
        F.add_months(lit_date(lo), F.col("id").cast("int")).alias("month_start"))
    per_month = (weekday_holidays(holiday_feed)
                 .groupBy(F.trunc("holiday_date", "month").alias("month_start"))
                 .agg(F.count(F.lit(1)).alias("holidays")))
    month_end = F.last_day("month_start")
    return (months.join(F.broadcast(per_month), "month_start", "left")
            .select("month_start",
                    (weekdays_between(F.col("month_start"), month_end)
                     - F.coalesce(F.col("holidays"), F.lit(0))).cast("int").alias("working_days")))


# --- quota --------------------------------------------------------------------------------

def load_quota(quota_feed: DataFrame) -> DataFrame:
    """One quota per (employee, year): the last row of the first landing day holding it.

    Later files never replace a stored pair. ``landed_on`` is the day the pair first landed,
    so a report can ask which quotas were known on a given day.
    """
    valid = quota_feed.where(F.col("emp_id").isNotNull() & F.col("quota_year").isNotNull())
    return pick_first(valid, ["emp_id", "quota_year"], [F.col("landed_on"), -F.col("seq")],
                      ["leave_quota", "landed_on"])


# --- leave requests -----------------------------------------------------------------------

def leave_quarantine(leave_feed: DataFrame) -> DataFrame:
    reason = F.when(F.col("emp_id").isNull(), "null_emp_id").otherwise("null_date")
    return (leave_feed.where(F.col("emp_id").isNull() | F.col("leave_date").isNull())
            .select("seq", "emp_id", "leave_date", reason.alias("reason")))


def working_requests(leave_feed: DataFrame, holidays: DataFrame) -> DataFrame:
    """Requests with an employee and a date that falls on a working day."""
    dates = calendar_broadcast(holidays.select(F.col("holiday_date").alias("leave_date")))
    return (leave_feed.where(F.col("emp_id").isNotNull() & F.col("leave_date").isNotNull()
                             & ~is_weekend("leave_date"))
            .join(dates, "leave_date", "left_anti"))


def _with_parts(df: DataFrame) -> DataFrame:
    return df.select("emp_id", "leave_date", "status",
                     F.year("leave_date").alias("leave_year"),
                     F.month("leave_date").alias("leave_month"))


def load_leave(leave_feed: DataFrame, holidays: DataFrame) -> DataFrame:
    """The leave table: the latest request per (employee, day) on working days.

    Weekend and holiday filtering is a property of the key, so it runs before the
    map-side-combined "latest seq" aggregate and shrinks the shuffle.
    """
    rows = working_requests(leave_feed, holidays)
    latest = pick_first(rows, ["emp_id", "leave_date"], [-F.col("seq")], ["status"])
    return _with_parts(latest)


def touched_months(leave_feed: DataFrame, holidays: DataFrame) -> DataFrame:
    """Year-month partitions each landing day's batch rewrites."""
    rows = working_requests(leave_feed, holidays)
    return rows.select("landed_on", F.year("leave_date").alias("leave_year"),
                       F.month("leave_date").alias("leave_month")).distinct()


def upsert_leave(stored: DataFrame, batch_feed: DataFrame, holidays: DataFrame) -> DataFrame:
    """New contents of the partitions a batch touches: stored rows there, replaced by key.

    ``stored`` carries ``seq`` so a replayed or late batch cannot override a newer request.
    Only the touched (year, month) partitions are read and returned, ready for a dynamic
    partition overwrite.
    """
    rows = working_requests(batch_feed, holidays)
    latest = pick_first(rows, ["emp_id", "leave_date"], [-F.col("seq")], ["status", "seq"])
    batch = latest.select(*LEAVE_COLUMNS[:3], "seq", F.year("leave_date").alias("leave_year"),
                          F.month("leave_date").alias("leave_month"))
    # One row per calendar month touched: bounded by the calendar, so broadcast; the
    # semi-join on partition columns also prunes the stored table's partitions at run time.
    parts = batch.select("leave_year", "leave_month").distinct()
    old = stored.join(F.broadcast(parts), ["leave_year", "leave_month"], "left_semi")
    both = old.select(batch.columns).unionByName(batch)
    merged = pick_first(both, ["emp_id", "leave_date"], [-F.col("seq")],
                        ["status", "seq", "leave_year", "leave_month"])
    return merged.select(*LEAVE_COLUMNS, "seq")


def nonworking_requests(leave_feed: DataFrame, holidays: DataFrame) -> DataFrame:
    """Requests on a weekend or a listed holiday; ids may be null."""
    dates = calendar_broadcast(holidays.select(F.col("holiday_date").alias("leave_date"),
                                               F.lit(True).alias("_holiday")))
    rows = leave_feed.where(F.col("leave_date").isNotNull()).join(dates, "leave_date", "left")
    kind = (F.when(is_weekend("leave_date"), F.lit("weekend"))
            .when(F.col("_holiday"), F.lit("holiday")))
    return (rows.select("seq", "emp_id", "leave_date", "status", kind.alias("kind"))
            .where(F.col("kind").isNotNull()))


# --- reports ------------------------------------------------------------------------------

def _active_between(leave: DataFrame, start, end) -> F.Column:
    return (F.col("status") == "ACTIVE") & F.col("leave_date").between(lit_date(start), lit_date(end))


def upcoming_leave(leave: DataFrame, holiday_feed: DataFrame, as_of, pct: int = 8,
                   basis: str = "remaining", only_exceeding: bool = False) -> DataFrame:
    """Active leave from ``as_of`` to 31 December, against pct% of the working days.

    ``basis='remaining'`` measures against the working days from ``as_of`` to year end and
    returns everyone with upcoming leave plus an ``exceeds`` flag; ``basis='year'`` measures
    against the whole year's working days. The threshold is compared in integers, so exactly
    pct% does not exceed.
    """
    day = as_date(as_of)
    year_end = dt.date(day.year, 12, 31)
    start = day if basis == "remaining" else dt.date(day.year, 1, 1)
    w = working_days(holiday_feed, start, year_end)
    counts = (leave.where(_active_between(leave, day, year_end))
              .groupBy("emp_id").agg(F.count(F.lit(1)).alias("upcoming_leaves")))
    over = F.col("upcoming_leaves") * F.lit(100) > F.lit(pct) * w
    if only_exceeding:
        return counts.where(over)
    return counts.select("emp_id", "upcoming_leaves",
                         F.when(over, F.lit("yes")).otherwise(F.lit("no")).alias("exceeds"))


def quota_usage(leave: DataFrame, quota: DataFrame, as_of, pct: int = 80) -> DataFrame:
    """Employees above pct% of this year's quota by ``as_of`` (strictly; zero quotas drop).

    Leave is aggregated per employee before the join, so the join sees one row per
    employee on each side.
    """
    day = as_date(as_of)
    availed = (leave.where(_active_between(leave, dt.date(day.year, 1, 1), day))
               .groupBy("emp_id").agg(F.count(F.lit(1)).alias("availed")))
    year_quota = quota.where(F.col("quota_year") == day.year).select("emp_id", "leave_quota")
    joined = availed.join(year_quota, "emp_id", "inner")
    return (joined.where((F.col("leave_quota") > 0)
                         & (F.col("availed") * F.lit(100) > F.lit(pct) * F.col("leave_quota")))
            .select("emp_id", (F.col("availed") / F.col("leave_quota") * F.lit(100.0))
                    .alias("percent")))


def quota_breaches_by_period(leave_feed: DataFrame, holidays: DataFrame, quota: DataFrame,
                             first_run, last_run, pct: int = 80) -> DataFrame:
    """Quota use at every monthly run day in [first_run, last_run], in one pass.

    A run on day R sees the leave table as loaded from files landed on or before R. A
    request row is the stored one for (employee, day) from its landing day until a later
    request for the key lands, so each active row is expanded to the run days inside that
    span, inside its own year and on or after its date — at most twelve — and counted.
    Quotas are those that had landed by R.
    """
    lo, hi = as_date(first_run), as_date(last_run)
    rows = working_requests(leave_feed, holidays)
    w = Window.partitionBy("emp_id", "leave_date").orderBy("seq")
    spans = rows.select("emp_id", "leave_date", "status", "landed_on",
                        F.lead("landed_on").over(w).alias("replaced_on"))
    active = spans.where(F.col("status") == "ACTIVE")
    first_ms = F.greatest(lit_date(lo), F.col("landed_on"), F.col("leave_date"))
    first_ms = F.add_months(F.trunc(F.date_sub(first_ms, 1), "month"), 1)
    # The last run day before the replacement landed (a run on that day already sees it).
    until = F.coalesce(F.col("replaced_on"), lit_date(hi + dt.timedelta(days=1)))
    last_ms = F.least(lit_date(hi), F.make_date(F.year("leave_date"), F.lit(12), F.lit(1)),
                      F.trunc(F.date_sub(until, 1), "month"))
    runs = F.when(first_ms <= last_ms, F.sequence(first_ms, last_ms, F.expr("INTERVAL 1 MONTH")))
    availed = (active.select("emp_id", F.explode(runs).alias("run_day"))
               .groupBy("run_day", "emp_id").agg(F.count(F.lit(1)).alias("availed")))
    q = quota.select("emp_id", F.col("quota_year"), "leave_quota",
                     F.col("landed_on").alias("quota_landed"))
    joined = availed.join(q, (availed.emp_id == q.emp_id)
                          & (F.year(availed.run_day) == q.quota_year), "inner") \
        .where(F.col("quota_landed") <= F.col("run_day")).drop(q.emp_id)
    return (joined.where((F.col("leave_quota") > 0)
                         & (F.col("availed") * F.lit(100) > F.lit(pct) * F.col("leave_quota")))
            .select("run_day", "emp_id", "leave_quota", "availed",
                    (F.col("availed") / F.col("leave_quota") * F.lit(100.0)).alias("percent")))


def notice_text(period: F.Column, emp_id: F.Column, percent: F.Column) -> F.Column:
    """One line for the manager; no mail is sent."""
    return F.concat(F.lit("Leave quota alert "), period, F.lit(": employee "),
                    emp_id.cast("string"), F.lit(" has used "),
                    F.round(percent, 2).cast("string"), F.lit("% of this year's leave quota"))


def quota_notices(breaches: DataFrame) -> DataFrame:
    period = F.date_format("run_day", "yyyy-MM")
    return breaches.select(period.alias("period"), "emp_id", "percent",
                           notice_text(period, F.col("emp_id"), F.col("percent")).alias("notice"))


def read_notices(spark: SparkSession, path: str) -> DataFrame:
    """Notices read back from their text files, one folder per period."""
    lines = spark.read.schema("value string, period string").text(path)
    emp_id = F.regexp_extract("value", r"employee (-?\d+)", 1).cast("long")
    return lines.select("period", emp_id.alias("emp_id"), F.col("value").alias("notice"))


def leave_balance(leave: DataFrame, quota: DataFrame, as_of) -> DataFrame:
    """This year's quota, leave taken up to ``as_of``, leave booked after it, and the rest."""
    day = as_date(as_of)
    year_start, year_end = dt.date(day.year, 1, 1), dt.date(day.year, 12, 31)
    used = (leave.where((F.col("status") == "ACTIVE")
                        & F.col("leave_date").between(lit_date(year_start), lit_date(year_end)))
            .groupBy("emp_id")
            .agg(F.count_if(F.col("leave_date") <= lit_date(day)).alias("availed"),
                 F.count_if(F.col("leave_date") > lit_date(day)).alias("booked")))
    q = quota.where(F.col("quota_year") == day.year).select("emp_id", "leave_quota")
    out = q.join(used, "emp_id", "left").select(
        "emp_id", "leave_quota",
        F.coalesce("availed", F.lit(0)).cast("long").alias("availed"),
        F.coalesce("booked", F.lit(0)).cast("long").alias("booked"))
    return out.withColumn("remaining", (F.col("leave_quota") - F.col("availed")
                                        - F.col("booked")).cast("long"))


def monthly_summary(leave: DataFrame) -> DataFrame:
    return (leave.groupBy("emp_id", "leave_year", "leave_month")
            .agg(F.count_if(F.col("status") == "ACTIVE").alias("active_days"),
                 F.count_if(F.col("status") == "CANCELLED").alias("cancelled_days")))


def orphan_leave(leave: DataFrame, employees: DataFrame) -> DataFrame:
    return (leave.join(employees.select("emp_id"), "emp_id", "left_anti")
            .select("emp_id", "leave_date", "status"))



def status_variants(leave_feed: DataFrame) -> DataFrame:
    """Leave request status texts other than exactly ACTIVE or CANCELLED.

    Such rows are loaded as given but count in no report; one row per distinct text (null
    included) with its rows, employees and first and last landing day, for fixing upstream.
    """
    odd = leave_feed.where(F.col("status").isNull() | ~F.col("status").isin("ACTIVE", "CANCELLED"))
    return odd.groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("emp_id").alias("employees"),
        F.min("landed_on").alias("first_landed"), F.max("landed_on").alias("last_landed"))


def absence_spells(leave: DataFrame, holidays: DataFrame) -> DataFrame:
    """Uninterrupted absences: active leave days with no working day between them.

    Working days are numbered across the calendar. Within a spell that number and the leave day's
    place among the employee's leave days grow alike, so their difference names the spell.
    """
    days = leave.where(F.col("status") == "ACTIVE").select("emp_id", "leave_date")
    # One row per calendar date, so one task can order them all.
    dates = (days.select("leave_date", F.lit(0).alias("_off"))
             .unionByName(holidays.where(~is_weekend("holiday_date"))
                          .select(F.col("holiday_date").alias("leave_date"), F.lit(1).alias("_off")))
             .groupBy("leave_date").agg(F.max("_off").alias("_off")))
    number = weekdays_before(F.col("leave_date")) - F.sum("_off").over(Window.orderBy("leave_date"))
    numbered = days.join(calendar_broadcast(dates.select("leave_date", number.alias("_no"))), "leave_date")
    place = F.row_number().over(Window.partitionBy("emp_id").orderBy("leave_date"))
    return (numbered.withColumn("_spell", F.col("_no") - place).groupBy("emp_id", "_spell")
            .agg(F.min("leave_date").alias("first_day"), F.max("leave_date").alias("last_day"),
                 F.count(F.lit(1)).alias("work_days"))
            .select("emp_id", "first_day", "last_day", "work_days",
                    (F.datediff("last_day", "first_day") + 1).cast("long").alias("calendar_days")))
