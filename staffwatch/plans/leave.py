"""Leave quota, holiday calendar, leave table and leave report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwatch.functions.dates import lit_date
from staffwatch.operators import headcount
from staffwatch.operators import leave as ops
from staffwatch.plans.workforce import employee_load, history
from staffwatch.session import fresh_dir
from staffwatch.sources.feeds import read_table
from staffwatch.sources.sinks import write_text_by_period

UPCOMING_AS_OF = "2024-07-01"
QUOTA_REPORT_AS_OF = "2025-06-01"
NOTICE_FIRST_RUN, NOTICE_LAST_RUN = "2024-02-01", "2025-06-01"
BALANCE_AS_OF = "2025-06-30"
CALENDAR_FIRST_MONTH, CALENDAR_LAST_MONTH = "2024-01-01", "2025-12-01"
COVER_FIRST_DAY, COVER_LAST_DAY = "2024-01-01", "2025-12-31"


def _feeds(spark: SparkSession, root: str, landed_until=None):
    leave_feed = read_table(spark, root, "leave_feed")
    if landed_until is not None:
        leave_feed = leave_feed.where(F.col("landed_on") <= lit_date(landed_until))
    holiday_feed = read_table(spark, root, "holiday_feed")
    return leave_feed, holiday_feed


def leave_table(spark: SparkSession, root: str, landed_until=None) -> DataFrame:
    leave_feed, holiday_feed = _feeds(spark, root, landed_until)
    return ops.load_leave(leave_feed, ops.holiday_dates(holiday_feed))


def quota_table(spark: SparkSession, root: str, landed_until=None) -> DataFrame:
    feed = read_table(spark, root, "quota_feed")
    if landed_until is not None:
        feed = feed.where(F.col("landed_on") <= lit_date(landed_until))
    return ops.load_quota(feed)


def quota_load(spark: SparkSession, root: str) -> DataFrame:
    return quota_table(spark, root).drop("landed_on")


def holiday_calendar_load(spark: SparkSession, root: str) -> DataFrame:
    return ops.load_holidays(read_table(spark, root, "holiday_feed"))


def leave_load(spark: SparkSession, root: str) -> DataFrame:
    return leave_table(spark, root)


def leave_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return ops.leave_quarantine(read_table(spark, root, "leave_feed"))


def leave_touched_months(spark: SparkSession, root: str) -> DataFrame:
    leave_feed, holiday_feed = _feeds(spark, root)
    return ops.touched_months(leave_feed, ops.holiday_dates(holiday_feed))


def leave_nonworking_requests(spark: SparkSession, root: str) -> DataFrame:
    leave_feed, holiday_feed = _feeds(spark, root)
    return ops.nonworking_requests(leave_feed, ops.holiday_dates(holiday_feed))


def working_days_by_month(spark: SparkSession, root: str) -> DataFrame:
    return ops.working_days_by_month(read_table(spark, root, "holiday_feed"),
                                     CALENDAR_FIRST_MONTH, CALENDAR_LAST_MONTH)


def upcoming_leave_report(spark: SparkSession, root: str) -> DataFrame:
    leave = leave_table(spark, root, UPCOMING_AS_OF)
    return ops.upcoming_leave(leave, read_table(spark, root, "holiday_feed"), UPCOMING_AS_OF)


def upcoming_leave_year_basis(spark: SparkSession, root: str) -> DataFrame:
    leave = leave_table(spark, root, UPCOMING_AS_OF)
    return ops.upcoming_leave(leave, read_table(spark, root, "holiday_feed"), UPCOMING_AS_OF,
                              basis="year", only_exceeding=True)


def quota_usage_report(spark: SparkSession, root: str) -> DataFrame:
    leave = leave_table(spark, root, QUOTA_REPORT_AS_OF)
    return ops.quota_usage(leave, quota_table(spark, root, QUOTA_REPORT_AS_OF), QUOTA_REPORT_AS_OF)


def quota_breach_notices(spark: SparkSession, root: str) -> DataFrame:
    leave_feed, holiday_feed = _feeds(spark, root)
    breaches = ops.quota_breaches_by_period(leave_feed, ops.holiday_dates(holiday_feed),
                                            quota_table(spark, root),
                                            NOTICE_FIRST_RUN, NOTICE_LAST_RUN)
    return ops.quota_notices(breaches)


def leave_balance(spark: SparkSession, root: str) -> DataFrame:
    return ops.leave_balance(leave_table(spark, root), quota_table(spark, root), BALANCE_AS_OF)


def monthly_leave_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_summary(leave_table(spark, root))


def orphan_leave_requests(spark: SparkSession, root: str) -> DataFrame:
    return ops.orphan_leave(leave_table(spark, root), employee_load(spark, root))


def leave_status_variants(spark: SparkSession, root: str) -> DataFrame:
    return ops.status_variants(read_table(spark, root, "leave_feed"))


def absence_spells(spark: SparkSession, root: str) -> DataFrame:
    holidays = ops.holiday_dates(read_table(spark, root, "holiday_feed"))
    return ops.absence_spells(leave_table(spark, root), holidays)


def daily_absence_by_designation(spark: SparkSession, root: str) -> DataFrame:
    """Staffing cover: employees and absentees per working day and designation."""
    return headcount.daily_absence(history(spark, root), leave_table(spark, root),
                                   ops.holiday_dates(read_table(spark, root, "holiday_feed")),
                                   COVER_FIRST_DAY, COVER_LAST_DAY)


def leave_quota_notice_files(spark: SparkSession, root: str) -> DataFrame:
    """The quota notices as their text files hold them after every period was run twice."""
    out = fresh_dir(spark, "leave_quota_notices")
    for _ in range(2):
        write_text_by_period(quota_breach_notices(spark, root), out, "period", "notice")
    return ops.read_notices(spark, out)
