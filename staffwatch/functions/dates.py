"""Calendar expressions that do not depend on the session time zone.

Epoch seconds and Kafka times are turned into UTC calendar days by arithmetic on the epoch,
so a job gives the same dates whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = 86_400_000_000


def epoch_to_date(seconds: Column | str) -> Column:
    """UTC calendar day of epoch seconds (long or double); the time of day is dropped."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(c / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_number(d: Column | str) -> Column:
    """Days since 1970-01-01 (a Thursday)."""
    c = F.col(d) if isinstance(d, str) else d
    return F.unix_date(c)


def is_weekend(d: Column | str) -> Column:
    """Saturday or Sunday; ``weekday`` is 0 for Monday."""
    c = F.col(d) if isinstance(d, str) else d
    return F.weekday(c) >= 5


def weekdays_before(d: Column) -> Column:
    """Monday-to-Friday days in [1970-01-05, d) for d on or after that Monday, as a long.

    With n days since a Monday, the weekdays before day n are 5 * (n div 7) + least(n % 7, 5).
    Dates before the anchor give a negative count with the same differences, because the
    formula uses floor division and a non-negative remainder.
    """
    n = F.unix_date(d).cast("long") - F.lit(4)  # 1970-01-05 is a Monday
    q = F.floor(n / F.lit(7))
    r = n - q * F.lit(7)
    return F.lit(5) * q + F.least(r, F.lit(5))


def weekdays_between(start: Column, end: Column) -> Column:
    """Monday-to-Friday days in the inclusive range [start, end]; 0 when end < start."""
    return F.greatest(weekdays_before(F.date_add(end, 1)) - weekdays_before(start), F.lit(0))


def month_index(ts_or_date: Column) -> Column:
    """Months since January 1970 of a date."""
    return (F.year(ts_or_date) - F.lit(1970)) * F.lit(12) + F.month(ts_or_date) - F.lit(1)


def month_index_of_ts(ts: Column | str) -> Column:
    """Months since January 1970 of the UTC day of a timestamp."""
    return month_index(utc_date(ts))


def month_start_of_index(idx: Column) -> Column:
    """First day of the month with the given month index."""
    return F.make_date(F.floor(idx / F.lit(12)).cast("int") + F.lit(1970),
                       (idx % F.lit(12)).cast("int") + F.lit(1), F.lit(1))


def utc_midnight(d: Column) -> Column:
    """00:00 UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))


def lit_date(value: str | _dt.date) -> Column:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def lit_utc(value: str | _dt.datetime) -> Column:
    """A timestamp literal read as UTC, whatever the session zone."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int((value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc))
                 / _dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def as_date(value: str | _dt.date | _dt.datetime) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, str):
        return _dt.date.fromisoformat(value[:10])
    return value


def as_utc(value: str | _dt.datetime | _dt.date) -> _dt.datetime:
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    elif isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value
