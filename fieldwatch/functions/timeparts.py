"""UTC calendar parts of epoch-second and timestamp columns.

Observations carry their event time as epoch seconds of any size (a device clock may
send milliseconds, or 0). These helpers use integer arithmetic on the epoch value, so
the result is UTC whatever the session time zone is, and large values land in
far-future years instead of overflowing a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
DAYS_IN_400_YEARS = 146_097
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(seconds: str | Column) -> Column:
    """Whole days since 1970-01-01 (rounded down) of an epoch-second value."""
    s = _col(seconds).cast("long")
    return ((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("long")


def utc_date(seconds: str | Column) -> Column:
    """UTC calendar date of an epoch-second value (null beyond the date range)."""
    return F.date_from_unix_date(epoch_day(seconds).try_cast("int"))


def utc_hour(seconds: str | Column) -> Column:
    """UTC hour of day (0-23) of an epoch-second value."""
    s = _col(seconds).cast("long")
    return (F.pmod(s, F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def iso_weekday(seconds: str | Column) -> Column:
    """ISO day of week, Monday = 1 to Sunday = 7, of an epoch-second value (UTC).

    Day 0 (1970-01-01) was a Thursday, ISO day 4.
    """
    return (F.pmod(epoch_day(seconds) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_month(seconds: str | Column) -> Column:
    """UTC calendar month (1-12) of an epoch-second value of any size.

    The calendar repeats after 400 years, so the day is taken within one such cycle.
    """
    return F.month(F.date_from_unix_date(F.pmod(epoch_day(seconds), F.lit(DAYS_IN_400_YEARS)).cast("int")))


def timestamp_utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp column, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    day = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(day.try_cast("int"))


def timestamp_epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds (rounded down) of a timestamp column."""
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
