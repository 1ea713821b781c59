"""Date and time expressions.  Days are UTC calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def epoch_to_timestamp(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def utc_date_of_epoch(seconds: Column) -> Column:
    """UTC calendar day of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session zone."""
    return utc_date_of_epoch(F.unix_seconds(ts))


def week_start(d: Column) -> Column:
    """The Sunday on or before the date (``dayofweek`` is 1 on Sunday)."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def format_key_time(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in the session zone, which jobs pin to UTC."""
    return F.date_format(ts, KEY_TIME_FORMAT)


def format_date(d: Column) -> Column:
    return F.date_format(d, DATE_FORMAT)


def days_between(start: str, end: str) -> Column:
    """Array of the dates from ``start`` through ``end``, both included."""
    return F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))


def day_windows(start: str, end: str) -> Column:
    """Array of one-day UTC windows from ``start`` through ``end``: structs
    of ``day`` and its ``after_utc`` / ``before_utc`` epoch bounds
    (half-open)."""
    return F.transform(
        days_between(start, end),
        lambda d: F.struct(
            d.alias("day"),
            (F.unix_date(d).cast("long") * SECONDS_PER_DAY).alias("after_utc"),
            ((F.unix_date(d).cast("long") + 1) * SECONDS_PER_DAY).alias("before_utc"),
        ),
    )
