"""UTC date and time helpers, computed from the Unix epoch to be independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def utc_day_number(timestamp: Column | str) -> Column:
    """Return the number of days since 1970-01-01, so consecutive days differ by one."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(utc_day_number(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    return F.floor(
        F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR
    ).cast("int")


def format_month(date: Column | str) -> Column:
    """Format a date as yyyy-MM. Much cheaper than ``date_format``."""
    return F.concat(
        F.lpad(F.year(date), 4, "0"), F.lit("-"), F.lpad(F.month(date), 2, "0")
    )


def utc_month(timestamp: Column | str) -> Column:
    return format_month(utc_date(timestamp))


def month_number(date: Column | str) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def format_month_number(epoch_month: Column | str) -> Column:
    return format_month(F.add_months(F.date_from_unix_date(F.lit(0)), epoch_month))


def date_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if either is null."""
    return F.transform(
        F.sequence(F.unix_date(start), F.unix_date(end)), F.date_from_unix_date
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def add_micros(timestamp: Column | str, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def time_bucket(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return a timestamp's bucket index. The bucket width must be a whole number of seconds."""
    return F.floor(F.unix_seconds(timestamp) / (bucket_micros // MICROS_PER_SECOND))
