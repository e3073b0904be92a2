"""UTC timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    format_string,
    isnotnull,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def time_bucket(time: Column | str, seconds: float) -> Column:
    """Return the index of the epoch-aligned bucket of the given duration that contains a timestamp."""
    bucket_micros = lit(int(seconds * MICROS_PER_SECOND))
    epoch_micros = unix_micros(time)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, bucket_micros), bucket_micros
    )


def window_start(time: Column | str, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned tumbling window of the given duration."""
    return timestamp_seconds(time_bucket(time, seconds) * seconds)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(time, DAY).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_date(time), "month")


def utc_week(time: Column | str) -> Column:
    """Return the Monday of a timestamp's week in UTC."""
    return trunc(utc_date(time), "week")


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of day (0-23)."""
    return pmod(time_bucket(time, HOUR), lit(24))


def format_utc_time(time: Column | str) -> Column:
    """Format the UTC time of day as ``HH:mm:ss``, truncating fractional seconds."""
    minute, second = (pmod(time_bucket(time, unit), lit(60)) for unit in (MINUTE, 1))
    return when(
        isnotnull(time), format_string("%02d:%02d:%02d", utc_hour(time), minute, second)
    )


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add a number of seconds to a timestamp."""
    return timestamp_micros(unix_micros(time) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def time_between(start: Column | str, end: Column | str, unit: int = 1) -> Column:
    """Return the fractional duration from ``start`` to ``end`` in units of ``unit`` seconds."""
    return micros_between(start, end) / (unit * MICROS_PER_SECOND)
