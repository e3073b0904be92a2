"""Date-level aggregates. Results have at most one row per day, so they are safe to collect to the driver."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

from tallyard.functions.times import DAY, MICROS_PER_SECOND, time_bucket


def distinct_dates(df: DataFrame, column: str) -> list[datetime.date]:
    """Return the distinct dates of a non-null column in ascending order, for jobs that load one date at a time."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def count_rows_by_date(
    df: DataFrame, date_column: Column | str
) -> dict[datetime.date, int]:
    """Return the row count for each date, in ascending date order."""
    return dict(sorted(df.groupBy(date_column).count().collect()))


def start_of_last_windows(
    df: DataFrame, time: str, window_seconds: int, num_windows: int
) -> Column:
    """Return the start of the most recent UTC days that together span at least ``num_windows`` windows.

    The result is a literal, so it can be pushed down to a scan. Each day spans the windows from its
    first row to its last. Only the time column is read.
    """
    window = time_bucket(time, window_seconds)
    daily_spans = (
        df.where(col(time).isNotNull())
        .groupBy(time_bucket(time, DAY))
        .agg(F.max(window) - F.min(window) + 1)
    )
    first_day = 0
    for first_day, windows_in_day in sorted(daily_spans.collect(), reverse=True):
        num_windows -= windows_in_day
        if num_windows <= 0:
            break
    return timestamp_seconds(lit(first_day * DAY))


def get_holdout_cutoff(
    df: DataFrame, time: str, holdout_days: int, whole_days: bool = False
) -> Column:
    """Return a literal timestamp ``holdout_days`` before the latest value of the ``time`` column.

    Models are trained on rows before the cutoff and evaluated on the rest.
    With ``whole_days``, the cutoff is the start of the last ``holdout_days`` UTC days, including the latest.
    """
    latest_micros = df.agg(F.max(unix_micros(time))).first()[0] or 0
    micros_per_day = DAY * MICROS_PER_SECOND
    end_micros = (
        (latest_micros // micros_per_day + 1) * micros_per_day
        if whole_days
        else latest_micros
    )
    return timestamp_micros(lit(end_micros - holdout_days * micros_per_day))
