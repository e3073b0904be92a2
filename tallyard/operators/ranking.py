"""Top-N rows per group.

Spark applies a rank limit both before and after the shuffle, so each task shuffles at most
N rows per group, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key according to ``order_by``, with a 1-based ``ranking`` column."""
    ranking = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("ranking", ranking).where(col("ranking") <= n)


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the earliest record per key according to ``order_by``."""
    return get_top_n_per_key(df, keys, order_by, 1).drop("ranking")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest record per key according to ``order_by``, treating nulls as earliest."""
    return get_earliest_records(
        df, keys, [desc_nulls_last(column) for column in order_by]
    )
