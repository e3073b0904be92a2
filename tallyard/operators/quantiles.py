"""Exact medians and percentiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, when

from tallyard.operators.joins import skew_aware_join


def exact_quantile(
    df: DataFrame, keys: Sequence[str], column: str, quantile: Fraction, bin_width: int
) -> DataFrame:
    """Return the two values that bound a quantile of an integer column, for each group.

    ``lower`` is the smallest value whose cumulative distribution is at least ``quantile``, and
    ``upper`` is the smallest whose cumulative distribution exceeds it. So ``lower`` is the nearest-rank
    percentile, and the median is the mean of both at a quantile of 1/2. Null values are ignored;
    a null key forms its own group.

    Spark's exact percentile holds all of a group's values in one task. This uses a histogram to find
    the bin containing the target rank, and sorts only that bin's distinct values. The input is scanned
    twice, so materialize it with ``stash`` first if it is expensive to compute.
    """
    if not 0 < quantile < 1:
        raise ValueError("share must lie strictly between 0 and 1")
    binned_df = df.where(col(column).isNotNull()).select(
        *keys, column, _integer_divide(col(column), bin_width).alias("_bin")
    )
    group_window = Window.partitionBy(*keys)
    rank_numerator = F.sum("count").over(group_window) * quantile.numerator
    target_bins = (
        binned_df.groupBy(*keys, "_bin")
        .count()
        .withColumns(
            {
                "_before": F.sum("count").over(group_window.orderBy("_bin"))
                - col("count"),
                "_lower": _integer_divide(rank_numerator - 1, quantile.denominator) + 1,
                "_upper": _integer_divide(rank_numerator, quantile.denominator) + 1,
            }
        )
        .where(
            (col("_before") < col("_upper"))
            & (col("_before") + col("count") >= col("_lower"))
        )
        .drop("count")
    )
    cumulative_count = col("_before") + F.sum("count").over(
        Window.partitionBy(*keys, "_bin").orderBy(column)
    )
    return (
        skew_aware_join(
            binned_df, target_bins, [*keys, "_bin"], "inner", nulls_match=True
        )
        .groupBy(*keys, "_bin", "_before", "_lower", "_upper", column)
        .count()
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(
            F.min(when(col("_reached") >= col("_lower"), col(column))).alias("lower"),
            F.min(when(col("_reached") >= col("_upper"), col(column))).alias("upper"),
        )
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
