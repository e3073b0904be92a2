"""Skew-aware window operations over the preceding rows of each key.

A standard window function sorts all rows of a key in a single task. That is best for non-skewed
keys, which are shuffled once regardless of how many operations follow. Hot keys are split out and
range-partitioned into evenly sized slices that are processed independently. Only the few boundary
rows of a key's slices are shuffled to one task, to propagate results across slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

# Rows are counted per key hash bucket. With this many per partition, few non-skewed keys collide with a hot key.
_BUCKETS_PER_PARTITION = 16


@dataclass(frozen=True, eq=False)
class Timeline:
    """Rows ordered within each key. Create with ``of``, chain operations, and read the result from ``rows``."""

    _ordinary: DataFrame
    _hot: _BucketedTimeline | None
    _window: WindowSpec

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        rows_per_task: int = 100_000,
    ) -> Timeline:
        """Count rows and split out hot keys, which exceed both ``rows_per_task`` and the mean shuffle partition size.

        The split does not affect results. ``df`` is read again, so materialize it first if it is expensive.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bucket = pmod(xxhash64(*keys), lit(num_partitions * _BUCKETS_PER_PARTITION))
        bucket_sizes = dict(df.groupBy(bucket).count().collect())
        skew_threshold = max(rows_per_task, sum(bucket_sizes.values()) / num_partitions)
        hot_buckets = [
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size > skew_threshold
        ]
        window = Window.partitionBy(*keys).orderBy(*order_by)
        if not hot_buckets:
            return cls(df, None, window)
        return cls(
            df.where(~bucket.isin(hot_buckets)),
            _BucketedTimeline.of(df.where(bucket.isin(hot_buckets)), keys, order_by),
            window,
        )

    @property
    def rows(self) -> DataFrame:
        """The result DataFrame, including all columns added so far."""
        return (
            self._ordinary.unionByName(self._hot.rows) if self._hot else self._ordinary
        )

    def where(self, condition: Column | str) -> Timeline:
        """Filter rows. Subsequent window operations see only the matching rows."""
        return Timeline(
            self._ordinary.where(condition),
            self._hot and self._hot.where(condition),
            self._window,
        )

    def with_previous(self, value_col: str, *output_cols: str) -> Timeline:
        """Add lags of ``value_col``: lag 1 as the first output column, lag 2 as the second, and so on."""
        lags = {
            name: lag(value_col, offset).over(self._window)
            for offset, name in enumerate(output_cols, 1)
        }
        return self._with(
            lags, self._hot and self._hot.with_previous(value_col, *output_cols)
        )

    def with_running_sum(self, value: Column, output_col: str) -> Timeline:
        """Add the per-key running sum of a non-null value, including the current row."""
        running_sum = F.sum(value).over(
            self._window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._with(
            {output_col: running_sum},
            self._hot and self._hot.with_running_sum(value, output_col),
        )

    def with_earlier_max(self, value: Column, output_col: str) -> Timeline:
        """Add the per-key maximum over all preceding rows, which is null for a key's first row."""
        preceding_max = F.max(value).over(
            self._window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._with(
            {output_col: preceding_max},
            self._hot and self._hot.with_earlier_max(value, output_col),
        )

    def _with(
        self, columns: dict[str, Column], hot_timeline: _BucketedTimeline | None
    ) -> Timeline:
        return Timeline(self._ordinary.withColumns(columns), hot_timeline, self._window)


@dataclass(frozen=True, eq=False)
class _BucketedTimeline:
    """``Timeline`` operations for hot keys, each of which may span many tasks."""

    _sliced: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> _BucketedTimeline:
        """Range-partition by key and sort order. The input partition ID breaks ties to distribute duplicates too."""
        ranged_df = df.withColumn("_slice", spark_partition_id()).repartitionByRange(
            *keys, *order_by, "_slice"
        )
        return cls(ranged_df.withColumn("_slice", spark_partition_id()), keys, order_by)

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop("_slice")

    def where(self, condition: Column | str) -> _BucketedTimeline:
        return replace(self, _sliced=self._sliced.where(condition))

    def with_previous(self, value_col: str, *output_cols: str) -> _BucketedTimeline:
        max_lag = len(output_cols)
        offsets = dict(zip(output_cols, range(1, max_lag + 1)))
        row_number = F.row_number().over(self._inside())
        local_df = self._sliced.withColumns(
            {
                "_place": row_number,
                "_edge": (row_number <= max_lag)
                | lead("_slice", max_lag).over(self._inside()).isNull(),
                **{
                    name: lag(value_col, offset).over(self._inside())
                    for name, offset in offsets.items()
                },
            }
        )
        global_lags = {
            name: when(col("_place") > offset, col(name)).otherwise(
                lag(value_col, offset).over(self._edges())
            )
            for name, offset in offsets.items()
        }
        return replace(
            self, _sliced=local_df.withColumns(global_lags).drop("_place", "_edge")
        )

    def with_running_sum(self, value: Column, output_col: str) -> _BucketedTimeline:
        return self._with_earlier(
            value,
            output_col,
            F.sum,
            lambda prefix, local: zeroifnull(prefix) + zeroifnull(local) + value,
        )

    def with_earlier_max(self, value: Column, output_col: str) -> _BucketedTimeline:
        return self._with_earlier(value, output_col, F.max, greatest)

    def _with_earlier(
        self,
        value: Column,
        output_col: str,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> _BucketedTimeline:
        """Combine the aggregate over preceding slices with the aggregate over preceding rows in the same slice.

        Each slice's total is stored on its first row. A window over those first rows then computes
        the prefix aggregate of the preceding slices.
        """
        preceding = (Window.unboundedPreceding, -1)
        whole_slice = self._inside().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        row_number = F.row_number().over(self._inside())
        local_df = self._sliced.withColumns(
            {
                "_place": row_number,
                "_edge": row_number == 1,
                "_total": when(row_number == 1, aggregate(value).over(whole_slice)),
                "_near": aggregate(value).over(self._inside().rowsBetween(*preceding)),
            }
        )
        prefix = when(
            col("_edge"),
            aggregate(col("_total")).over(self._edges().rowsBetween(*preceding)),
        )
        result = combine(F.max("_far").over(whole_slice), col("_near"))
        combined_df = local_df.withColumn("_far", prefix).withColumn(output_col, result)
        return replace(
            self, _sliced=combined_df.drop("_place", "_edge", "_total", "_near", "_far")
        )

    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, "_slice").orderBy(*self._order)

    def _edges(self) -> WindowSpec:
        """Return a window over each key's boundary rows. Other rows stay partitioned by slice and are unused."""
        slice_group = when(~col("_edge"), col("_slice"))
        return Window.partitionBy(*self._keys, slice_group).orderBy("_slice", "_place")
