"""DataFrame partitioning and batching helpers that keep task sizes bounded regardless of key skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyard.sources.storage import stash


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and trigger JVM garbage collection to free its upstream shuffle files.

    Spark only cleans up a shuffle once its plan is garbage-collected, which can take half an hour
    on an idle driver. Shuffle files from consecutive heavy steps would otherwise accumulate on disk.
    """
    materialized = stash(df)
    df.sparkSession._jvm.System.gc()
    return materialized


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Assumes narrow, fixed-width rows. Larger inputs fall back to a regular shuffle join.
    """
    materialized = stash(df)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized


def with_global_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``rank``, a zero-based global row number, using a distributed sort.

    Only one summary row per range partition is moved to a single partition and broadcast.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = stash(
        ordered.withColumns(
            {"_slice": spark_partition_id(), "rank": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy("_slice").agg(
        count("*").alias("rows"), F.min("rank").alias("first")
    )
    offset = F.sum("rows").over(Window.orderBy("_slice")) - col("rows") - col("first")
    with_offsets = indexed.join(
        broadcast(partition_stats.select("_slice", offset.alias("_shift"))), "_slice"
    )
    return with_offsets.withColumn("rank", col("rank") + col("_shift")).drop(
        "_slice", "_shift"
    )


def replicate_to_tiles(
    df: DataFrame, group_col: str, member_col: str, num_buckets: Column
) -> DataFrame:
    """Hash each group into ``num_buckets`` buckets and replicate rows so every pair of buckets shares a ``tile``.

    A tile contains at most two buckets, and any two members of a group share a tile. ``part`` is
    the row's own bucket, and ``facing`` is the bucket it is paired with in that tile.
    """
    bucketed = df.withColumn(
        "part", pmod(xxhash64(member_col), num_buckets).cast("int")
    )
    replicated = bucketed.withColumn(
        "facing", explode(sequence(lit(0), num_buckets.cast("int") - 1))
    )
    return replicated.withColumn(
        "tile", xxhash64(group_col, least("part", "facing"), greatest("part", "facing"))
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
    *order_by: str,
) -> DataFrame:
    """Apply ``func`` to sorted Arrow tables, each containing one or more complete groups.

    For millions of small groups, this is much cheaper than one call per group. ``key`` must be a
    non-null integer column, and the caller must ensure that group sizes are bounded.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield from func(
                    pa.Table.from_batches([*pending, batch.slice(0, last_group_start)])
                )
                pending = []
            pending.append(batch.slice(last_group_start))
        if pending:
            yield from func(pa.Table.from_batches(pending))

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *order_by)
        .mapInArrow(process_partition, schema)
    )


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col), lit("")).cast("binary")


def iter_values(column: pa.Array) -> Iterator:
    """Lazily convert Arrow values to Python objects to avoid holding two copies of a batch in memory."""
    return (value.as_py() for value in column)


def apply_text_udf(
    func: Callable[[bytes], object], result_type: str, text_col: str = "text"
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text using an Arrow UDF, treating null as empty."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(func, iter_values(texts)), arrow_type, size=len(texts))

    return arrow_udf(process_batch, spark_type)(to_utf8_bytes(text_col))
