"""Join helpers that reduce shuffling and let adaptive query execution (AQE) split skewed partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tallyard.functions.rows import all_not_null


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], words: int = 2**21
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` with a Bloom filter, without shuffling ``df``.

    False positives are possible, and null keys match. ``words`` is the bitmap size in 64-bit words,
    which bounds the size of the broadcast.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    return df.join(
        bitmap,
        (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        "semi",
    )


def skew_aware_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join a potentially skewed ``left_df`` to ``right_df`` on identically named key columns.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream operator reuses the join's partitioning. Neither holds when ``right_df`` was just grouped
    by the join keys, as most lookup tables are. Joining on a struct of the keys satisfies both conditions.
    No broadcast hint is set: Spark still broadcasts ``right_df`` if its measured size is small enough.
    """
    if not nulls_match:
        right_df = right_df.where(all_not_null(*join_keys))
    key_struct = struct(*join_keys)
    keyed_df = right_df.withColumn("_other_keys", key_struct).drop(*join_keys)
    keys_match = key_struct == col("_other_keys")
    return left_df.join(
        keyed_df, keys_match if condition is None else keys_match & condition, how
    ).drop("_other_keys")
