"""Best-fit decreasing packing of document chunks into training sequences (Ding et al., 2024)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tallyard.llm.frames import with_global_rank
from tallyard.sources.storage import stash


class CapacityTree:
    """A segment tree that indexes open bins by remaining capacity, from 0 to ``capacity``.

    Each node stores the maximum remaining capacity in its subtree. The tree's size is independent
    of the number of bins.
    """

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.most = [0] * (2 * self.leaves)
        self.bins: defaultdict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        """Add a bin with the given remaining capacity. Full bins are skipped."""
        if remaining:
            self.bins[remaining].append(bin_id)
            self._update(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and remaining capacity, or None if none fits."""
        if self.most[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most[2 * node] < length)
        remaining = node - self.leaves
        bin_id = self.bins[remaining].pop()
        self._update(remaining)
        return bin_id, remaining

    def _update(self, remaining: int) -> None:
        node = self.leaves + remaining
        value = remaining if self.bins[remaining] else 0
        while node and self.most[node] != value:
            self.most[node] = value
            node, value = node // 2, max(value, self.most[node ^ 1])


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each item to its best-fit bin and yield ``(bin_id, offset)``.

    A bin's id is the index of its first item.
    """
    tree = CapacityTree(capacity)
    for index, length in enumerate(lengths):
        bin_id, remaining = tree.take_tightest(length) or (index, capacity)
        tree.add(bin_id, remaining - length)
        yield bin_id, capacity - remaining


def pack_chunks(
    chunks: DataFrame, capacity: int = 2048, shard_pieces: int = 100_000
) -> DataFrame:
    """Assign each row from ``tokenize_and_chunk`` a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Chunks are ranked by descending ``length`` and distributed round-robin to shards of at most
    ``shard_pieces`` rows. Each shard therefore reflects the corpus's length distribution and packs
    about as efficiently as a single global pass. Only lengths and keys go through these steps.

    Ties are broken by ``doc_id`` and ``piece``. Duplicate rows and null ids are packed normally. Other
    columns are preserved; existing ``sequence_id`` and ``offset`` are replaced. Empty input returns an
    empty DataFrame. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    row = struct("*").alias("row")
    keyed_chunks = stash(
        chunks.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("key"), row
        )
    )
    lengths = keyed_chunks.select("key", "row.length", "row.doc_id", "row.piece")
    total_count, valid_count = lengths.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        bin_ids, offsets = np.array(
            list(best_fit(shard["length"].to_pylist(), capacity))
        ).T
        return pa.table(
            {
                "key": shard["key"],
                "sequence_id": shard["rank"].take(bin_ids),
                "offset": offsets,
            }
        )

    ranked = with_global_rank(lengths, desc("length"), "doc_id", "piece", "key")
    sharded = ranked.select(
        "key",
        "length",
        "rank",
        (col("rank") % max(-(-total_count // shard_pieces), 1)).alias("shard"),
    )
    assignments = sharded.groupBy("shard").applyInArrow(
        pack_shard, "key bigint, sequence_id bigint, offset bigint"
    )
    return keyed_chunks.join(assignments, "key").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into training sequences.

    Returns ``sequence_id``, the token ``ids``, and the chunks' ``doc_ids`` and ``lengths``.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("members")
    token_ids = (
        array_join(col("members.ids").cast("array<string>"), "")
        .cast("binary")
        .alias("ids")
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        token_ids,
        col("members.doc_id").alias("doc_ids"),
        col("members.length").alias("lengths"),
    )
