"""Exact deduplication of long substrings across a corpus (Lee et al., 2022), using sharded suffix arrays.

A corpus is too large to index on one machine, so it is sharded such that identical windows are co-located:

1. A window's *anchor* (minimizer) is the minimum hash of its fixed-length substrings. Identical
   windows have the same anchor, so a window whose anchor occurs only once need not be indexed.
2. Each remaining anchor is assigned a partition key (``home``), and runs of windows with the same
   key are extracted as *candidate spans*. Identical candidates are deduplicated and counted.
3. Whole partitions are packed into shards, and each shard's Burrows-Wheeler transform identifies
   its repeated windows.

A partition that is too large for a shard is processed recursively with longer anchors. In the worst
case the anchor covers the whole window, which leaves one candidate per partition. Hashes are used
only for routing, so collisions add work but never change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    inline,
    least,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from tallyard.llm.arrays import find_run_bounds, concat_ranges
from tallyard.llm.bwt import MAX_SHARD_BYTES, find_repeated_windows
from tallyard.llm.expressions import bind, merge_spans
from tallyard.llm.frames import (
    iter_values,
    map_groups,
    materialize_and_free_shuffle,
    to_utf8_bytes,
)
from tallyard.operators.joins import skew_aware_join
from tallyard.sources.storage import stash

# Texts are hashed and extracted in blocks of this many windows, regardless of their length.
_BLOCK_SIZE = 2**15
# Small partitions are indexed together, up to a size that still fits in the CPU cache.
_SHARD_BYTES = 2**16
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 200, max_home_bytes: int = 2**20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs elsewhere in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte
    ``start`` and exclusive ``end``) and the ``kept`` bytes, which may be cut mid-character.
    All occurrences are removed, including overlapping ones within a text. Matches never cross text
    boundaries. ``max_home_bytes`` limits the size of an indexed partition and does not affect the result.

    Null text is treated as empty, and a text shorter than ``min_length`` is unchanged. Duplicate rows
    count as separate occurrences. IDs are only passed through, so they may be null or duplicated.
    Other columns are ignored. Empty input returns no rows.
    """
    if not 0 < min_length <= max_home_bytes <= MAX_SHARD_BYTES:
        raise ValueError(
            f"0 < min_length <= max_home_bytes <= {MAX_SHARD_BYTES} must hold"
        )
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("data")).withColumn(
        "id", _digest(col("data"))
    )
    routing = _RoutingConfig(min_length, choices=min_length // 2 + 1, by_text=True)
    starts = _find_repeated_starts(
        texts.select("id", "data", lit(1).alias("copies")), routing, max_home_bytes
    )
    byte_ranges = sort_array(
        collect_list(struct("start", (col("end") + min_length - 1).alias("end")))
    )
    spans = starts.groupBy("id").agg(
        merge_spans(byte_ranges, lambda a, b: b["start"] <= a["end"]).alias("spans")
    )
    annotated = skew_aware_join(
        texts, materialize_and_free_shuffle(spans), ["id"]
    ).withColumn("spans", coalesce("spans", array()))
    remaining_bytes = _remove_spans(col("data"), col("spans"))
    return annotated.select(
        "doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        "spans",
        remaining_bytes.alias("kept"),
    )


@dataclass(frozen=True)
class _RoutingConfig:
    """Partitioning settings: each window of ``length`` bytes selects its anchor from ``choices`` substrings.

    With ``by_text``, an anchor's partition key is the hash of one of the text blocks that contain it. A shared
    passage then yields one candidate span instead of many overlapping ones. Otherwise the anchor itself is the key.
    """

    length: int
    choices: int
    by_text: bool

    def finer(self) -> _RoutingConfig | None:
        if self.by_text:
            return _RoutingConfig(self.length, self.choices, False)
        return (
            _RoutingConfig(self.length, max(self.choices // 8, 1), False)
            if self.choices > 1
            else None
        )


def _find_repeated_starts(
    strings: DataFrame, routing: _RoutingConfig, max_home_bytes: int
) -> DataFrame:
    """Return disjoint ranges (``start``, ``end``) of repeated window starts per string (``id``, ``data``, ``copies``)."""
    candidates = materialize_and_free_shuffle(
        _extract_candidate_spans(strings, routing)
    )
    deduplicated = candidates.groupBy("home", "data").agg(
        least(F.sum("copies"), lit(2)).cast("int").alias("copies")
    )
    partition_sizes = (
        candidates.select("home", "excerpt", "bytes")
        .distinct()
        .groupBy("home")
        .agg(F.sum("bytes").alias("bytes"))
    )
    oversized_keys = stash(
        partition_sizes.where(col("bytes") > max_home_bytes).select("home")
    )

    def find_repeats(df: DataFrame) -> DataFrame:
        with_ids = df.withColumn("id", _digest(col("data")))
        return map_groups(
            with_ids,
            "home",
            lambda table: _search_partitions(table, routing.length),
            "id binary, start int, end int",
        )

    if (finer_routing := routing.finer()) and not oversized_keys.isEmpty():
        overflow = skew_aware_join(deduplicated, oversized_keys, ["home"], "left_semi")
        overflow = stash(
            overflow.select(_digest(col("data")).alias("id"), "data", "copies")
        )
        matches = find_repeats(
            skew_aware_join(deduplicated, oversized_keys, ["home"], "left_anti")
        )
        matches = matches.unionByName(
            _find_repeated_starts(overflow, finer_routing, max_home_bytes)
        )
    else:
        matches = find_repeats(deduplicated)
    source_offsets = candidates.select("id", "offset", "excerpt").distinct()
    joined = skew_aware_join(
        source_offsets, matches.withColumnRenamed("id", "excerpt"), ["excerpt"], "inner"
    )
    return joined.select(
        "id", *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end"))
    )


def _extract_candidate_spans(strings: DataFrame, routing: _RoutingConfig) -> DataFrame:
    """Extract the spans whose anchors occur more than once, each with its partition key (``home``) and ``offset``."""
    schema = "id binary, start int, end int, anchor bigint, copies int"
    runs = stash(
        strings.mapInArrow(lambda batches: _split_by_anchor(batches, routing), schema)
    )
    partition_key = (
        xxhash64("id", floor(col("start") / _BLOCK_SIZE))
        if routing.by_text
        else col("anchor")
    )
    anchors = runs.groupBy("anchor").agg(
        F.sum("copies").alias("uses"), F.min(partition_key).alias("home")
    )
    candidate_runs = skew_aware_join(
        runs, anchors.where(col("uses") > 1), ["anchor"], "inner"
    )

    def can_merge(a: Column, b: Column) -> Column:
        return (
            (a["end"] == b["start"])
            & (a["home"] == b["home"])
            & (b["start"] % _BLOCK_SIZE != 0)
        )

    spans = sort_array(collect_set(struct("start", "end", "home")))
    spans = merge_spans(spans, can_merge) if routing.by_text else spans
    spans_by_id = materialize_and_free_shuffle(
        candidate_runs.groupBy("id").agg(spans.alias("stretches"))
    )

    def extract_span(data: Column, span: Column) -> Column:
        span_bytes = substring(
            data, span["start"] + 1, span["end"] - span["start"] + routing.length - 1
        )
        return struct(
            span["start"].alias("offset"),
            span["home"].alias("home"),
            span_bytes.alias("data"),
        )

    extracted = bind(
        col("data"),
        lambda data: transform("stretches", lambda span: extract_span(data, span)),
    )
    candidates = skew_aware_join(strings, spans_by_id, ["id"], "inner").select(
        "id", "copies", inline(extracted)
    )
    return candidates.withColumns(
        {"excerpt": _digest(col("data")), "bytes": F.length("data")}
    )


def _split_by_anchor(
    batches: Iterator[pa.RecordBatch], routing: _RoutingConfig
) -> Iterator[pa.RecordBatch]:
    """Split each string's window start offsets into runs that share an anchor."""
    block_bytes = _BLOCK_SIZE + routing.length - 1
    powers, inverses = (
        np.cumprod(np.full(block_bytes, pow(_HASH_BASE, sign, 2**64), np.uint64))
        for sign in (1, -1)
    )
    anchor_width = routing.length - routing.choices + 1
    for batch in batches:
        row_indices, block_runs = [], []
        for row_idx, data in enumerate(iter_values(batch["data"])):
            for offset in range(0, len(data) - routing.length + 1, _BLOCK_SIZE):
                block = np.frombuffer(data, np.uint8)[offset : offset + block_bytes]
                prefix_sums = np.zeros(len(block) + 1, np.uint64)
                np.cumsum(block * powers[: len(block)], out=prefix_sums[1:])
                hashes = (
                    prefix_sums[anchor_width:] - prefix_sums[:-anchor_width]
                ) * inverses[: len(prefix_sums) - anchor_width]
                starts, ends, anchors, is_repeated = _find_anchor_runs(
                    hashes.view(np.int64), routing.choices
                )
                block_runs.append(
                    (starts + offset, ends + offset, anchors, is_repeated)
                )
                row_indices.append(row_idx)
        if block_runs:
            source_rows = batch.select(["id", "copies"]).take(
                np.repeat(row_indices, [len(runs[0]) for runs in block_runs])
            )
            starts, ends, anchors, is_repeated = map(np.concatenate, zip(*block_runs))
            columns = {
                "id": source_rows["id"],
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
            }
            yield pa.record_batch(
                {
                    **columns,
                    "anchor": anchors,
                    "copies": source_rows["copies"].to_numpy() + is_repeated,
                }
            )


def _find_anchor_runs(
    hashes: np.ndarray, hashes_per_window: int
) -> tuple[np.ndarray, ...]:
    """Find runs of up to ``hashes_per_window`` windows that share an anchor.

    Returns the starts, ends, anchors, and whether each anchor repeats. Two windows in a run can be
    identical only if the anchor is unchanged after one of its occurrences slides out of the window.
    """
    min_hashes, width = hashes, 1
    while width < hashes_per_window:
        step = min(width, hashes_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    starts, ends = find_run_bounds(min_hashes)
    is_repeated = min_hashes == hashes[: len(min_hashes)]
    is_repeated[ends - 1] = False
    if is_repeated.any():
        num_chunks = -((starts - ends) // hashes_per_window)
        starts = np.repeat(starts, num_chunks) + hashes_per_window * concat_ranges(
            np.zeros_like(num_chunks), num_chunks
        )
        ends = np.append(starts[1:], len(min_hashes))
    return starts, ends, min_hashes[starts], np.logical_or.reduceat(is_repeated, starts)


def _search_partitions(
    partitions: pa.Table, window_length: int
) -> Iterator[pa.RecordBatch]:
    """Pack whole partitions into shards and search each shard for repeated windows."""
    offsets = np.append(0, np.cumsum(pc.binary_length(partitions["data"]).to_numpy()))
    shard_start = 0
    for start, stop in zip(*find_run_bounds(partitions["home"].to_numpy())):
        if start > shard_start and offsets[stop] - offsets[shard_start] > _SHARD_BYTES:
            yield _search_shard(partitions[shard_start:start], window_length)
            shard_start = start
    yield _search_shard(partitions[shard_start:], window_length)


def _search_shard(shard: pa.Table, window_length: int) -> pa.RecordBatch:
    sizes = pc.binary_length(shard["data"]).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    window_counts = sizes - window_length + 1
    data = np.frombuffer(b"".join(shard["data"].to_pylist()), np.uint8)
    weights = np.zeros(len(data), np.int32)
    weights[concat_ranges(offsets, window_counts)] = np.repeat(
        shard["copies"].to_numpy(), window_counts
    )
    row_by_offset = np.where(
        find_repeated_windows(data, weights, window_length),
        np.repeat(np.arange(len(sizes)), sizes),
        -1,
    )
    starts, ends = find_run_bounds(row_by_offset)
    starts, ends = starts[row_by_offset[starts] >= 0], ends[row_by_offset[starts] >= 0]
    row_indices = row_by_offset[starts]
    starts, ends = (
        (bounds - offsets[row_indices]).astype(np.int32) for bounds in (starts, ends)
    )
    return pa.record_batch(
        {
            "id": shard["id"].take(row_indices).combine_chunks(),
            "start": starts,
            "end": ends,
        }
    )


def _digest(data: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash, for use as a content ID."""
    return unhex(substring(sha2(data, 256), 1, 32))


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract_gaps(content: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.length(content))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )

    return array_join(bind(data, extract_gaps), "").cast("binary")
