"""Near-duplicate detection with SimHash (Charikar, 2002), using per-segment bit counts to find candidates.

A fingerprint is split into segments, whose set-bit counts are the coordinates of a point. Flipping
a bit changes one coordinate by one, so the Manhattan distance between two points never exceeds the
Hamming distance between their fingerprints. A range join on the points therefore has no false
negatives, and its candidate pairs are verified against the fingerprints.

The range join uses grids. The axes are divided into bands; points within distance d differ in
at most d bands, so they share a cell in at least one of the grids that omit d bands.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    struct,
    xxhash64,
)

from tallyard.llm.arrays import UnionFind
from tallyard.llm.expressions import deterministic_uniform
from tallyard.llm.frames import map_groups, apply_text_udf, replicate_to_tiles
from tallyard.operators.components import connected_components
from tallyard.operators.joins import skew_aware_join
from tallyard.sources.storage import stash

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1
# Skewed cell sizes are estimated from a sample with this many rows per part. This affects only load balancing.
_SAMPLES_PER_PART = 16


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting and matching settings. The last three affect only performance, not the result.

    ``segment_bits`` is the width of a segment. ``grid_bands`` is the number of bands per grid:
    higher values produce more grids with sparser cells. A cell with more than ``part_rows``
    fingerprints is compared in tiles.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segment_bits: int = 2
    grid_bands: int = 4
    part_rows: int = 1024

    def __post_init__(self) -> None:
        if (
            64 % self.segment_bits
            or self.max_distance + self.grid_bands > 64 // self.segment_bits
        ):
            raise ValueError(
                "segments must divide 64 bits and number at least max_distance + grid_bands"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash as a signed integer. A bit is set if it is set in over half of the shingle hashes."""
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(
                *(
                    itertools.islice(words, offset, None)
                    for offset in range(shingle_size)
                )
            ),
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED))
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while len(
            batch := np.fromiter(
                itertools.islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64
            )
        ):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            num_shingles += len(batch)
        return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])

    def points(self, fingerprints: np.ndarray) -> np.ndarray:
        """Convert fingerprints to points by replacing each segment with its unary-encoded bit count.

        In this encoding, the Manhattan distance between two points is the number of bits in which they differ.
        """
        one = np.uint64(1)
        points = np.zeros(len(fingerprints), np.uint64)
        for shift in range(0, 64, self.segment_bits):
            bit_counts = np.bitwise_count(
                fingerprints.view(np.uint64) >> shift & (2**self.segment_bits - 1)
            )
            points |= ((one << bit_counts) - one) << shift
        return points.view(np.int64)

    def grids(self) -> list[int]:
        """Return one signed bitmask per grid, which selects that grid's axes from a point."""
        axis_masks = [
            (2**self.segment_bits - 1) << shift
            for shift in range(0, 64, self.segment_bits)
        ]
        num_bands = self.max_distance + self.grid_bands
        band_masks = [sum(axis_masks[band::num_bands]) for band in range(num_bands)]
        grid_masks = [
            sum(selected)
            for selected in itertools.combinations(band_masks, self.grid_bands)
        ]
        return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each input row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum ID in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms
    one shingle. Null or blank text has fingerprint zero and is matched like any other. Duplicate
    rows are retained in the same group. ``component_id`` ignores null IDs and is null only if every ID
    in the group is null. Columns other than ``doc_id`` and ``text`` are ignored. Empty input returns no rows.
    """
    members = _with_components(docs, settings)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_aware_join(members, component_ids, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the minimum ID is kept. Null IDs sort last, and a hash of the text breaks ties.
    """
    sort_key = struct(col("doc_id").isNull(), "doc_id", "row_hash")
    representatives = (
        _with_components(docs, settings)
        .groupBy("component")
        .agg(F.min(sort_key).alias("first"))
    )
    representative_keys = representatives.select(
        struct("first.doc_id", "first.row_hash").alias("key")
    )
    join_key = (
        struct("doc_id", xxhash64("text"))
        .cast(representative_keys.schema["key"].dataType)
        .alias("key")
    )
    matched_docs = docs.select(join_key, struct("*").alias("row")).join(
        representative_keys, "key"
    )
    # Grouping by the join key deduplicates the matched rows without a second shuffle.
    return matched_docs.groupBy("key").agg(first("row").alias("row")).select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (``a``, ``b``) whose connected components are the near-duplicate groups of a ``fingerprint`` column.

    Fingerprints are deduplicated before grid assignment, and each task emits a spanning forest instead of all matching pairs.
    """

    def to_points(values: pa.Array) -> pa.Array:
        return pa.array(settings.points(values.to_numpy()))

    def assign_cells(df: DataFrame) -> DataFrame:
        exploded = df.withColumn(
            "grid", explode(lit(settings.grids()).cast("array<bigint>"))
        )
        return exploded.select(
            "fingerprint",
            xxhash64("grid", col("point").bitwiseAND(col("grid"))).alias("cell"),
        )

    deduplicated = fingerprints.select("fingerprint").distinct()
    points = stash(
        deduplicated.withColumn("point", arrow_udf(to_points, "bigint")("fingerprint"))
    )
    sample_rate = min(1.0, _SAMPLES_PER_PART / settings.part_rows)
    sampled = assign_cells(
        points.where(deterministic_uniform("fingerprint", lit("sample")) < sample_rate)
    )
    parts_per_cell = sampled.groupBy("cell").agg(
        ceil(count("*") / (sample_rate * settings.part_rows)).alias("parts")
    )
    # Repartition first: each point explodes into one row per grid, so a whole file of points would overload a task.
    repartitioned = points.repartition(
        int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint"
    )
    cell_assignments = skew_aware_join(
        assign_cells(repartitioned),
        stash(parts_per_cell.where(col("parts") > 1)),
        ["cell"],
    )
    tiles = replicate_to_tiles(
        cell_assignments, "cell", "fingerprint", coalesce("parts", lit(1))
    ).select("tile", "fingerprint")
    return map_groups(
        tiles,
        "tile",
        lambda table: _find_edges_within_tiles(table, settings),
        "a bigint, b bigint",
    )


def _with_components(docs: DataFrame, settings: SimHashConfig) -> DataFrame:
    fingerprint = apply_text_udf(settings.fingerprint, "bigint").alias("fingerprint")
    fingerprints = stash(
        docs.select("doc_id", xxhash64("text").alias("row_hash"), fingerprint)
    )
    components = connected_components(
        build_fingerprint_edges(fingerprints, settings)
    ).toDF("fingerprint", "component")
    return skew_aware_join(fingerprints, components, ["fingerprint"]).withColumn(
        "component", coalesce("component", "fingerprint")
    )


def _find_edges_within_tiles(
    table: pa.Table, settings: SimHashConfig
) -> Iterator[pa.RecordBatch]:
    tiles = table["tile"].to_numpy()
    fingerprints = table["fingerprint"].to_numpy()
    points = settings.points(fingerprints)
    union_find = UnionFind(len(tiles))

    def filter_by_distance(
        values: np.ndarray, indices: np.ndarray, offset: int
    ) -> np.ndarray:
        return indices[
            np.bitwise_count(
                (values[indices] ^ values[indices + offset]).view(np.uint64)
            )
            <= settings.max_distance
        ]

    indices = np.arange(len(tiles))
    remaining_in_tile = np.searchsorted(tiles, tiles, side="right") - indices - 1
    for offset in range(1, remaining_in_tile.max() + 1):
        indices = indices[remaining_in_tile[indices] >= offset]
        matches = filter_by_distance(
            fingerprints, filter_by_distance(points, indices, offset), offset
        )
        union_find.link(matches, matches + offset)
    yield pa.record_batch(union_find.edges(fingerprints))
