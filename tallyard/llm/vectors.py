"""Find near-duplicate embeddings with random-projection LSH (Charikar, 2002; Ravichandran et al., 2005).

Each pass gives a vector a bit signature (its key) recording which side of each random hyperplane it
lies on. Similar vectors share a long prefix, so they sort close together. Each key is compared with
a bounded window of neighbours, candidate pairs are verified by cosine similarity, and the verified
pairs from all passes are grouped into connected components. When a prefix bucket is larger than the
window, all of its pairs are compared in tiles, so a large bucket costs time but loses no edges. A
window cannot cover every edge of a component larger than itself, so neighbours are then counted
exactly within each component, again in tiles, without materializing the edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyard.llm.arrays import UnionFind, find_run_bounds
from tallyard.llm.frames import map_groups, with_global_rank, replicate_to_tiles
from tallyard.operators.components import connected_components
from tallyard.operators.joins import skew_aware_join
from tallyard.sources.storage import stash

_KEY_BITS = 63


@dataclass(frozen=True)
class RandomProjectionConfig:
    """Settings for the random-projection near-duplicate search.

    Vectors match at a cosine similarity of at least ``min_cosine``, and each pass looks back ``window``
    rows. Unless ``passes`` is given, enough passes are run to keep the probability of missing a pair
    exactly at the threshold below ``miss_rate``. A task compares ``block_rows`` vectors at a time.
    """

    min_cosine: float = 0.98
    window: int = 128
    miss_rate: float = 1e-3
    passes: int | None = None
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.window <= self.block_rows and 0 < self.min_cosine < 1):
            raise ValueError(
                "0 < window <= block_rows and 0 < min_cosine < 1 must hold"
            )

    def prefix_bits(self, n_vectors: int) -> int:
        """Return the prefix length that splits ``n_vectors`` uniform vectors into buckets of half a window."""
        return max(math.ceil(math.log2(2 * max(n_vectors, 1) / self.window)), 1)

    def passes_for(self, n_vectors: int) -> int:
        """Return the number of passes. A pair collides if it shares ``prefix_bits``, regardless of bucket size."""
        p_collision = (1 - math.acos(self.min_cosine) / math.pi) ** self.prefix_bits(
            n_vectors
        )
        return self.passes or math.ceil(
            math.log(self.miss_rate) / math.log1p(-p_collision)
        )

    def key_distance(self) -> int:
        """Return the Hamming distance that a matching pair's keys exceed in at most ``miss_rate`` of the passes."""
        p_flip = math.acos(self.min_cosine) / math.pi
        pmf = [
            math.comb(_KEY_BITS, n) * p_flip**n * (1 - p_flip) ** (_KEY_BITS - n)
            for n in range(_KEY_BITS + 1)
        ]
        return int(np.searchsorted(np.cumsum(pmf), 1 - self.miss_rate))


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: RandomProjectionConfig = RandomProjectionConfig()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components and flag the rows to keep.

    Returns one row per input row: ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable
    id) and ``kept``.

    An ``embedding`` is compared only with those of the same dimension and non-null ``label``, in double
    precision. A vector that is null, empty or zero, or has a null or non-finite element, matches nothing.
    Identical vectors, including duplicate rows, match each other and are deduplicated before the passes.
    A null id is never kept or used as a ``component_id``. Other columns are ignored, and empty input
    gives empty output.

    ``embeddings`` is read twice rather than materialized. Identical vectors are detected by a 128-bit hash.
    """
    vector = col("embedding").cast("array<double>")
    blocking_key = struct("label", size(vector).alias("dimensions"))
    hash_cols = (
        xxhash64(lit(salt), "label", "embedding").alias(salt)
        for salt in ("high", "low")
    )
    is_valid = col("label").isNotNull() & _is_finite_nonzero(vector)
    hashed = embeddings.select(
        "vec_id", when(is_valid, struct(*hash_cols)).alias("node"), "label", "embedding"
    )
    nodes = stash(
        hashed.where(col("node").isNotNull())
        .groupBy("node")
        .agg(
            first(blocking_key).alias("space"),
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("number", monotonically_increasing_id())
    )
    components = connected_components(_find_edges(nodes, settings)).toDF(
        "number", "component"
    )
    neighbour_counts = _count_neighbours(
        stash(nodes.join(components, "number")), settings
    )
    node_results = nodes.join(neighbour_counts, "number", "left").select(
        "node",
        (coalesce("others", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("smallest", "first_id").alias("component_id"),
    )
    joined = skew_aware_join(hashed.select("vec_id", "node"), node_results, ["node"])
    component_id = coalesce("component_id", "vec_id")
    is_kept = coalesce(col("vec_id") == component_id, lit(False))
    n_links = coalesce("n_links", lit(0))
    return joined.select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return is_finite & exists(vector, lambda x: x != 0)


def _find_edges(nodes: DataFrame, settings: RandomProjectionConfig) -> DataFrame:
    """Return spanning edges between node numbers for the pairs verified in any pass.

    Vectors are shuffled only for verification.
    """
    max_space_size = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    n_passes = settings.passes_for(max_space_size)

    def compute_lsh_keys(vectors: pa.Array) -> pa.Array:
        keys = np.empty((len(vectors), n_passes), np.int64)
        lengths = pc.list_value_length(vectors).to_numpy()
        for length in np.unique(lengths):
            unit_vectors = _normalize_vectors(vectors.filter(lengths == length))
            for pass_idx in range(n_passes):
                hyperplanes = np.random.default_rng(
                    [settings.seed, pass_idx]
                ).standard_normal((length, _KEY_BITS))
                keys[lengths == length, pass_idx] = (unit_vectors @ hyperplanes > 0) @ (
                    1 << np.arange(_KEY_BITS)
                )
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), n_passes).cast(
            pa.list_(pa.int64())
        )

    keys = arrow_udf(compute_lsh_keys, "array<bigint>")("embedding").alias("keys")
    keyed_nodes = stash(
        nodes.select("space", xxhash64("node").alias("tie"), "number", keys)
    )
    signatures = keyed_nodes.select(
        "space", "tie", "number", posexplode("keys").alias("pass", "key")
    )
    vectors = nodes.select("number", "embedding")
    bucket_edges = _find_large_bucket_edges(
        signatures, vectors, settings.prefix_bits(max_space_size), settings
    )
    return _find_window_edges(signatures, vectors, settings).union(bucket_edges)


def _find_large_bucket_edges(
    signatures: DataFrame,
    vectors: DataFrame,
    prefix_bits: int,
    settings: RandomProjectionConfig,
) -> DataFrame:
    """Return spanning edges for all matches within each key-prefix bucket that is too large for the window."""

    def find_tile_edges(tiles: pa.Table) -> Iterator[pa.RecordBatch]:
        node_ids, node_indices = np.unique(
            tiles["number"].to_numpy(), return_inverse=True
        )
        union_find = UnionFind(len(node_ids))
        for tile in map(slice, *find_run_bounds(tiles["tile"].to_numpy())):
            a, b = np.nonzero(
                np.triu(
                    _cosine_adjacency(tiles["embedding"][tile], settings.min_cosine), 1
                )
            )
            union_find.link(node_indices[tile][a], node_indices[tile][b])
        yield pa.record_batch(union_find.edges(node_ids))

    buckets = signatures.select(
        xxhash64("pass", "space", shiftright("key", _KEY_BITS - prefix_bits)).alias(
            "run"
        ),
        "number",
    )
    large_buckets = (
        buckets.groupBy("run")
        .agg(count("*").alias("size"))
        .where(col("size") > settings.window + 1)
    )
    members = skew_aware_join(buckets, large_buckets, ["run"], "inner").join(
        vectors, "number"
    )
    tiles = replicate_to_tiles(
        members, "run", "number", ceil(col("size") / settings.block_rows)
    )
    return map_groups(
        tiles.select("tile", "number", "embedding"),
        "tile",
        find_tile_edges,
        "a bigint, b bigint",
    )


def _find_window_edges(
    signatures: DataFrame, vectors: DataFrame, settings: RandomProjectionConfig
) -> DataFrame:
    # Blocks overlap: each one also includes the last window of rows from the previous block.
    first_block, last_block = (
        floor((col("rank") + offset) / settings.block_rows)
        for offset in (0, settings.window)
    )
    block_ids = transform(
        sequence(first_block, last_block),
        lambda block: xxhash64("pass", "space", block),
    )
    ranked = with_global_rank(signatures, "pass", "space", "key", "tie")
    keys_by_block = ranked.select(
        explode(block_ids).alias("block"), "rank", "number", "key"
    )
    schema = "block bigint, rank bigint, number bigint"
    candidates = map_groups(
        keys_by_block, "block", partial(_filter_similar_keys, settings), schema, "rank"
    )
    candidate_vectors = candidates.join(vectors, "number")
    return map_groups(
        candidate_vectors,
        "block",
        partial(_verify_candidates, settings),
        "a bigint, b bigint",
        "rank",
    )


def _filter_similar_keys(
    settings: RandomProjectionConfig, places: pa.Table
) -> Iterator[pa.RecordBatch]:
    blocks = places["block"].to_numpy()
    keys = places["key"].to_numpy()
    max_distance = settings.key_distance()
    is_candidate = np.zeros(len(places), bool)
    for lag in range(1, settings.window + 1):
        is_similar = (blocks[lag:] == blocks[:-lag]) & (
            np.bitwise_count(keys[lag:] ^ keys[:-lag]) <= max_distance
        )
        is_candidate[lag:] |= is_similar
        is_candidate[:-lag] |= is_similar
    yield from places.drop_columns("key").filter(is_candidate).to_batches()


def _verify_candidates(
    settings: RandomProjectionConfig, candidates: pa.Table
) -> Iterator[pa.RecordBatch]:
    union_find = UnionFind(len(candidates))
    ranks = candidates["rank"].to_numpy()
    for start, stop in zip(*find_run_bounds(candidates["block"].to_numpy())):
        a, b = (
            start
            + np.argwhere(
                _cosine_adjacency(
                    candidates["embedding"][start:stop], settings.min_cosine
                )
            ).T
        )
        in_window = (a < b) & (ranks[b] - ranks[a] <= settings.window)
        union_find.link(a[in_window], b[in_window])
    yield pa.record_batch(union_find.edges(candidates["number"].to_numpy()))


def _count_neighbours(
    members: DataFrame, settings: RandomProjectionConfig
) -> DataFrame:
    """Return each member's ``number``, neighbour count (``others``) and component's minimum id (``smallest``)."""

    def count_tile_neighbours(tiles: pa.Table) -> Iterator[pa.RecordBatch]:
        part, paired_part, copies = (
            tiles[name].to_numpy() for name in ("part", "facing", "copies")
        )
        neighbour_counts = np.zeros(len(tiles), np.int64)
        for tile in map(slice, *find_run_bounds(tiles["tile"].to_numpy())):
            adjacency = _cosine_adjacency(
                tiles["embedding"][tile], settings.min_cosine
            ) & (paired_part[tile, None] == part[tile])
            np.fill_diagonal(adjacency, False)
            neighbour_counts[tile] = adjacency @ copies[tile]
        yield from tiles.select(["number", "smallest"]).append_column(
            "others", [neighbour_counts]
        ).to_batches()

    min_id = F.min("first_id").cast("bigint").alias("smallest")
    components = members.groupBy("component").agg(count("*").alias("size"), min_id)
    joined = skew_aware_join(
        members.select("component", "number", "embedding", "copies"),
        components,
        ["component"],
    )
    tiles = replicate_to_tiles(
        joined, "component", "number", ceil(col("size") / settings.block_rows)
    )
    tile_counts = map_groups(
        tiles,
        "tile",
        count_tile_neighbours,
        "number bigint, smallest bigint, others bigint",
    )
    return tile_counts.groupBy("number").agg(
        F.sum("others").alias("others"), F.min("smallest").alias("smallest")
    )


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return equal-length vectors as L2-normalized matrix rows. Scaling first prevents overflow in the norm."""
    matrix = np.array(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_adjacency(vectors: pa.ChunkedArray, min_cosine: float) -> np.ndarray:
    unit_vectors = _normalize_vectors(vectors)
    return unit_vectors @ unit_vectors.T >= min_cosine
