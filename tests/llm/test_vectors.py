"""Tests for embedding near-duplicate grouping against a brute-force pairwise comparison."""

import math

import numpy as np

from tallyard.llm.vectors import RandomProjectionConfig, find_near_duplicate_vectors
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import find_connected_components, with_conflicting_columns


def collect_duplicate_groups(
    spark, rows, config=RandomProjectionConfig(), kind="float"
):
    embeddings_df = spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{kind}>, label int"
    )
    return collect_rows(
        find_near_duplicate_vectors(with_conflicting_columns(embeddings_df), config)
    )


def test_edges_match_brute_force_when_group_exceeds_block_size(spark, many_partitions):
    rng = np.random.default_rng(3)
    originals = rng.standard_normal((600, 32))
    borderline = originals[:200] + 0.2 * rng.standard_normal((200, 32))
    cluster = originals[-1] + 0.11 * rng.standard_normal((300, 32))
    vectors = np.concatenate((originals, borderline, cluster, cluster[:20])).astype(
        np.float32
    )
    labels = np.arange(len(vectors)) % 2
    rows = [
        (n, vector.tolist(), int(label))
        for n, (vector, label) in enumerate(zip(vectors, labels))
    ]

    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    assert 50 < adjacency[600:800].sum() < 170
    groups = find_connected_components(
        range(len(rows)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()), min(groups[n]), n == min(groups[n]))
        for n in range(len(rows))
    ]
    assert_same_rows(
        collect_duplicate_groups(
            spark,
            rows,
            RandomProjectionConfig(window=32, block_rows=64, miss_rate=1e-5),
        ),
        expected,
    )


def test_finds_pairs_in_dense_cluster_just_below_similarity_threshold(
    spark, many_partitions
):
    rng = np.random.default_rng(5)
    cluster = np.ones(128) + 0.18 * rng.standard_normal((1500, 128))
    vectors = np.concatenate(
        (cluster, cluster + 0.18 * rng.standard_normal(cluster.shape))
    )
    rows = [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)]

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(len(rows), dtype=bool)
    groups = find_connected_components(
        range(len(rows)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()), min(groups[n]), n == min(groups[n]))
        for n in range(len(rows))
    ]
    assert sum(n_links > 0 and is_kept for _, n_links, _, is_kept in expected) > 1000
    assert_same_rows(
        collect_duplicate_groups(
            spark,
            rows,
            RandomProjectionConfig(window=8, block_rows=256, miss_rate=1e-5),
            "double",
        ),
        expected,
    )


def test_invalid_vectors_are_singletons_and_same_direction_vectors_are_grouped(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]]
    singletons = [
        *((n, vector, 1) for n, vector in enumerate(invalid * 2)),
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    singletons += [(22, [1.0, 2.0], 2), (23, [1.0, 2.0, 0.0], 1), (24, [-1.0, -2.0], 1)]
    duplicates = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    expected = [
        *((n, 0, n, True) for n, _, _ in singletons),
        *((n, 3, 30, n == 30) for n, _, _ in duplicates),
    ]
    assert_same_rows(
        collect_duplicate_groups(spark, [*singletons, *duplicates], kind="double"),
        expected,
    )


def test_pass_count_increases_with_dataset_size():
    assert (
        RandomProjectionConfig().passes_for(10)
        < RandomProjectionConfig().passes_for(10**5)
        < RandomProjectionConfig().passes_for(10**10)
        < 50
    )


def test_empty_input(spark):
    assert collect_duplicate_groups(spark, []) == []
