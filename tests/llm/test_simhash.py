"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from tallyard.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    find_connected_components,
    make_edge_case_rows,
    get_physical_plan,
    prose,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_groups(fingerprints, max_distance=4):
    pairs = itertools.combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


@pytest.fixture(scope="module")
def rows():
    originals = [prose(seed, 600) for seed in range(6)]
    variants = [
        f"{text} {prose(n_extra, n_extra)}"
        for text in originals
        for n_extra in range(1, 12, 2)
    ]
    texts = [
        *variants,
        *originals,
        originals[0].upper().replace("SS", "ß").replace("Ñ", "ñ"),
        "a b",
        "A\tB",
        "É",
        "é",
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


def test_groups_match_brute_force(spark, rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(fingerprints)
    assert max(map(len, groups.values())) > 2

    def get_min_doc_id(group):
        return min(
            (
                n
                for (n, _), fp in zip(rows, fingerprints)
                if fp in group and n is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, fp, get_min_doc_id(groups[fp]))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    assert_same_rows(
        collect_rows(find_near_duplicate_groups(documents(spark, rows))), expected
    )


def test_keeps_one_row_per_group_without_shuffle_after_join(
    spark, rows, many_partitions
):
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    fingerprints = {
        text: SimHashConfig().fingerprint((text or "").encode()) for _, text in rows
    }
    groups = reference_groups(fingerprints.values())
    first_row_by_group = {}
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        first_row_by_group.setdefault(min(groups[fingerprints[row[1]]]), row)
    assert deduplicated_df.columns == docs_df.columns
    assert (
        "Exchange"
        not in get_physical_plan(deduplicated_df).partition("SortMergeJoin")[0]
    )
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id", "text"), first_row_by_group.values()
    )


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(part_rows=16),
        SimHashConfig(max_distance=3, segment_bits=8, grid_bands=1, part_rows=40),
    ],
)
def test_edges_preserve_connectivity_in_chains_and_dense_cells(
    spark, many_partitions, configure, settings
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(5)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    center = rng.getrandbits(64)
    cluster = [flip_bits(center, 4) for _ in range(250)]
    chain = list(
        itertools.accumulate(
            (rng.randint(1, 5) for _ in range(250)), flip_bits, initial=0
        )
    )
    fingerprints = [to_signed_int64(value) for value in cluster + chain]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    actual = find_connected_components(
        fingerprints, collect_rows(build_fingerprint_edges(fingerprints_df, settings))
    )
    assert actual == reference_groups(fingerprints, settings.max_distance)


@pytest.mark.parametrize("bits", [2, 4, 8])
def test_point_hamming_distance_equals_manhattan_distance_of_bit_counts(bits):
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, 200)
    counts = (
        np.unpackbits(fingerprints.view(np.uint8))
        .reshape(200, -1, bits)
        .sum(axis=2, dtype=int)
    )
    points = SimHashConfig(segment_bits=bits).points(fingerprints).view(np.uint64)
    assert np.array_equal(
        np.bitwise_count(points[1:] ^ points[:-1]),
        np.abs(np.diff(counts, axis=0)).sum(axis=1),
    )


def test_fingerprint_accumulates_bit_counts_across_blocks():
    assert SimHashConfig().fingerprint(b"la " * 200_000) == reference_fingerprint(
        "la la la la"
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
