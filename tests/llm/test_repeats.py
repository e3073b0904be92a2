"""Tests for substring deduplication against a brute-force sliding-window count."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm import bwt
from tallyard.llm.repeats import remove_duplicate_substrings
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, prose


def reference_removal(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[start : start + min_length]
        for data in texts
        for start in range(len(data) - min_length + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if counts[data[start : start + min_length]] > 1:
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_reference(spark, rows, min_length, **options):
    actual = collect_rows(
        remove_duplicate_substrings(documents(spark, rows), min_length, **options)
    )
    actual = [
        (doc_id, size, [(s["start"], s["end"]) for s in spans], kept_bytes)
        for doc_id, size, spans, kept_bytes in actual
    ]
    assert_same_rows(actual, reference_removal(rows, min_length))


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("ab\0c", min_size=1, max_size=120), st.integers(1, 30))
def test_lcp_array_is_exact_up_to_limit(text, limit):
    data = np.frombuffer(text.encode(), np.uint8)
    suffix_array = bwt.build_suffix_array(data, limit)
    prefixes = [(text * (limit + 1))[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert bwt.build_lcp_array(data[suffix_array - 1], limit).tolist() == expected


def test_removes_only_duplicate_substrings_of_at_least_min_length(spark):
    letters = "".join(random.Random(1).choices("abcdefghijklmnop", k=900))
    long_text = make_edge_case_rows()[4][1]
    passage = prose(7, 90)
    texts = [
        *(f"{n}{letters[:200]}{n}" for n in "12"),
        *(f"{n}{letters[200:399]}{n}" for n in "34"),
        # Two documents each contain half of a string that a third contains in full.
        letters[400:550],
        letters[550:700],
        letters[400:700],
        "z" * 200,
        "y" * 201,
        "ab" * 40_000,
        "é😀" * 60,
        f"{passage} {prose(8, 40)} {passage}",
        *(
            f"{prose(seed, 30)} {passage[seed:]} {prose(seed + 50, 30)}"
            for seed in range(10, 16)
        ),
        long_text[28_000:36_000],
    ]
    assert_matches_reference(spark, [*enumerate(texts), *make_edge_case_rows()], 200)


def test_splitting_oversized_buckets_preserves_results(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randrange(150))) for _ in range(80)
    ]
    assert_matches_reference(spark, list(enumerate(texts)), 16, max_home_bytes=120)


def test_empty_input_and_invalid_min_length(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="min_length"):
        remove_duplicate_substrings(documents(spark, []), 0)
