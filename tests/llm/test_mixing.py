"""Tests for raking (iterative proportional fitting) against its invariants and a NumPy reference."""

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyard.llm.mixing import Marginal, drawn, mix, rake, with_tokens_and_topic
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    with_conflicting_columns,
)

SOURCES = ["web", "books", "code"]
LANGS = ["en", None]
TOPICS = [0, 1]
COUNTS = np.array(
    [[[900, 700], [300, 350]], [[200, 120], [90, 80]], [[150, 160], [40, 60]]]
)
SCHEMA = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"


@pytest.fixture
def corpus(spark):
    cells = zip(itertools.product(SOURCES, LANGS, TOPICS), COUNTS.ravel())
    rows = [
        (n, *cell, 10)
        for n, cell in enumerate(cell for cell, count in cells for _ in range(count))
    ]
    edge_case_rows = [
        (None, "web", "en", 0, None),
        (None, "unlisted", "en", 0, 500),
        (7, "web", "silent", 1, 0),
    ]
    return with_conflicting_columns(
        spark.createDataFrame([*rows, *edge_case_rows], SCHEMA)
    )


def test_sampling_rates_match_reference_and_sample_matches_targets(spark, corpus):
    marginals = [
        Marginal("source", {"web": 5, "books": 3, "code": 2, "absent": 9}),
        Marginal("lang", exponent=0),
        Marginal("topic", exponent=1),
    ]
    fitted = COUNTS / COUNTS.sum()
    targets = [[0.5, 0.3, 0.2], [0.5, 0.5], COUNTS.sum(axis=(0, 1)) / COUNTS.sum()]
    for axis in [0, 1, 2] * 50:
        margin = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted = fitted * np.reshape(targets[axis], margin.shape) / margin
    expected = dict(
        zip(
            itertools.product(SOURCES, LANGS, TOPICS),
            (fitted / COUNTS / (fitted / COUNTS).max()).ravel(),
        )
    )
    expected |= {("unlisted", "en", 0): 0, ("web", "silent", 1): 0}

    mixed_df = mix(corpus, marginals, shortfall=0)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(mixed_df))
    rates = {
        tuple(cell): rate
        for *cell, rate in collect_rows(mixed_df, "source", "lang", "topic", "rate")
    }
    assert rates == pytest.approx(expected, rel=2e-3)
    assert set(collect_rows(mixed_df, "copies")) == {(0,), (1,)}
    sample = [source for (source,) in collect_rows(drawn(mixed_df), "source")]
    assert [sample.count(source) / len(sample) for source in SOURCES] == pytest.approx(
        [0.5, 0.3, 0.2], abs=0.04
    )


def test_large_token_budget_upsamples_independently_of_partitioning(spark, corpus):
    mixed_dfs = [
        mix(df, [Marginal("topic")], token_budget=80_000)
        for df in (corpus, corpus.repartition(7))
    ]
    assert_same_rows(*(collect_rows(df, "doc_id", "copies") for df in mixed_dfs))
    assert drawn(mixed_dfs[0]).agg(F.sum("n_tokens")).first()[0] == pytest.approx(
        80_000, rel=0.02
    )


def test_tiny_source_is_fully_sampled_without_shrinking_mix(spark):
    df = spark.createDataFrame(
        [(1, "web", "en", 0, 10**9), (2, "leaflet", "en", 0, 3)], SCHEMA
    )
    assert [
        rate for (rate,) in collect_rows(mix(df, [Marginal("source")]), "rate")
    ] == [1, 1]


@pytest.mark.parametrize(
    "weights, rates",
    [
        ({"en": 1, None: 3}, [0.25, 0.75]),
        ({None: 1}, [0, 1]),
        ({"en": 1}, [1, 0]),
        ({}, [0, 0]),
    ],
)
def test_explicit_weights_apply_to_null_values(spark, weights, rates):
    df = spark.createDataFrame(
        [(0, "web", "en", 0, 100), (1, "web", None, 0, 100)], SCHEMA
    )
    mixed_df = mix(df, [Marginal("lang", weights)], token_budget=100)
    assert dict(collect_rows(mixed_df, "doc_id", "rate")) == dict(enumerate(rates))


@pytest.mark.parametrize("weight", [-1, np.nan, np.inf])
def test_rejects_negative_or_non_finite_weight(weight):
    with pytest.raises(ValueError, match="weights of source"):
        Marginal("source", {"web": 1, "books": weight})


def test_logs_contradictory_targets(spark, caplog):
    df = spark.createDataFrame(
        [(1, "web", "en", 0, 5), (2, "books", "de", 0, 5)], SCHEMA
    )
    cells_df = rake(
        df,
        [Marginal("source", {"web": 9, "books": 1}), Marginal("lang", exponent=0)],
        max_sweeps=2,
    )
    assert collect_rows(cells_df, "share") == [(0.5,), (0.5,)]
    assert "contradict" in caplog.text


def test_texts_with_same_dominant_word_share_topic(spark):
    keywords = ["volcanoes", "harpsichord", "beekeeping", "glaciers"]
    texts = [
        f"{prefix} {word} and\t{word}"
        for word in keywords
        for prefix in ("moreover", "therefore although")
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    annotated_df = with_tokens_and_topic(documents(spark, rows), topics=1000)
    assert_same_rows(
        collect_rows(annotated_df, "doc_id", "n_tokens"),
        [(n, len((t or "").encode().split())) for n, t in rows],
    )
    topics = dict(collect_rows(annotated_df, "doc_id", "topic"))
    assert (
        all(topics[n] == topics[n + 1] for n in range(0, 8, 2))
        and len({topics[n] for n in range(8)}) == 4
    )
    assert topics[9000] is topics[9001] is None


def test_empty_input(spark):
    assert drawn(mix(spark.createDataFrame([], SCHEMA))).count() == 0
