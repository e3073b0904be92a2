"""Tests for the quality classifier on held-out documents."""

import pytest

from tallyard.llm import queries
from tallyard.llm.ranker import TrainingConfig, rank_quality
from tallyard.llm.tables import read_corpus_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

ROWS = [(n, (junk if n % 5 == 0 else prose)(n, 30 + n % 90)) for n in range(300)]


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, quality int")
    )


@pytest.fixture
def first_third(spark):
    edge_case_labels = [(None, 1), (200, None), (201, 0), (201, 1), (5, 0), (77_777, 0)]
    return labels(
        spark, [*((n, int(n % 5 > 0)) for n in range(100)), *edge_case_labels]
    )


def test_rejects_unlabelled_junk_and_scores_edge_case_rows(spark, first_third):
    rows = [*ROWS, *make_edge_case_rows()]
    docs_df = documents(spark, rows)
    model, scores_df = rank_quality(docs_df, first_third)
    scored_rows = collect_rows(scores_df)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores_by_id = dict(scored_rows)
    assert sum((scores_by_id[n] >= 0.5) != (n % 5 > 0) for n in range(100, 300)) <= 2
    assert scores_by_id[9000] == scores_by_id[9001]
    filtered_df = model.keep(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(filtered_df, "doc_id"),
        [(doc_id,) for doc_id, score in scored_rows if score >= 0.5],
    )


def test_decision_threshold_matches_configured_corpus_quantile(spark, first_third):
    _, scores_df = rank_quality(
        documents(spark, ROWS),
        first_third,
        TrainingConfig(max_labelled=40, reject_share=0.6),
    )
    assert scores_df.where("score < 0.5").count() == 180


def test_duplicate_rows_do_not_skew_training_sample(spark, first_third):
    config = TrainingConfig(max_labelled=40)
    base_model, dup_model = (
        rank_quality(documents(spark, ROWS[:100] * n), first_third, config)[0]
        for n in (1, 40)
    )
    assert any(base_model.weights) and dup_model.weights == base_model.weights


def test_single_class_labels_give_neutral_scores_and_empty_input_gives_no_rows(spark):
    _, scores_df = rank_quality(
        documents(spark, ROWS[:9]), labels(spark, [(1, 1), (2, 1)])
    )
    assert set(collect_rows(scores_df, "score")) == {(0.5,)}
    assert rank_quality(documents(spark, []), labels(spark, []))[1].count() == 0


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    held_out_df = queries.quality_scores(spark, data_dir).where("held_out")
    results = collect_rows(
        held_out_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id"),
        "quality",
        "predicted",
    )
    for label in (0, 1):
        predictions = [predicted for quality, predicted in results if quality == label]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
