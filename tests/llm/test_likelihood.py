"""Tests for the quality rules against pure-Python reference counts."""

import math
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm.likelihood import (
    QualityRules,
    apply_quality_rules,
    compute_text_metrics,
    ngram_buckets,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, junk, make_edge_case_rows, prose

WORD_PATTERN = r"[^ \t-\r]+"


def reference_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_dup_lines = sum(line in lines[:index] for index, line in enumerate(lines))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        len(repeated),
    )


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id bigint")


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            ["a ", "b ", "a\n", "\n", "\r", "\v", "\x1c", " ", "é", "😀", "#", "<", "+"]
        )
    )
)
def test_text_metrics_match_reference(parts):
    assert compute_text_metrics("".join(parts).encode()) == reference_metrics(
        "".join(parts)
    )


def test_scores_are_mean_log_ratios_over_full_corpus(spark):
    rules = QualityRules(bucket_bits=12)
    half_repeated = " ".join([*"abc", *(f"w{n}" for n in range(25)), *"abc" * 7, "a"])
    rows = [
        *((n, (junk if n % 7 == 0 else prose)(n, 40 + n)) for n in range(210)),
        (210, half_repeated),
        *make_edge_case_rows(),
    ]
    trusted_ids = [n for n in range(0, 210, 2) if n % 7]
    buckets = [
        ngram_buckets((text or "").encode(), rules.bucket_bits).tolist()
        for _, text in rows
    ]
    raw_counts = Counter(bucket for doc_buckets in buckets for bucket in doc_buckets)
    target_counts = Counter(bucket for n in trusted_ids for bucket in buckets[n])
    scale = raw_counts.total() / target_counts.total()

    expected = []
    for (doc_id, text), doc_buckets in zip(rows, buckets):
        metrics = reference_metrics(text or "")
        failed = metrics[0] < 50 or 2 * metrics[4] > metrics[0]
        log_ratio = sum(
            math.log(
                (target_counts[b] * scale + rules.prior) / (raw_counts[b] + rules.prior)
            )
            for b in doc_buckets
        )
        log_ratio /= max(len(doc_buckets), 1)
        expected.append(
            (
                doc_id,
                *metrics,
                failed,
                not failed and log_ratio >= rules.min_log_ratio,
                log_ratio,
            )
        )
    assert_same_rows(
        collect_rows(
            apply_quality_rules(
                documents(spark, rows), ids(spark, [*trusted_ids, 2, None]), rules
            )
        ),
        expected,
    )


def test_rejects_junk_and_keeps_untrusted_prose(spark):
    rows = [(n, (junk if n % 7 == 0 else prose)(n, 200)) for n in range(210)]
    result_df = apply_quality_rules(
        documents(spark, rows), ids(spark, [n for n in range(0, 210, 2) if n % 7])
    )
    assert dict(collect_rows(result_df, "doc_id", "kept")) == {
        n: n % 7 > 0 for n in range(210)
    }


def test_empty_trusted_set_and_empty_input(spark):
    result_df = apply_quality_rules(
        documents(spark, [(1, junk(1, 90))]), ids(spark, [])
    )
    assert collect_rows(result_df, "kept", "log_ratio") == [(True, 0.0)]
    assert apply_quality_rules(documents(spark, []), ids(spark, [1])).count() == 0
