"""Quality filtering using fixed thresholds on text metrics and a trusted-to-raw likelihood ratio.

Unigrams and bigrams are hashed into buckets, as in Xie et al., "Data selection for language
models via importance resampling" (2023). One multinomial over the buckets is estimated from the
trusted documents and another from the full corpus. A text's score is the mean log ratio of the
two over its n-grams.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyard.llm.frames import (
    broadcast_if_small,
    iter_values,
    apply_text_udf,
    to_utf8_bytes,
)
from tallyard.operators.joins import skew_aware_join

# Runs of word characters, and runs of punctuation.
_TOKEN_RE = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\t-\r ]+")
_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_CHAR_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and model settings for quality filtering.

    A text passes if it has at least ``min_words`` words, at most ``max_repeat_percent`` percent of
    them in repeated trigrams, and a score of at least ``min_log_ratio``. Typical text scores about 0
    whether or not the corpus contains low-quality text, so the threshold leaves a margin below 0.

    There are 2 ** ``bucket_bits`` hash buckets. Each is smoothed with ``prior`` pseudocounts at the
    corpus's overall trusted rate, so rare n-grams have little effect on the score.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.3
    bucket_bits: int = 18
    prior: float = 10.0


def apply_quality_rules(
    docs: DataFrame, trusted_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``TEXT_METRICS``, ``base_failed``, ``kept`` and ``log_ratio`` for each input row.

    ``trusted_docs`` holds the ``doc_id`` of each high-quality reference document. ``base_failed`` flags
    rows that fail the fixed thresholds. ``kept`` flags rows that pass them and also have a
    ``log_ratio`` at or above the minimum.

    Null text is treated as empty: all its metrics are 0 and it fails. With no trusted text, every
    ratio is 0. Duplicate rows are each counted and get identical results; a null id is never trusted.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    log_ratios = docs.sparkSession.sparkContext.broadcast(
        compute_log_ratios(docs, trusted_docs, rules)
    )

    def score_text(text: bytes) -> tuple:
        buckets = ngram_buckets(text, rules.bucket_bits)
        return *compute_text_metrics(text), float(
            log_ratios.value[buckets].sum() / max(len(buckets), 1)
        )

    metrics_schema = ", ".join(f"{name} bigint" for name in TEXT_METRICS)
    scored = docs.select(
        "doc_id",
        apply_text_udf(score_text, f"{metrics_schema}, log_ratio double").alias(
            "figures"
        ),
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    passed = ~base_failed & (col("log_ratio") >= rules.min_log_ratio)
    return scored.select("doc_id", "figures.*").select(
        "doc_id",
        *TEXT_METRICS,
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        "log_ratio",
    )


def compute_log_ratios(
    docs: DataFrame, trusted_docs: DataFrame, rules: QualityRules = QualityRules()
) -> np.ndarray:
    """Compute each bucket's log probability ratio of trusted text to all text in a single scan."""
    num_buckets = 2**rules.bucket_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        other_counts, target_counts = np.zeros((2, num_buckets), np.int64)
        for batch in batches:
            for text, is_trusted in zip(
                iter_values(batch["text"]), iter_values(batch["trusted"])
            ):
                np.add.at(
                    target_counts if is_trusted else other_counts,
                    ngram_buckets(text, rules.bucket_bits),
                    1,
                )
        buckets = np.flatnonzero(other_counts + target_counts)
        yield pa.record_batch(
            {
                "bucket": buckets,
                "raw": (other_counts + target_counts)[buckets],
                "target": target_counts[buckets],
            }
        )

    trusted_ids = broadcast_if_small(
        trusted_docs.select("doc_id").distinct()
    ).withColumn("trusted", lit(True))
    flagged = skew_aware_join(
        docs.select("doc_id", to_utf8_bytes("text").alias("text")),
        trusted_ids,
        ["doc_id"],
    )
    partial_counts = flagged.mapInArrow(
        count_ngrams, "bucket bigint, raw bigint, target bigint"
    )
    counts = partial_counts.groupBy("bucket").sum("raw", "target").toArrow()
    buckets, raw_counts, target_counts = (
        column.to_numpy() for column in counts.columns
    )
    log_ratios = np.zeros(num_buckets)
    if target_counts.any():
        trusted_rate = target_counts.sum() / raw_counts.sum()
        log_ratios[buckets] = np.log(
            (target_counts / trusted_rate + rules.prior) / (raw_counts + rules.prior)
        )
    return log_ratios


def ngram_buckets(text: bytes, bucket_bits: int) -> np.ndarray:
    """Return the hash bucket of every unigram and bigram in a text."""
    token_hashes = np.fromiter(map(zlib.crc32, _TOKEN_RE.findall(text)), np.uint64)
    ngrams = np.concatenate((token_hashes, token_hashes[:-1] << 32 | token_hashes[1:]))
    return (ngrams * _HASH_MULTIPLIER >> 64 - bucket_bits).view(np.int64)


def compute_text_metrics(text: bytes) -> tuple[int, int, int, int, int]:
    """Compute the ``TEXT_METRICS`` of a text, splitting words on ASCII whitespace.

    Returns the counts of words, code points in words, symbols, non-blank lines that duplicate an
    earlier line, and words covered by a trigram that occurs more than once.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_mask = np.zeros(len(words), bool)
    if len(trigram_counts) < len(trigrams):
        starts = np.flatnonzero(
            np.fromiter(map(trigram_counts.get, trigrams), np.int64) > 1
        )
        repeat_mask[starts[:, None] + np.arange(3)] = True
    return (
        len(words),
        len(text.translate(None, _NON_WORD_CHAR_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        int(repeat_mask.sum()),
    )
