"""A quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A document's *strength* is a weighted sum of its text features. The probability that it is preferred
to another document is the sigmoid of their difference in strength. The weights minimise the logistic
loss over pairs of a positive and a negative example. A ranking has no natural zero, so the decision
threshold is set at a quantile of the strengths over the whole corpus.
"""

from __future__ import annotations

import math
import operator
import string
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    crc32,
    exp,
    floor,
    lit,
    zip_with,
)

from tallyard.llm.expressions import deterministic_uniform
from tallyard.llm.frames import apply_text_udf
from tallyard.operators.joins import skew_aware_join
from tallyard.operators.quantiles import exact_quantile
from tallyard.sources.storage import stash

_BYTE_CLASSES = (
    *(
        chars.encode()
        for chars in (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            " ",
            "\n",
        )
    ),
    *(char.encode() for char in string.punctuation),
    bytes([*range(9), *range(14, 32)]),
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES], float
)
_NUM_FEATURES = len(_BYTE_CLASSES) + 6
# Strengths are quantized to this many steps per unit so that an exact quantile can be computed.
_QUANTIZATION_SCALE = 10**6


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the quality ranker.

    The weights are fitted on at most ``max_labelled`` labelled documents, sampled by hash. Each is paired
    with ``pairs_per_document`` examples of the opposite class. ``reject_share`` is the corpus quantile
    below which documents are rejected; by default, it is estimated from the labels.
    """

    max_labelled: int = 20_000
    pairs_per_document: int = 4
    ridge: float = 1e-5
    reject_share: float | None = None


@dataclass(frozen=True)
class Ranker:
    """A fitted linear model with a decision threshold on document strength."""

    weights: tuple[float, ...]
    threshold: float = 0.0

    def strength(self, features: Column) -> Column:
        """Return the weighted sum of a ``text_features`` array."""
        terms = zip_with(
            features, lit(list(self.weights)), lambda value, weight: value * weight
        )
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    def score(self, features: Column) -> Column:
        """Return the probability of being preferred to a document at the threshold. Scores of 0.5 or more pass."""
        return _sigmoid(self.strength(features) - self.threshold)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to rows whose ``text`` scores at least 0.5, preserving all columns. No text is shuffled."""
        return docs.where(
            self.score(apply_text_udf(text_features, "array<float>")) >= 0.5
        )


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the fixed one-third holdout set used for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def text_features(text: bytes) -> np.ndarray:
    """Compute byte class frequencies, repetition ratios and length features for a whole text."""
    words = text.split()
    lines = [line for line in text.splitlines() if line]
    num_words = max(len(words), 1)
    byte_class_freqs = (
        _BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1)
    )
    lexical_features = (
        (len(words) - len(set(words))) / num_words,
        (num_words - 1 - len(set(zip(words, words[1:])))) / num_words,
        sum(map(operator.eq, words, words[1:])) / num_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        math.log(num_words) / 10,
        math.log1p(len(text) / num_words) / 10,
    )
    return np.concatenate(
        (np.sqrt(byte_class_freqs), lexical_features), dtype=np.float32
    )


def rank_quality(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> tuple[Ranker, DataFrame]:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) and return the model and each row's ``doc_id`` and ``score``.

    Scores depend only on the text, so identical texts tie, and ties at the threshold pass. Null text
    is scored as empty. Labels that are null, conflicting or have no matching document are ignored.
    Rows with a null ID are scored but excluded from training. Duplicate rows count as one example, so
    they cannot dominate the sample. Unless both classes are present, no model is fitted and every
    score is 0.5. Other columns are ignored. Empty input returns no rows.
    """
    doc_features = stash(
        docs.select(
            "doc_id", apply_text_udf(text_features, "array<float>").alias("features")
        )
    )
    features, is_positive = _sample_training_examples(
        doc_features, labels, training.max_labelled
    )
    ranker = Ranker((0.0,) * _NUM_FEATURES)
    if is_positive.any() and not is_positive.all():
        weights = _minimise_logistic_loss(
            _pairwise_differences(features, is_positive, training.pairs_per_document),
            training.ridge,
        )
        strengths = doc_features.select(
            Ranker(tuple(weights.tolist())).strength(col("features")).alias("strength")
        )
        strengths = stash(strengths)
        reject_share = training.reject_share
        if reject_share is None:
            reject_share = _estimate_bad_fraction(
                strengths, features @ weights, is_positive, training.ridge
            )
        ranker = Ranker(
            tuple(weights.tolist()),
            _quantile(
                strengths, Fraction(reject_share).limit_denominator(_QUANTIZATION_SCALE)
            ),
        )
    return ranker, doc_features.select(
        "doc_id", ranker.score(col("features")).alias("score")
    )


def _sample_training_examples(
    doc_features: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    mean_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    labelled = skew_aware_join(
        doc_features, mean_labels.where(col("quality").isin(0, 1)), ["doc_id"], "inner"
    )
    # Downsample first so that only about twice the sample size in feature rows reaches the join and the sort.
    sample_key = deterministic_uniform("doc_id")
    downsampled = labelled.where(
        sample_key * labelled.select("doc_id").distinct().count() < 2 * max_examples
    ).distinct()
    sample = downsampled.orderBy(sample_key, "features").limit(max_examples).toArrow()
    features = sample["features"].combine_chunks().flatten().to_numpy().astype(float)
    return features.reshape(-1, _NUM_FEATURES), sample["quality"].to_numpy() == 1


def _pairwise_differences(
    features: np.ndarray, is_positive: np.ndarray, pairs_per_document: int
) -> np.ndarray:
    """Return the positive example's features minus the negative example's for each sampled pair."""
    rng = np.random.default_rng(0)
    doc_idx = np.repeat(np.arange(len(is_positive)), pairs_per_document)
    positive_idx = np.where(
        is_positive[doc_idx],
        doc_idx,
        rng.choice(np.flatnonzero(is_positive), len(doc_idx)),
    )
    negative_idx = np.where(
        is_positive[doc_idx],
        rng.choice(np.flatnonzero(~is_positive), len(doc_idx)),
        doc_idx,
    )
    return features[positive_idx] - features[negative_idx]


def _minimise_logistic_loss(design_matrix: np.ndarray, ridge: float) -> np.ndarray:
    """Fit weights that minimise the mean of ``log(1 + exp(-row @ weights))`` plus an L2 penalty, using damped Newton steps."""

    def compute_loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(design_matrix @ candidate)).mean()
            + ridge / 2 * candidate @ candidate
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        error_prob = np.exp(-np.logaddexp(0, design_matrix @ weights))
        gradient = ridge * weights - error_prob @ design_matrix / len(design_matrix)
        hessian = (
            design_matrix.T * (error_prob * (1 - error_prob))
        ) @ design_matrix / len(design_matrix) + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-12:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
    return weights


def _estimate_bad_fraction(
    strengths: DataFrame,
    train_strengths: np.ndarray,
    is_positive: np.ndarray,
    ridge: float,
) -> Fraction:
    """Calibrate strengths to the probability of a negative label (Platt scaling) and average it over the corpus."""
    midpoint = (
        train_strengths[is_positive].mean() + train_strengths[~is_positive].mean()
    ) / 2
    design_matrix = np.column_stack(
        (train_strengths - midpoint, np.ones(len(is_positive)))
    )
    slope, intercept = _minimise_logistic_loss(
        design_matrix * np.where(is_positive, -1, 1)[:, None], ridge / 100
    ).tolist()
    negative_prob = _sigmoid((col("strength") - float(midpoint)) * slope + intercept)
    expected_negatives, num_docs = strengths.agg(
        F.sum(negative_prob), count("*")
    ).first()
    return Fraction(round(expected_negatives), num_docs)


def _quantile(strengths: DataFrame, probability: Fraction) -> float:
    if not 0 < probability < 1:
        return math.inf if probability > 0 else -math.inf
    quantized = strengths.select(
        lit(0).alias("corpus"),
        floor(col("strength") * _QUANTIZATION_SCALE).alias("steps"),
    )
    bounds = exact_quantile(
        quantized,
        ["corpus"],
        "steps",
        probability,
        bin_width=_QUANTIZATION_SCALE // 100,
    ).first()
    return (bounds["lower"] + bounds["upper"]) / 2 / _QUANTIZATION_SCALE


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))
