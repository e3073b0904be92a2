"""Resample a corpus to target shares along several dimensions by raking (Deming and Stephan, 1940).

Documents are aggregated into *cells*, one per combination of the dimensions being balanced, such as
source, language and topic. Raking (iterative proportional fitting) rescales the cells' token counts
to each dimension's targets in turn until convergence. The result is the mix that meets the targets
with the lowest relative entropy to the original distribution.

Only built-in Spark functions are used, and the cells stay distributed.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_repeat,
    ceil,
    coalesce,
    col,
    floor,
    inline,
    least,
    lit,
    log,
    map_from_arrays,
    octet_length,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyard.llm.expressions import bind, deterministic_uniform
from tallyard.operators.joins import skew_aware_join
from tallyard.sources.storage import stash

_LOG = logging.getLogger(__name__)
_KEYWORD_BYTES = 7


@dataclass(frozen=True)
class Marginal:
    """Target token shares for the values of one column.

    ``weights`` maps values to relative weights, with None for null; omitted values get no tokens.
    Without it, each value's observed share is raised to ``exponent``: 1 preserves the shares and 0
    makes them uniform. In both cases, targets are normalized to sum to 1 over the observed values.
    """

    column: str
    weights: Mapping[object, float] | None = None
    exponent: float = 0.7

    def __post_init__(self) -> None:
        if not all(0 <= weight < math.inf for weight in (self.weights or {}).values()):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight(self, value: Column, token_count: Column) -> Column:
        """Return the unnormalized target weight for a value with the given token count."""
        if self.weights is None:
            return F.pow(token_count, self.exponent)
        weights = {key: float(weight) for key, weight in self.weights.items()}
        fallback = when(value.isNull(), weights.pop(None, 0.0)).otherwise(0.0)
        if not weights:
            return fallback
        return coalesce(
            map_from_arrays(lit(list(weights)), lit(list(weights.values())))[value],
            fallback,
        )


DEFAULT_MARGINALS = (Marginal("source"), Marginal("lang"), Marginal("topic"))


def with_tokens_and_topic(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Set ``n_tokens`` and ``topic`` for a corpus that has no token counts or topic labels.

    Tokens are split on whitespace. The topic is the hash bucket of a text's keyword, its most
    frequent long word, so texts with the same keyword share a topic. The topic is null if the text
    is null, is empty or has no keyword.
    """

    def update_mode(acc: Column, word_hash: Column) -> Column:
        run_length = when(word_hash == acc[0], acc[1] + 1).otherwise(1)
        return when(
            run_length > acc[3], array(word_hash, run_length, word_hash, run_length)
        ).otherwise(array(word_hash, run_length, acc[2], acc[3]))

    def extract_features(words: Column) -> Column:
        long_words = F.filter(words, lambda word: octet_length(word) >= _KEYWORD_BYTES)
        hashes = sort_array(transform(long_words, lambda word: F.hash(word)))
        # The accumulator is [current hash, its count, most frequent hash so far, its count].
        keyword_hash = aggregate(hashes, lit([None, 0, None, 0]), update_mode)[2]
        return struct(
            size(words).cast("bigint").alias("n_tokens"),
            pmod(keyword_hash, lit(topics)).alias("topic"),
        )

    words = array_remove(split(coalesce("text", lit("")), r"\s"), "")
    return docs.drop("n_tokens", "topic").select(
        "*", inline(array(bind(words, extract_features)))
    )


def mix(
    docs: DataFrame,
    marginals: Sequence[Marginal] = DEFAULT_MARGINALS,
    token_budget: float | None = None,
    shortfall: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Add each row's sampling ``rate`` and ``copies``, the number of times it is sampled.

    ``docs`` requires ``doc_id``, ``n_tokens`` and the marginals' columns, and is read twice. The mix has
    ``token_budget`` tokens in expectation, and a rate above 1 upsamples documents. By default, rates
    are capped at 1 and the budget is the largest that loses at most a ``shortfall`` fraction of its
    tokens to the cap, so one tiny cell cannot shrink the mix. Random draws depend only on id and seed.

    Null is a valid dimension value. Null token counts are treated as 0, and a cell without tokens
    has rate 0. Rows with the same id, including null, get the same random draw. Other columns are
    preserved; existing ``rate`` and ``copies`` are replaced. Empty input returns an empty DataFrame.
    """
    cells = rake(docs, marginals)
    share_per_token = col("share") / col("tokens")
    if token_budget is None:
        target_rate = least(
            share_per_token * _max_token_budget(cells, shortfall), lit(1.0)
        )
    else:
        target_rate = share_per_token * token_budget
    rates = cells.select("cell", F.round(target_rate, 12).alias("rate"))
    keyed_docs = docs.drop("rate", "copies").select(
        _cell_key(marginals), struct("*").alias("row")
    )
    rate = coalesce("rate", lit(0.0))
    copies = ceil(rate - deterministic_uniform("row.doc_id", lit(f"mix {seed}")))
    return skew_aware_join(keyed_docs, rates, ["cell"]).select(
        "row.*", rate.alias("rate"), copies.alias("copies")
    )


def drawn(mixed_docs: DataFrame) -> DataFrame:
    """Return the sampled corpus by repeating each row of the ``mix`` output ``copies`` times."""
    repeated = mixed_docs.select(
        inline(array_repeat(struct("*"), col("copies").cast("int")))
    )
    return repeated.drop("rate", "copies")


def rake(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    tolerance: float = 1e-3,
    max_sweeps: int = 30,
) -> DataFrame:
    """Return each non-empty, positively weighted ``cell`` with its ``tokens`` and fitted ``share`` of the mix.

    Fitting converges when no step in a sweep changes a share by more than the relative ``tolerance``.
    Conflicting targets never converge; a warning is logged and the result fits the last marginal.
    """
    cells = (
        docs.groupBy(_cell_key(marginals))
        .agg(F.sum("n_tokens").alias("tokens"))
        .where(col("tokens") > 0)
    )
    for marginal in marginals:
        cells = cells.where(
            marginal.weight(col("cell")[marginal.column], col("tokens")) > 0
        )
    cells = stash(
        cells.withColumn("share", col("tokens").cast("double")).hint("rebalance")
    )
    totals = [
        _aggregate_marginal(cells, marginal).agg(F.sum("target")).first()[0]
        for marginal in marginals
    ]
    if not all(totals):
        return cells

    converged_steps = 0
    for marginal, total in list(zip(marginals, totals)) * max_sweeps:
        factors = _aggregate_marginal(cells, marginal).select(
            "value", (col("target") / total / col("share")).alias("factor")
        )
        keyed_cells = cells.withColumn("value", col("cell")[marginal.column])
        observation = Observation()
        scaled = skew_aware_join(keyed_cells, factors, ["value"], nulls_match=True)
        scaled = scaled.observe(
            observation, F.max(F.abs(col("factor") - 1)).alias("change")
        )
        cells = stash(
            scaled.select(
                "cell", "tokens", (col("share") * col("factor")).alias("share")
            )
        )
        converged_steps = (
            converged_steps + 1 if observation.get["change"] <= tolerance else 0
        )
        if converged_steps == len(marginals):
            return cells
    _LOG.warning(
        "the targets were not all met after %d sweeps; they may contradict each other",
        max_sweeps,
    )
    return cells


def _max_token_budget(cells: DataFrame, shortfall: float) -> float:
    """Estimate the largest token budget that stays within ``shortfall`` without upsampling.

    A cell is exhausted at a budget of ``tokens / share``. Cells are aggregated by that limit into
    logarithmic buckets about 1% wide.
    """
    budget_limit = col("tokens") / col("share")
    bucket = floor(100 * log(budget_limit))
    histogram = (
        cells.where("share > 0")
        .groupBy(bucket)
        .agg(F.min(budget_limit), F.sum("share"), F.sum("tokens"))
    )
    budget = exhausted_share = exhausted_tokens = 0.0
    for _, candidate, share, tokens in sorted(histogram.collect()):
        if exhausted_share - exhausted_tokens / candidate > shortfall:
            break
        budget = candidate
        exhausted_share = exhausted_share + share
        exhausted_tokens = exhausted_tokens + tokens
    return budget


def _cell_key(marginals: Sequence[Marginal]) -> Column:
    return struct(*(marginal.column for marginal in marginals)).alias("cell")


def _aggregate_marginal(cells: DataFrame, marginal: Marginal) -> DataFrame:
    sums = cells.groupBy(col("cell")[marginal.column].alias("value")).agg(
        F.sum("tokens").alias("tokens"), F.sum("share").alias("share")
    )
    return sums.select(
        "value", "share", marginal.weight(col("value"), col("tokens")).alias("target")
    )
