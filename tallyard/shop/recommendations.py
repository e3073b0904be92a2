"""Product recommendations based on user category affinity and product popularity.

The model assumes a user picks a category based on their history, smoothed with a global prior, and
then a product by its popularity in that category. Only the top-ranked products in each category can
therefore be among a user's top recommendations, which avoids a cross join of users and products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tallyard.functions.rows import all_not_null
from tallyard.operators.calendar import get_holdout_cutoff
from tallyard.operators.joins import skew_aware_join
from tallyard.operators.ranking import get_top_n_per_key
from tallyard.operators.timeline import Timeline
from tallyard.sources.storage import stash

_OVERALL = "all products"
_USER_PRODUCT_KEY = ["user_id", "product_id"]
_RANKS_PER_ROW = 1024


def split_browsing(
    behavior: DataFrame, holdout_days: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Split valid behavior events into a training set and a holdout set of the most recent days."""
    valid_events = behavior.where(all_not_null(*_USER_PRODUCT_KEY, "event_time"))
    is_training = col("event_time") < get_holdout_cutoff(
        valid_events, "event_time", holdout_days, whole_days=True
    )
    return valid_events.where(is_training), valid_events.where(~is_training)


class Recommender:
    """A recommender built from user history and overall and per-category popularity rankings (``charts``)."""

    def __init__(self, behavior: DataFrame):
        self.seen = stash(
            behavior.groupBy(*_USER_PRODUCT_KEY).agg(
                F.max("category").alias("category")
            )
        )
        self.charts = stash(_rank_by_popularity(self.seen))
        seen_by_ranking = skew_aware_join(
            self.seen,
            self.charts.select("product_id", "chart"),
            ["product_id"],
            "inner",
        )
        self.tastes = stash(
            seen_by_ranking.groupBy("user_id", "chart").agg(count("*").alias("seen"))
        )

    def suggest(self, top_n: int = 10, smoothing: float = 2.0) -> DataFrame:
        """Return up to ``top_n`` highest-scoring unseen products per user.

        The global prior has the same weight as ``smoothing`` products in the user's own history.
        """
        interaction_totals = self.charts.groupBy("chart").agg(
            F.sum("users").alias("size")
        )
        is_overall = col("chart") == _OVERALL
        prior_weight = smoothing / self.seen.agg(count("*")).scalar()
        user_weight = when(is_overall, 0).otherwise(col("seen") / col("size"))
        affinities = skew_aware_join(
            self.tastes, interaction_totals, ["chart"], "inner"
        ).withColumn("weight", user_weight + prior_weight)
        return self._best_unseen(affinities, top_n)

    def most_popular(self, top_n: int = 10) -> DataFrame:
        """Return the popularity baseline: each user's top unseen products by distinct user count."""
        overall = self.tastes.where(col("chart") == _OVERALL)
        return self._best_unseen(overall.withColumn("weight", lit(1.0)), top_n)

    def evaluate(
        self, recommendations: DataFrame, holdout: DataFrame, top_n: int = 10
    ) -> DataFrame:
        """Compute model and baseline hit rates over known users with a new product in the holdout set."""
        new_interactions = (
            holdout.select(*_USER_PRODUCT_KEY)
            .distinct()
            .join(self.seen, _USER_PRODUCT_KEY, "left_anti")
        )
        user_hits = (
            new_interactions.join(
                recommendations.select(*_USER_PRODUCT_KEY, lit(1).alias("hit")),
                _USER_PRODUCT_KEY,
                "left",
            )
            .join(
                self.most_popular(top_n).select(
                    *_USER_PRODUCT_KEY, lit(1).alias("baseline_hit")
                ),
                _USER_PRODUCT_KEY,
                "left",
            )
            .groupBy("user_id")
            .agg(
                *[
                    zeroifnull(F.max(name)).alias(name)
                    for name in ("hit", "baseline_hit")
                ]
            )
            .join(self.tastes.where(col("chart") == _OVERALL), "user_id", "semi")
        )
        return user_hits.agg(
            count("*").alias("users"),
            avg("hit").alias("hit_rate"),
            avg("baseline_hit").alias("baseline_hit_rate"),
        )

    def _best_unseen(self, affinities: DataFrame, top_n: int) -> DataFrame:
        """Score candidates from each of a user's rankings and return the ``top_n`` unseen products.

        If a user has seen n products in a ranking, its top ``top_n`` unseen products are within the
        first n + ``top_n`` ranks, so the candidate set grows only with the user's history. Long rank
        ranges are split into chunks and repartitioned across tasks.
        """
        max_rank = col("seen") + top_n
        rank_chunk = sequence(
            "from_place", least(col("from_place") + (_RANKS_PER_ROW - 1), max_rank)
        )
        candidate_ranks = (
            affinities.withColumn(
                "from_place", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
            )
            .repartition("user_id", "chart", "from_place")
            .select("user_id", "chart", "weight", explode(rank_chunk).alias("place"))
        )
        candidates = (
            skew_aware_join(candidate_ranks, self.charts, ["chart", "place"], "inner")
            .groupBy(*_USER_PRODUCT_KEY)
            .agg(F.max(col("weight") * col("users")).alias("score"))
            .join(self.seen, _USER_PRODUCT_KEY, "left_anti")
        )
        top_candidates = get_top_n_per_key(
            candidates, ["user_id"], [desc("score"), "product_id"], top_n
        )
        return top_candidates.select("user_id", "ranking", "product_id")


def _rank_by_popularity(interactions: DataFrame) -> DataFrame:
    """Compute each product's rank (``place``) by user count, overall and in its most frequent category."""
    products = stash(
        interactions.groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("users"),
            F.max(struct("count", "category"))["category"].alias("category"),
        )
    )
    ranking_keys = array(lit(_OVERALL), concat_ws(" ", lit("category"), "category"))
    entries = products.select(
        "product_id", "users", explode(ranking_keys).alias("chart")
    )
    return (
        Timeline.of(entries, ["chart"], [desc("users"), "product_id"])
        .with_running_sum(lit(1), "place")
        .rows
    )
