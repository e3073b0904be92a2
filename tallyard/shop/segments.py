"""User segmentation by k-means clustering of action distributions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    var_pop,
)

from tallyard.functions.rows import all_not_null
from tallyard.sources.storage import stash

ACTIONS = ("view", "search", "add_to_cart", "remove_from_cart", "wishlist")


def build_action_profiles(behavior: DataFrame) -> DataFrame:
    """Compute each user's distinct event count and the fraction of events for each action."""
    event_count = count("*")
    return (
        behavior.where(all_not_null("user_id") & col("action").isin(*ACTIONS))
        .select("event_id", "user_id", "action")
        .distinct()
        .groupBy("user_id")
        .agg(
            event_count.alias("events"),
            *[
                (count_if(col("action") == name) / event_count).alias(name)
                for name in ACTIONS
            ],
        )
    )


def segment_users(
    profiles: DataFrame, num_segments: int = 4, max_attempts: int = 8
) -> DataFrame:
    """Assign a ``segment`` number to each profile using k-means.

    K-means can converge to a poor local optimum, so it is restarted with new seeds until a model uses
    every segment and explains over half of the variance. If none does, the best model is used.
    """
    features_df = VectorAssembler(
        inputCols=list(ACTIONS), outputCol="features"
    ).transform(stash(profiles))
    distinct_count, total_sum_of_squares = features_df.agg(
        count_distinct(*ACTIONS),
        count("*") * sum(var_pop(action) for action in ACTIONS),
    ).first()
    if distinct_count < 2:
        return features_df.drop("features").withColumn("segment", lit(0))

    def compute_loss(model: KMeansModel) -> tuple[int, float]:
        nonempty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        return (
            min(num_segments, distinct_count) - nonempty_clusters,
            model.summary.trainingCost / total_sum_of_squares,
        )

    attempts = []
    for seed in range(max_attempts):
        model = KMeans(
            k=num_segments,
            seed=seed,
            initSteps=num_segments - 1,
            tol=1e-3,
            predictionCol="segment",
        ).fit(features_df)
        attempts.append((compute_loss(model), seed, model))
        if attempts[-1][0] < (0, 0.5):
            break
    return min(attempts)[2].transform(features_df).drop("features")


def describe_segments(segmented_profiles: DataFrame) -> DataFrame:
    """Return the user count and mean action profile for each segment."""
    means = [avg(action).alias(action) for action in ACTIONS]
    return segmented_profiles.groupBy("segment").agg(count("*").alias("users"), *means)
