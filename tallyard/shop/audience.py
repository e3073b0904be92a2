"""Estimate distinct users and heavy hitters with fixed-size sketches, without shuffling user IDs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    count,
    date_add,
    explode,
    inline,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tallyard.functions.rows import all_not_null, unpivot_values
from tallyard.functions.times import utc_date


def estimate_audience(behavior: DataFrame, lg_nom_entries: int = 13) -> DataFrame:
    """Return event counts and estimated daily and trailing 7-day distinct users per date and category.

    A null category represents all events for the day. Events are scanned once into a theta sketch
    per day and category, and all estimates come from unions of those sketches. A theta sketch retains
    the ``2 ** lg_nom_entries`` smallest hashes, so it is exact up to that many users, has about 1%
    error beyond that, and is unaffected by duplicates or row order.
    """
    lg_k = lit(lg_nom_entries)
    daily_sketches = (
        behavior.where(all_not_null("user_id", "event_time"))
        .groupBy(utc_date("event_time").alias("day"), "category")
        .agg(
            count("*").alias("events"),
            theta_sketch_agg(xxhash64("user_id"), lg_k).alias("users"),
        )
    )
    is_same_day = col("day") == col("event_date")
    return (
        daily_sketches.withColumn(
            "category", explode(array_distinct(array("category", lit(None))))
        )
        .withColumn(
            "event_date",
            explode(array(*[date_add("day", offset) for offset in range(7)])),
        )
        .groupBy("event_date", "category")
        .agg(
            F.sum(when(is_same_day, col("events"))).alias("events"),
            theta_sketch_estimate(
                theta_union_agg(when(is_same_day, col("users")), lg_k)
            ).alias("users_1d"),
            theta_sketch_estimate(theta_union_agg("users", lg_k)).alias("users_7d"),
        )
        .where(all_not_null("events"))
    )


def find_heavy_hitters(
    behavior: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Return users and products that account for at least ``min_share`` of events, with estimated counts.

    A single pass builds a frequent-items sketch per kind, with count error bounded by ``max_error``
    times the number of events. No value above ``min_share`` is missed, and no value below
    ``min_share - 2 * max_error`` is reported.
    """
    threshold = min_share - max_error
    top_k = math.ceil(1 / (threshold - max_error))
    max_items_tracked = math.ceil(3.5 / max_error)
    return (
        behavior.select(
            unpivot_values(
                {"user": "user_id", "product": "product_id"}, "kind", "value"
            )
        )
        .where(all_not_null("value"))
        .groupBy("kind")
        .agg(
            count("*").alias("total_events"),
            call_function(
                "approx_top_k", col("value"), lit(top_k), lit(max_items_tracked)
            ).alias("top"),
        )
        .select("kind", inline("top"), "total_events")
        .where(col("count") >= threshold * col("total_events"))
        .withColumnRenamed("count", "events_estimate")
    )
