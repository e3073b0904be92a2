"""Delivery time and shipping distance metrics."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asin,
    avg,
    col,
    cos,
    count,
    count_if,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from tallyard.functions.numbers import sum_money
from tallyard.functions.rows import all_not_null
from tallyard.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
    utc_month,
)
from tallyard.market.staging import merge_duplicates_by_key, deduplicate_order_items
from tallyard.operators.joins import skew_aware_join
from tallyard.operators.quantiles import exact_quantile
from tallyard.sources.storage import stash

EARTH_RADIUS_KM = 6371


def delivery_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute mean and 90th-percentile delivery time and late deliveries per customer state and month."""
    purchased_col = "order_purchase_timestamp"
    delivered_col = "order_delivered_customer_date"
    delivered_orders = merge_duplicates_by_key(orders, "order_id").where(
        col(delivered_col) >= col(purchased_col)
    )
    deliveries = stash(
        skew_aware_join(
            delivered_orders,
            merge_duplicates_by_key(customers, "customer_id"),
            ["customer_id"],
        ).select(
            "customer_state",
            utc_month(purchased_col).alias("month_start"),
            micros_between(purchased_col, delivered_col).alias("micros"),
            (utc_date(delivered_col) > utc_date("order_estimated_delivery_date")).alias(
                "is_late"
            ),
        )
    )
    group_cols = ["customer_state", "month_start"]
    micros_per_day = DAY * MICROS_PER_SECOND
    totals = deliveries.groupBy(*group_cols).agg(
        count("*").alias("delivered"),
        (avg("micros") / micros_per_day).alias("avg_days"),
        count_if("is_late").alias("late"),
    )
    p90_durations = exact_quantile(
        deliveries, group_cols, "micros", Fraction(9, 10), 60 * MICROS_PER_SECOND
    )
    return skew_aware_join(totals, p90_durations, group_cols, nulls_match=True).select(
        *group_cols,
        "delivered",
        "avg_days",
        (col("lower") / micros_per_day).alias("p90_days"),
        "late",
        (col("late") / col("delivered")).alias("late_share"),
    )


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return the centroid of each zip prefix: the mean of its distinct, valid coordinates."""
    return (
        geolocation.select(
            "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
        )
        .toDF("zip", "lat", "lng")
        .where(col("lat").between(-90, 90) & col("lng").between(-180, 180))
        .distinct()
        .groupBy("zip")
        .agg(struct(avg("lat").alias("lat"), avg("lng").alias("lng")).alias("place"))
    )


def shipping_distance(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Compute total freight and seller-to-customer distance per order and seller."""
    centroids = zip_centroids(geolocation)
    seller_locations = merge_duplicates_by_key(
        sellers.select("seller_id", col("seller_zip_code_prefix").alias("seller_zip")),
        "seller_id",
    )
    customer_locations = merge_duplicates_by_key(
        customers.select(
            "customer_id", col("customer_zip_code_prefix").alias("customer_zip")
        ),
        "customer_id",
    )
    seller_locations = skew_aware_join(
        seller_locations, centroids.toDF("seller_zip", "origin"), ["seller_zip"]
    )
    customer_locations = skew_aware_join(
        customer_locations,
        centroids.toDF("customer_zip", "destination"),
        ["customer_zip"],
    )
    destinations = skew_aware_join(
        merge_duplicates_by_key(orders.select("order_id", "customer_id"), "order_id"),
        customer_locations,
        ["customer_id"],
    )
    shipments = (
        deduplicate_order_items(items)
        .where(all_not_null("order_id", "seller_id"))
        .groupBy("order_id", "seller_id")
        .agg(sum_money("freight_value").alias("freight"))
    )
    is_same_zip = (col("seller_zip") == col("customer_zip")) & all_not_null("origin")
    distance = when(is_same_zip, 0.0).otherwise(
        _great_circle_km(col("origin"), col("destination"))
    )
    return skew_aware_join(
        skew_aware_join(shipments, destinations, ["order_id"]),
        seller_locations,
        ["seller_id"],
    ).select(
        "order_id",
        "seller_id",
        "seller_zip",
        "customer_zip",
        "freight",
        distance.alias("distance_km"),
    )


def _great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two points, or null if either is null."""
    sin_half_dlat, sin_half_dlng = (
        sin(radians(end[axis] - start[axis]) / 2) for axis in ("lat", "lng")
    )
    haversine = (
        sin_half_dlat**2
        + cos(radians(start["lat"])) * cos(radians(end["lat"])) * sin_half_dlng**2
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
