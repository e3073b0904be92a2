"""Shop warehouse models: staging models over the export tables, a daily fact table and its mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tallyard.functions.numbers import sum_money, rounded_ratio, total
from tallyard.functions.rows import unpivot_values
from tallyard.functions.times import utc_date
from tallyard.operators.windows import fill_empty_windows
from tallyard.shop.events import WINDOW_SECONDS

# The rows of the event type dimension.
EVENT_TYPES = {
    "BEHAVIOR": "User clicks and page views",
    "ORDER": "Completed financial transactions",
}


def stg_analytics(exported: DataFrame) -> DataFrame:
    """Rename and cast the exported traffic and revenue columns to the warehouse schema."""
    return exported.select(
        col("TIMESTAMP").cast("timestamp").alias("event_at"),
        col("BEHAVIOR_EVENTS").cast("bigint").alias("behavior_count"),
        col("ORDER_EVENTS").cast("bigint").alias("order_count"),
        col("TOTAL_REVENUE").cast("double").alias("total_revenue"),
    )


def stg_fraud(exported: DataFrame) -> DataFrame:
    """Rename and cast the exported alert columns to the warehouse schema."""
    return exported.select(
        col("ALERT_ID").cast("string").alias("alert_id"),
        col("USER_ID").cast("string").alias("user_id"),
        col("RULE").cast("string").alias("fraud_rule"),
        col("AMOUNT").cast("double").alias("fraud_amount"),
        col("TIMESTAMP").cast("timestamp").alias("alerted_at"),
    )


def stg_inventory(exported: DataFrame) -> DataFrame:
    """Rename and cast the exported stock movement columns to the warehouse schema."""
    return exported.select(
        col("UNITS").cast("bigint").alias("stock_units"),
        col("ORDERS").cast("bigint").alias("inventory_orders"),
        col("TIMESTAMP").cast("timestamp").alias("checked_at"),
    )


def dim_event_types(spark: SparkSession) -> DataFrame:
    """Build the dimension table of event types counted in the analytics summary."""
    descriptions = {name: lit(text) for name, text in EVENT_TYPES.items()}
    return spark.range(1, numPartitions=1).select(
        unpivot_values(descriptions, "event_type", "description")
    )


def fct_daily_summary(
    analytics: DataFrame, fraud: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Aggregate to one row per UTC day with traffic or orders. Days with only alerts are excluded.

    ``current_stock`` is the number of units moved by the day's order events, not a stock level.
    ``potential_fraud_loss`` sums all alerts without deduplicating by payment.
    """
    activity = analytics.groupBy(utc_date("event_at").alias("event_date")).agg(
        total("behavior_count").alias("behaviors"),
        sum_money("total_revenue").alias("gross_revenue"),
    )
    alerts = fraud.groupBy(utc_date("alerted_at").alias("event_date")).agg(
        sum_money("fraud_amount").alias("potential_fraud_loss"),
        F.count("alert_id").alias("alert_count"),
    )
    stock = inventory.groupBy(utc_date("checked_at").alias("event_date")).agg(
        total("stock_units").alias("current_stock")
    )
    return (
        activity.join(alerts, "event_date", "left")
        .join(stock, "event_date", "left")
        .fillna(0)
    )


def mart_business_health(daily: DataFrame) -> DataFrame:
    """Compute daily revenue net of suspected fraud, and the ratio of stock movement to traffic."""
    gross_revenue = col("gross_revenue")
    fraud_loss = col("potential_fraud_loss")
    return daily.select(
        "event_date",
        "behaviors",
        gross_revenue.cast("double"),
        fraud_loss.cast("double"),
        (gross_revenue - fraud_loss).cast("double").alias("net_revenue"),
        "alert_count",
        "current_stock",
        rounded_ratio("current_stock", "behaviors", 2).alias("stock_to_behavior_ratio"),
    )


def get_latest_windows(
    analytics: DataFrame, count: int = 100, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the latest ``count`` windows of the staged analytics summary, newest first, including empty windows."""
    windows = analytics.groupBy(col("event_at").alias("window_start")).agg(
        total("behavior_count").alias("behavior_count"),
        total("order_count").alias("order_count"),
        sum_money("total_revenue").cast("double").alias("total_revenue"),
    )
    filled = fill_empty_windows(windows, window_seconds).withColumnRenamed(
        "window_start", "event_at"
    )
    return filled.orderBy(desc("event_at")).limit(count)
