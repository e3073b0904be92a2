"""CSV exports of the window summaries for the dashboard, and the metrics it displays."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lit, try_divide

from tallyard.functions.numbers import sum_money, total
from tallyard.functions.rows import unpivot_values
from tallyard.operators.ranking import get_top_n_per_key
from tallyard.operators.unions import union_all
from tallyard.session import run_concurrently
from tallyard.shop.fraud import ALERT_SCHEMA
from tallyard.shop.summaries import NO_TOP_ITEM, STATUS_COUNTS
from tallyard.sources.csv_files import CSV_OPTIONS
from tallyard.sources.storage import concatenate_files, list_paths
from tallyard.sources.tables import Table

_STATUS_COLUMNS = (
    "orders_placed bigint, orders_delivered bigint, orders_cancelled bigint"
)
SUMMARY_SCHEMAS = {
    "analytics_summary": (
        "window_start timestamp, behavior_events bigint, top_action string, top_product string, top_category string, "
        f"order_events bigint, avg_order_value double, total_revenue double, {_STATUS_COLUMNS}"
    ),
    "inventory_summary": (
        "window_start timestamp, order_events bigint, units_ordered bigint, units_delivered bigint, "
        "units_cancelled bigint, fulfillment_rate double, top_warehouse string, top_product string, "
        f"top_category string, {_STATUS_COLUMNS}"
    ),
    "fraud_alerts": ALERT_SCHEMA,
}


def get_summary_csv_table(spark: SparkSession, folder: str, name: str) -> Table:
    """Return the CSV table (with headers) for a summary. It reads as empty until first written."""
    options = {**CSV_OPTIONS, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return Table(spark, f"{folder}/{name}", SUMMARY_SCHEMAS[name], "csv", options)


def write_summaries(
    spark: SparkSession, folder: str, summaries: Mapping[str, DataFrame]
) -> None:
    """Overwrite each summary's CSV table, plus ``folder/NAME.csv`` for tools that need one file at a fixed path.

    Readers using ``get_summary_csv_table`` see the old version until the new one is complete. Part
    files are written in parallel and concatenated only to produce the single file.
    """

    def write_summary(name: str, df: DataFrame) -> None:
        table = get_summary_csv_table(spark, folder, name)
        table.replace(df)
        header = (",".join(df.columns) + "\n").encode()
        concatenate_files(
            spark,
            list_paths(spark, table.folders()[0], "*.csv"),
            f"{folder}/{name}.csv",
            header,
        )

    run_concurrently(
        spark, *[partial(write_summary, name, df) for name, df in summaries.items()]
    )


def headline_figures(
    analytics: DataFrame,
    inventory: DataFrame,
    alerts: DataFrame,
    with_idle: bool = True,
) -> DataFrame:
    """Return one row of overall metrics. Windows are weighted equally in the average fulfillment rate.

    Unless ``with_idle`` is False, idle windows count with a rate of 0, which lowers the average considerably.
    """
    if not with_idle:
        inventory = inventory.where(col("order_events") > 0)
    metric_dfs = [
        analytics.select("behavior_events", "order_events", "total_revenue"),
        inventory.select("fulfillment_rate"),
        alerts.select("severity", lit(True).alias("is_alert")),
    ]
    return union_all(metric_dfs).agg(
        total("behavior_events").alias("behavior_events"),
        total("order_events").alias("order_events"),
        sum_money("total_revenue").cast("double").alias("total_revenue"),
        count_if("is_alert").alias("total_alerts"),
        count_if(col("severity") == "HIGH").alias("high_alerts"),
        avg("fulfillment_rate").alias("avg_fulfillment_rate"),
    )


def order_status_share(summary: DataFrame) -> DataFrame:
    """Return the placed, delivered and cancelled event counts, each with its percentage of their sum."""
    totals = summary.agg(
        *[total(column).alias(status) for column, status in STATUS_COUNTS.items()]
    )
    statuses = {status: col(status) for status in totals.columns}
    return totals.select(
        sum(statuses.values()).alias("all_three"),
        unpivot_values(statuses, "status", "events"),
    ).select(
        "status",
        "events",
        try_divide(col("events") * 100, "all_three").alias("share_pct"),
    )


def inventory_reconciliation(summary: DataFrame) -> DataFrame:
    """Return grand totals of the units ordered, delivered and cancelled."""
    metrics = ("ordered", "delivered", "cancelled")
    return summary.agg(
        *[total(f"units_{metric}").alias(f"total_{metric}") for metric in metrics]
    )


def rank_most_frequent_top_items(
    analytics: DataFrame, inventory: DataFrame, limit: int = 10, with_idle: bool = True
) -> DataFrame:
    """Return the products and warehouses that ranked first in the most windows, breaking ties by earliest window.

    Windows without a top item are counted under ``none`` unless ``with_idle`` is False.
    """
    top_items = analytics.select(
        lit("product").alias("kind"), col("top_product").alias("leader"), "window_start"
    )
    top_items = top_items.union(
        inventory.select(lit("warehouse"), "top_warehouse", "window_start")
    )
    if not with_idle:
        top_items = top_items.where(col("leader") != NO_TOP_ITEM)
    window_counts = top_items.groupBy("kind", "leader").agg(
        count("*").alias("windows_led"), F.min("window_start").alias("first_led")
    )
    ranked = get_top_n_per_key(
        window_counts, ["kind"], [desc("windows_led"), "first_led", "leader"], limit
    )
    return ranked.select("kind", "ranking", "leader", "windows_led")
