"""Read-only shop reports. Each takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.calendar import start_of_last_windows
from tallyard.operators.unions import union_all
from tallyard.shop import (
    audience,
    dashboard,
    export,
    fraud,
    intake,
    marts,
    monitoring,
    orders,
    payments,
    reports,
    rings,
    summaries,
)
from tallyard.shop.events import WINDOW_SECONDS
from tallyard.sources.datasets import read_table


def topic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log volume, share and rate per topic and partition to detect skew."""
    return monitoring.compute_topic_stats(read_table(spark, data_dir, "shop_log"))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from event time to log arrival, which limits the accuracy of arrival-time reports."""
    return monitoring.compute_arrival_lag(
        read_table(spark, data_dir, "shop_log", to_parse=True)
    )


def dead_letter_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records rejected by the streaming jobs by reason, to prioritize producer fixes."""
    decoded = intake.decode_for_jobs(
        read_table(spark, data_dir, "shop_log", to_parse=True), intake.INPUT_SPECS
    )
    return intake.summarize_dead_letters(intake.dead_letters(decoded))


def analytics_backfill(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Backfill the analytics reports from a stored log in one batch, without building streaming state."""
    events = intake.ANALYTICS.accepted(
        read_table(spark, data_dir, "shop_log", to_parse=True)
    )
    return reports.analytics_report(
        reports.compute_analytics_counts(events, "arrived_at", window_seconds)
    )


def behavior_breakdown(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count behavior events per window by action, product, category, device and country."""
    return reports.compute_behavior_breakdown(
        _read_behavior(spark, data_dir), window_seconds
    )


def product_movement(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count order events and units per window for each product and category."""
    return reports.compute_product_movement(
        _read_orders(spark, data_dir), window_seconds
    )


def top_behavior(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Rank actions, devices and the top products, categories and countries per historical window."""
    return reports.rank_behavior_items(_read_behavior(spark, data_dir), window_seconds)


def top_units(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Rank the top products and categories by units per historical window."""
    return reports.rank_items_by_units(_read_orders(spark, data_dir), window_seconds)


def order_status_counts(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count order events per window and status, ranked by descending count."""
    return reports.rank_values_by_frequency(
        _read_orders(spark, data_dir), "status", window_seconds
    )


def payment_status_counts(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count payment events per window and status, ranked by descending count."""
    return reports.rank_values_by_frequency(
        _read_payments(spark, data_dir), "status", window_seconds
    )


def warehouse_activity(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count order events per window and warehouse, ranked by descending count."""
    return reports.rank_values_by_frequency(
        _read_orders(spark, data_dir), "warehouse_id", window_seconds
    )


def order_totals(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute revenue, order value, stock movement and fulfillment for each window with orders."""
    return summaries.compute_order_totals(
        _read_orders(spark, data_dir), seconds=window_seconds
    )


def window_leaders(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the top action, product, category and warehouse per window for the live monitor."""
    return reports.get_top_items_per_window(
        _read_behavior(spark, data_dir), _read_orders(spark, data_dir), window_seconds
    )


def analytics_summary(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Build the dashboard time series of traffic, top items, revenue and status counts per window."""
    return summaries.analytics_summary(
        _read_behavior(spark, data_dir), _read_orders(spark, data_dir), window_seconds
    )


def inventory_summary(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Build the dashboard time series of units, fulfillment, top items and status counts per window."""
    return summaries.inventory_summary(_read_orders(spark, data_dir), window_seconds)


def metric_series(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Combine traffic, revenue, order value and fulfillment into one time series for trend charts."""
    return summaries.build_metric_series(
        _read_behavior(spark, data_dir), _read_orders(spark, data_dir), window_seconds
    )


def latest_windows(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the latest windows of the staged analytics summary to check data freshness."""
    tables = [_read_behavior(spark, data_dir), _read_orders(spark, data_dir)]
    start_time = start_of_last_windows(
        union_all(tables), "event_time", WINDOW_SECONDS, count
    )
    exported = export.build_analytics_export(
        *[df.where(df["event_time"] >= start_time) for df in tables], "event_time"
    )
    return marts.get_latest_windows(marts.stg_analytics(exported), count)


def most_often_top(
    spark: SparkSession, data_dir: str, count: int = 10, include_idle: bool = True
) -> DataFrame:
    """Find the products and warehouses that ranked first in the most windows."""
    order_events = _read_orders(spark, data_dir)
    analytics = summaries.analytics_summary(
        _read_behavior(spark, data_dir), order_events, contests=["top_product"]
    )
    inventory = summaries.inventory_summary(order_events, contests=["top_warehouse"])
    return dashboard.rank_most_frequent_top_items(
        analytics, inventory, count, include_idle
    )


def order_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of placed, delivered and cancelled order events."""
    return dashboard.order_status_share(
        summaries.compute_grand_totals(_read_orders(spark, data_dir))
    )


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units ordered, delivered and cancelled for reconciliation against warehouse counts."""
    return dashboard.inventory_reconciliation(
        summaries.compute_grand_totals(_read_orders(spark, data_dir))
    )


def fraud_alerts(
    spark: SparkSession,
    data_dir: str,
    thresholds: fraud.FraudThresholds = fraud.DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Apply the two amount rules to stored payments to backtest alternative thresholds."""
    return fraud.fraud_alerts(_read_payments(spark, data_dir), thresholds)


def failed_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a low-severity alert for each failed payment."""
    return fraud.build_failed_payment_alerts(_read_payments(spark, data_dir))


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fraud alerts newest first, formatted for fraud analysts."""
    return fraud.format_alert_feed(fraud.fraud_alerts(_read_payments(spark, data_dir)))


def recent_alerts(
    spark: SparkSession, data_dir: str, count: int | None = 3
) -> DataFrame:
    """List the latest ``count`` fraud alerts per window (all if None), oldest first."""
    return fraud.recent_alerts(
        fraud.fraud_alerts(_read_payments(spark, data_dir), keep=["event_id"]), count
    )


def alerts_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud alerts and distinct flagged payments by severity."""
    return fraud.count_alerts_by_severity(
        fraud.fraud_alerts(_read_payments(spark, data_dir))
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per product at each funnel stage: view, add to cart and order."""
    return orders.compute_conversion_funnel(
        _read_behavior(spark, data_dir), _read_orders(spark, data_dir)
    )


def fulfillment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare warehouses by order outcomes and fulfillment times."""
    return orders.compute_fulfillment_times(_read_orders(spark, data_dir))


def order_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order events with invalid status transitions, which distort inventory metrics."""
    return orders.find_invalid_transitions(_read_orders(spark, data_dir))


def payment_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders whose payment failed more than once, and whether it succeeded afterwards."""
    return payments.find_payment_retries(_read_payments(spark, data_dir))


def payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles by method and account age to check fraud threshold calibration."""
    return payments.estimate_payment_quantiles(_read_payments(spark, data_dir))


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize browsing, cancellations, failed payments and alerts per user for fraud analysts."""
    return payments.build_user_risk_profiles(
        _read_behavior(spark, data_dir),
        _read_orders(spark, data_dir),
        _read_payments(spark, data_dir),
    )


def payer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that are connected by paying for each other's orders."""
    return rings.payer_rings(
        _read_orders(spark, data_dir), _read_payments(spark, data_dir)
    )


def audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-day distinct users, per category and overall."""
    return audience.estimate_audience(_read_behavior(spark, data_dir))


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users and products dominate traffic to detect bots and hot keys."""
    return audience.find_heavy_hitters(_read_behavior(spark, data_dir))


def _read_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_events")


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_events")
