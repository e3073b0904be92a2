"""The export job, which incrementally loads three narrow warehouse tables from the log.

Unlike the consumer jobs, it is lenient: missing fields get defaults and unreadable records are
skipped. The job is stateless. All metrics are additive, so a window that spans two batches gets
a row from each, and readers sum them. Late records are never dropped.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.numbers import to_money, sum_money, total
from tallyard.operators.parsing import filter_without_reparsing, with_json_fields
from tallyard.operators.windows import fill_empty_windows
from tallyard.session import run_concurrently
from tallyard.shop.events import (
    EVENT_COLUMNS,
    WINDOW_SECONDS,
    is_topic,
    decode_readable_events,
)
from tallyard.shop.fraud import (
    CHECKED_FIELDS,
    DEFAULT_THRESHOLDS,
    FraudThresholds,
    build_fraud_alerts_on_arrival,
)
from tallyard.shop.summaries import compute_order_totals, compute_traffic_and_sales
from tallyard.sources.log import Log
from tallyard.sources.tables import Table, evenly_sized
from tallyard.streaming.schedule import Schedule, checkpoint_path

LOAD_SECONDS = 60
FRAUD_SCHEMA = (
    "TIMESTAMP timestamp, ALERT_ID string, RULE string, USER_ID string, AMOUNT double"
)

_LOG = logging.getLogger(__name__)
_FIELDS = {
    "orders": ("order_total", "quantity"),
    "payments": ("status", *CHECKED_FIELDS),
}
_ALERT_FIELDS = {
    "raised_at": "timestamp",
    "alert_id": "string",
    "rule": "string",
    "user_id": "string",
    "amount": "double",
}


def build_analytics_export(
    behavior: DataFrame, orders: DataFrame, time: str, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Build export rows of traffic and revenue for each window that has events."""
    windows = compute_traffic_and_sales(behavior, orders, time, seconds)
    return _to_export_format(
        windows.select(
            "window_start", "behavior_events", "order_events", "total_revenue"
        )
    )


def build_inventory_export(
    orders: DataFrame, time: str, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Build export rows of order event and unit counts, across all statuses, for each window with order events."""
    windows = compute_order_totals(orders, time, seconds)
    return _to_export_format(
        windows.select("window_start", col("order_events").alias("orders"), "units")
    )


def build_fraud_export(alerts: DataFrame) -> DataFrame:
    """Build export rows from alerts, filling null text with an empty string and null amounts with 0."""
    return _to_export_format(
        alerts.select("raised_at", "alert_id", "rule", "user_id", "amount")
        .fillna("")
        .fillna(0)
    )


class ExportTables:
    """The three export tables under a root folder. Each is created when its first rows are written."""

    def __init__(self, spark: SparkSession, root: str, seconds: int = WINDOW_SECONDS):
        self.spark = spark
        self.root = root
        self.seconds = seconds
        self.analytics = Table(
            spark,
            f"{root}/ANALYTICS_SUMMARY",
            "TIMESTAMP timestamp, BEHAVIOR_EVENTS bigint, ORDER_EVENTS bigint, TOTAL_REVENUE double",
        )
        self.inventory = Table(
            spark,
            f"{root}/INVENTORY_SUMMARY",
            "TIMESTAMP timestamp, ORDERS bigint, UNITS bigint",
        )
        self.fraud = Table(spark, f"{root}/FRAUD_ALERTS", FRAUD_SCHEMA)

    def start(
        self,
        log: Log,
        schedule: Schedule,
        thresholds: FraudThresholds = DEFAULT_THRESHOLDS,
        topics: Sequence[str] = tuple(EVENT_COLUMNS),
    ) -> StreamingQuery:
        """Start loading the tables from the raw log, applying the fraud job's rules to payment events."""

        def load_batch(events: DataFrame, batch_id: int) -> None:
            behavior, orders, payments = (
                events.where(is_topic(topic)) for topic in EVENT_COLUMNS
            )
            is_overflow = (
                col("order_total").isNotNull() & to_money("order_total").isNull()
            )
            overflow_counts = dict(
                events.groupBy("topic").agg(count_if(is_overflow)).collect()
            )
            if count := overflow_counts.get("orders"):
                _LOG.warning(
                    "batch %d: %d order totals are too large to be money, and count as 0",
                    batch_id,
                    count,
                )
            batch_topics = overflow_counts.keys()
            exports = {}
            if batch_topics & {"behavior", "orders"}:
                exports[self.analytics] = build_analytics_export(
                    behavior, orders, "arrived_at", self.seconds
                )
            if "orders" in batch_topics:
                exports[self.inventory] = build_inventory_export(
                    orders, "arrived_at", self.seconds
                )
            if "payments" in batch_topics:
                exports[self.fraud] = evenly_sized(
                    build_fraud_export(
                        build_fraud_alerts_on_arrival(payments, thresholds)
                    )
                )
            run_concurrently(
                self.spark,
                *[partial(table.append, df, batch_id) for table, df in exports.items()],
            )

        events = decode_readable_events(log.stream(topics), _FIELDS)
        export_events = filter_without_reparsing(
            events, ~is_topic("payments") | thresholds.raises_alert()
        )
        return schedule.start(
            export_events,
            load_batch,
            checkpoint_path(self.root, "export"),
            LOAD_SECONDS,
        )

    def start_from_alerts(self, alert_log: Log, schedule: Schedule) -> StreamingQuery:
        """Start loading only the fraud table from published alerts. If used, exclude payments from ``start``."""
        json_fields = {
            name: (name, sql_type) for name, sql_type in _ALERT_FIELDS.items()
        }
        alerts = (
            with_json_fields(alert_log.stream(["alerts"]), "msg_value", json_fields)
            .where("readable")
            .withColumn("raised_at", coalesce("raised_at", "arrived_at"))
        )
        checkpoint = checkpoint_path(self.root, "alert_export")
        return schedule.start(
            build_fraud_export(alerts), self.fraud.append, checkpoint, LOAD_SECONDS
        )

    def windows(self) -> DataFrame:
        """Combine both summary tables into one row per window, zero-filling idle windows within each day."""
        window_totals = (
            self.analytics.read()
            .unionByName(self.inventory.read(), allowMissingColumns=True)
            .groupBy(col("TIMESTAMP").alias("window_start"))
            .agg(
                total("BEHAVIOR_EVENTS").alias("behavior_events"),
                total("ORDER_EVENTS").alias("order_events"),
                sum_money("TOTAL_REVENUE").cast("double").alias("total_revenue"),
                total("UNITS").alias("units"),
            )
        )
        return fill_empty_windows(window_totals, self.seconds)


def _to_export_format(df: DataFrame) -> DataFrame:
    """Apply the warehouse naming convention: uppercase column names, with the first column renamed to TIMESTAMP."""
    return df.toDF("TIMESTAMP", *[name.upper() for name in df.columns[1:]])
