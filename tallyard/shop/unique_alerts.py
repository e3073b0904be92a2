"""Deduplicate alerts to one per payment. Redeliveries and payment status updates cause duplicates in the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, negative, struct
from pyspark.sql.streaming import StreamingQuery

from tallyard.operators.quality import find_duplicate_keys
from tallyard.shop.export import FRAUD_SCHEMA, build_fraud_export
from tallyard.sources.log import Log, decode_values
from tallyard.sources.tables import KeyedTable
from tallyard.streaming.schedule import Schedule, checkpoint_path

_ALERT_SCHEMA = (
    "alert_id string, raised_at timestamp, rule string, severity string, "
    "user_id string, payment_id string, order_id string, amount double"
)


class AlertDeduplicator:
    """Maintains the first alert per ID with its duplicate count (``repeats``), and the matching export table.

    Alerts are ordered by ``raised_at``, then by descending amount. A late-arriving alert that sorts first
    replaces the stored one, so the result does not depend on micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.kept = KeyedTable(
            spark, f"{root}/kept", f"{_ALERT_SCHEMA}, repeats bigint", ["alert_id"]
        )
        self.exported = KeyedTable(
            spark, f"{root}/FRAUD_ALERTS", FRAUD_SCHEMA, ["ALERT_ID"]
        )

    def start(self, alert_log: Log, schedule: Schedule) -> StreamingQuery:
        """Start consuming the alerts topic."""
        alerts = decode_values(alert_log.stream(["alerts"]), _ALERT_SCHEMA)
        return schedule.start(
            alerts,
            self._upsert,
            checkpoint_path(self.root, "unique_alerts"),
            usual_interval=0,
        )

    def violations(self) -> dict[str, DataFrame]:
        """Return the export table's missing and duplicate alert ID violations, keyed by check name."""
        exported = self.exported.read()
        return {
            "alert_id_not_null": exported.where(coalesce("ALERT_ID", lit("")) == ""),
            "alert_id_unique": find_duplicate_keys(exported, "ALERT_ID"),
        }

    def _upsert(self, alerts: DataFrame, batch_id: int) -> None:
        existing_alerts = self.kept.read(
            before=batch_id, among=alerts.select("alert_id")
        )
        tiebreakers = (
            "rule",
            "user_id",
            "order_id",
            "severity",
            "payment_id",
            "amount",
        )
        first_alert = F.min(
            struct("raised_at", negative("amount"), *tiebreakers)
        ).alias("first")
        merged = (
            existing_alerts.unionByName(alerts.withColumn("repeats", lit(0)))
            .groupBy("alert_id")
            .agg(first_alert, (F.sum("repeats") + count("*") - 1).alias("repeats"))
        )
        fields = [f"first.{name}" for name in alerts.drop("alert_id").columns]
        self.kept.upsert(merged.select("alert_id", *fields, "repeats"), batch_id)
        self.exported.upsert(
            build_fraud_export(self.kept.changes.read_batch(batch_id)), batch_id
        )
