"""Fraud rules, the alerts they raise, and analyst-facing views of those alerts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    format_string,
    lit,
    row_number,
    when,
)

from tallyard.functions.rows import all_not_null, first_matching_label
from tallyard.functions.text import format_rupees
from tallyard.functions.times import format_utc_time, window_start
from tallyard.operators.parsing import filter_without_reparsing
from tallyard.operators.ranking import get_top_n_per_key
from tallyard.operators.timeline import Timeline
from tallyard.shop.events import WINDOW_SECONDS, has_status

CHECKED_STATUSES = ("initiated", "success")
CHECKED_FIELDS = ("amount", "account_age_days", "user_id", "payment_id", "order_id")

ALERT_SCHEMA = (
    "alert_id string, raised_at timestamp, rule string, severity string, user_id string, "
    "payment_id string, order_id string, amount double, detail string"
)

# The coloured circle shown next to each severity, and the fallback for unknown severities.
SEVERITY_MARKERS = {"HIGH": "🔴", "MEDIUM": "🟠", "LOW": "🟡"}
DEFAULT_MARKER = "⚪"


@dataclass(frozen=True)
class FraudThresholds:
    """Amounts above which a payment is suspicious: ``large`` for new accounts, ``very_large`` for any account."""

    large: float = 50_000
    very_large: float = 200_000
    new_account_days: int = 7

    def is_new_account(self) -> Column:
        """Return whether the paying account is less than ``new_account_days`` old."""
        return col("account_age_days") < self.new_account_days

    def is_high_risk(self) -> Column:
        """Return whether a payment exceeds ``large`` and comes from a new account."""
        return (col("amount") > self.large) & self.is_new_account()

    def raises_alert(self) -> Column:
        """Return whether a payment is initiated or successful, has all required fields, and violates either rule."""
        violates_rule = self.is_high_risk() | (col("amount") > self.very_large)
        return (
            has_status(*CHECKED_STATUSES)
            & all_not_null(*CHECKED_FIELDS)
            & violates_rule
        )


DEFAULT_THRESHOLDS = FraudThresholds()


def fraud_alerts(
    payments: DataFrame,
    thresholds: FraudThresholds = DEFAULT_THRESHOLDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one alert per payment event that violates a rule, timestamped with its event time.

    If an event violates both rules, only the more severe applies. Duplicate events and later status
    updates alert again, so ``alert_id`` is not unique. ``keep`` lists event columns to pass through.
    """
    suspicious = payments.where(thresholds.raises_alert() & all_not_null("event_time"))
    return suspicious.select(*keep, *_amount_alert_columns("event_time", thresholds))


def build_fraud_alerts_on_arrival(
    payments: DataFrame, thresholds: FraudThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build fraud alerts from decoded log records, with each record's arrival time, partition and offset."""
    suspicious = filter_without_reparsing(payments, thresholds.raises_alert())
    return suspicious.select(
        "partition_no", "msg_offset", *_amount_alert_columns("arrived_at", thresholds)
    )


def build_failed_payment_alerts(payments: DataFrame) -> DataFrame:
    """Build a low-severity alert for each failed payment event with all required fields, regardless of amount."""
    has_required_fields = all_not_null(
        "event_time", "user_id", "payment_id", "order_id", "amount", "payment_method"
    )
    detail = concat(lit("payment failed via "), "payment_method")
    failed_payments = payments.where(has_status("failed") & has_required_fields)
    return failed_payments.select(
        _alert_columns("event_time", lit("failed_payment"), lit("LOW"), detail)
    )


def format_alert_feed(alerts: DataFrame) -> DataFrame:
    """Format alerts for display, newest first."""
    severity = col("severity")
    marker = first_matching_label(
        {icon: severity == level for level, icon in SEVERITY_MARKERS.items()},
        DEFAULT_MARKER,
    )
    return alerts.orderBy(desc("raised_at")).select(
        "raised_at",
        format_utc_time("raised_at").alias("time_text"),
        concat_ws(" ", marker, severity).alias("severity_text"),
        "rule",
        "user_id",
        format_rupees("amount").alias("amount_text"),
    )


def recent_alerts(
    alerts: DataFrame, limit: int | None = 3, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the latest ``limit`` alerts per window (all if None), numbered oldest first in ``slot``.

    The alerts must include their payment's ``event_id``, which is used as a tiebreaker.
    """
    order_cols = ["raised_at", "alert_id", "event_id"]
    windowed = alerts.withColumn("window_start", window_start("raised_at", seconds))
    if limit is None:
        numbered = (
            Timeline.of(windowed, ["window_start"], order_cols)
            .with_running_sum(lit(1), "slot")
            .rows
        )
    else:
        latest = get_top_n_per_key(
            windowed, ["window_start"], [desc(column) for column in order_cols], limit
        )
        numbered = latest.withColumn(
            "slot",
            row_number().over(Window.partitionBy("window_start").orderBy(*order_cols)),
        )
    return numbered.select(
        "window_start",
        col("slot").cast("int"),
        "alert_id",
        "raised_at",
        "severity",
        "rule",
        "user_id",
        "amount",
    )


def count_alerts_by_severity(alerts: DataFrame) -> DataFrame:
    """Count total alerts and distinct alert IDs per severity."""
    return alerts.groupBy("severity").agg(
        count("*").alias("alert_count"),
        count_distinct("alert_id").alias("distinct_alerts"),
    )


def _amount_alert_columns(time: str, thresholds: FraudThresholds) -> list[Column]:
    is_high_risk = thresholds.is_high_risk()
    amount_text = format_rupees("amount")
    return _alert_columns(
        time,
        rule=when(is_high_risk, "new_account_large_payment").otherwise(
            "very_large_payment"
        ),
        severity=when(is_high_risk, "HIGH").otherwise("MEDIUM"),
        detail=when(
            is_high_risk,
            format_string(
                "account age=%d days, amount=%s", "account_age_days", amount_text
            ),
        ).otherwise(format_string("amount=%s exceeds threshold", amount_text)),
    )


def _alert_columns(
    time: str, rule: Column, severity: Column, detail: Column
) -> list[Column]:
    return [
        concat(lit("alert-"), "payment_id").alias("alert_id"),
        col(time).alias("raised_at"),
        rule.alias("rule"),
        severity.alias("severity"),
        *map(col, ("user_id", "payment_id", "order_id", "amount")),
        detail.alias("detail"),
    ]
