"""Payment analysis: retries, amount percentiles and user risk profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from tallyard.functions.numbers import sum_money
from tallyard.functions.rows import all_not_null
from tallyard.operators.joins import skew_aware_join
from tallyard.operators.unions import union_all
from tallyard.shop.events import has_status
from tallyard.shop.fraud import (
    CHECKED_STATUSES,
    DEFAULT_THRESHOLDS,
    FraudThresholds,
    fraud_alerts,
)

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def find_payment_retries(payments: DataFrame, min_failures: int = 2) -> DataFrame:
    """Return orders with repeated payment failures and the time of the first success since the last failure."""
    valid_payments = payments.where(all_not_null("order_id", "event_time"))
    failure_stats = (
        valid_payments.where(has_status("failed"))
        .groupBy("order_id")
        .agg(
            count_distinct("event_id").alias("failures"),
            F.min("event_time").alias("first_failed_at"),
            F.max("event_time").alias("last_failed_at"),
        )
        .where(col("failures") >= min_failures)
    )
    # Include failed payments so the inner join keeps orders that never recovered, without double counting.
    is_recovery = has_status("success") & (col("event_time") >= col("last_failed_at"))
    return (
        skew_aware_join(
            valid_payments.where(has_status("failed", "success")),
            failure_stats,
            ["order_id"],
            "inner",
        )
        .groupBy(*failure_stats.columns)
        .agg(F.min(when(is_recovery, col("event_time"))).alias("recovered_at"))
    )


def estimate_payment_quantiles(
    payments: DataFrame,
    thresholds: FraudThresholds = DEFAULT_THRESHOLDS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate amount percentiles by method and account age, with relative rank error at most ``1 / accuracy``."""
    estimates = percentile_approx("amount", list(PERCENTILES.values()), accuracy)
    return (
        payments.where(
            has_status(*CHECKED_STATUSES) & all_not_null("amount", "account_age_days")
        )
        .select(
            "event_id",
            "payment_method",
            thresholds.is_new_account().alias("new_account"),
            "amount",
        )
        .distinct()
        .groupBy("payment_method", "new_account")
        .agg(
            count("*").alias("payments"),
            *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )


def build_user_risk_profiles(
    behavior: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    thresholds: FraudThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per user with browsing, cancellation, failed payment and alert metrics.

    Each table is normalized to distinct (user, kind, id) facts, which are then counted. No step groups
    by user alone before partial aggregation, which avoids skew from the guest account's hot key.
    """

    def extract_facts(
        df: DataFrame, statuses: tuple[str, ...], id_column: str
    ) -> DataFrame:
        is_counted = has_status(*statuses) & all_not_null(id_column)
        return df.select(
            "user_id",
            when(is_counted, col("status")).alias("kind"),
            when(is_counted, col(id_column)).alias("id"),
        )

    fact_dfs = [
        behavior.select(
            "user_id", lit("behavior").alias("kind"), col("event_id").alias("id")
        ),
        extract_facts(orders, ("placed", "cancelled"), "order_id"),
        extract_facts(payments, ("failed",), "event_id"),
        fraud_alerts(payments, thresholds).select(
            "user_id",
            lit("alert").alias("kind"),
            col("payment_id").alias("id"),
            "amount",
        ),
    ]
    kinds = ("behavior", "placed", "cancelled", "failed", "alert")
    count_by_kind = {kind: count_if(col("kind") == kind) for kind in kinds}
    return (
        union_all(fact_dfs)
        .where(all_not_null("user_id"))
        .groupBy("user_id", "kind", "id")
        .agg(F.max("amount").alias("amount"))
        .groupBy("user_id")
        .agg(
            count_by_kind["behavior"].alias("behavior_events"),
            count_by_kind["placed"].alias("orders_placed"),
            count_by_kind["cancelled"].alias("orders_cancelled"),
            try_divide(count_by_kind["cancelled"], count_by_kind["placed"]).alias(
                "cancel_rate"
            ),
            count_by_kind["failed"].alias("failed_payments"),
            count_by_kind["alert"].alias("alerted_payments"),
            sum_money("amount").cast("double").alias("amount_at_risk"),
        )
    )
