"""Per-window reports on traffic, payments and inventory.

Each streaming report has two stages. The ``*_counts`` stage is a windowed aggregation whose results are
additive across batches. The ``*_report`` stage ranks items and derives metrics from a window's totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyard.functions.numbers import to_money, rounded_ratio
from tallyard.functions.rows import all_not_null, unpivot_values
from tallyard.operators.windows import count_items, top_item, rank_items
from tallyard.shop.events import WINDOW_SECONDS, has_status, is_topic
from tallyard.shop.fraud import DEFAULT_THRESHOLDS, FraudThresholds

BEHAVIOR_SECTIONS = {
    "action": "action",
    "product": "product_id",
    "category": "category",
    "device": "device",
    "country": "country",
}
STOCK_SECTIONS = {
    "status": "status",
    "warehouse": "warehouse_id",
    "product": "product_id",
    "category": "category",
}

# Maximum number of items listed in each truncated report section.
BEHAVIOR_TOP_N = {"product": 5, "category": 3, "country": 3}
STOCK_TOP_N = {"product": 5, "category": 3}

BEHAVIOR_FIELDS = tuple(BEHAVIOR_SECTIONS.values())
STOCK_FIELDS = ("status", "quantity", "product_id", "category", "warehouse_id")

# Maps each inventory metric to the order status whose quantities it sums.
UNIT_STATUSES = {
    "units_ordered": "placed",
    "units_delivered": "delivered",
    "units_cancelled": "cancelled",
}

FRAUD_TOTALS = (
    "payments",
    "failed_payments",
    "alerts_raised",
    "order_events",
    "cancelled_orders",
)

_UNITS = {"units": "quantity"}
_BASE_REPORT_SCHEMA = (
    "window_start timestamp, section string, item string, events bigint"
)
ANALYTICS_REPORT_SCHEMA = (
    f"{_BASE_REPORT_SCHEMA}, ranking int, total_revenue double, avg_order_value double"
)
FRAUD_REPORT_SCHEMA = f"{_BASE_REPORT_SCHEMA}, ranking int"
INVENTORY_REPORT_SCHEMA = (
    f"{_BASE_REPORT_SCHEMA}, units bigint, ranking int, "
    "units_ordered bigint, units_delivered bigint, units_cancelled bigint, fulfillment_rate double"
)


def fulfillment_rate() -> Column:
    """Return the percentage of ordered units delivered, to one decimal place, or null if none were ordered."""
    return rounded_ratio(col("units_delivered") * 100, "units_ordered", 1)


def compute_analytics_counts(
    events: DataFrame, time: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count combined behavior and order events by each dimension of the analytics report."""
    sections = {
        **{
            section: when(is_topic("behavior"), col(name))
            for section, name in BEHAVIOR_SECTIONS.items()
        },
        "status": when(is_topic("orders"), col("status")),
        **{topic: when(is_topic(topic), "all") for topic in ("behavior", "orders")},
    }
    return count_items(
        events, time, window_seconds, sections, {"revenue": to_money("order_total")}
    )


def analytics_report(counts: DataFrame) -> DataFrame:
    """Report traffic, order statuses, revenue and the top products, categories and countries."""
    revenue = when(col("section") == "orders", col("revenue").cast("double"))
    return rank_items(counts, keep=BEHAVIOR_TOP_N).select(
        "window_start",
        "section",
        "item",
        "events",
        "ranking",
        revenue.alias("total_revenue"),
        (revenue / col("events")).alias("avg_order_value"),
    )


def compute_fraud_counts(
    events: DataFrame,
    time: str,
    window_seconds: int = WINDOW_SECONDS,
    thresholds: FraudThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Aggregate combined payment and order events into payment status counts and fraud report totals."""
    is_payment = is_topic("payments")
    is_order = is_topic("orders")
    conditions = (
        is_payment,
        is_payment & has_status("failed"),
        is_payment & thresholds.raises_alert(),
        is_order,
        is_order & has_status("cancelled"),
    )
    indicators = {
        name: condition.cast("int") for name, condition in zip(FRAUD_TOTALS, conditions)
    }
    return count_items(
        events,
        time,
        window_seconds,
        {"total": lit("all"), "status": when(is_payment, col("status"))},
        indicators,
    )


def fraud_report(counts: DataFrame) -> DataFrame:
    """Report ranked payment status counts and five unranked totals, which are included even when 0."""
    is_total = col("section") == "total"
    statuses = rank_items(counts.where(~is_total)).select(
        "window_start", "section", "item", "events", "ranking"
    )
    totals = counts.where(is_total).select(
        "window_start",
        "section",
        unpivot_values({name: name for name in FRAUD_TOTALS}, "item", "events"),
    )
    return statuses.unionByName(totals, allowMissingColumns=True)


def compute_inventory_counts(
    orders: DataFrame, time: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count order events and units by each dimension of the inventory report."""
    units_by_status = {
        name: when(has_status(status), col("quantity"))
        for name, status in UNIT_STATUSES.items()
    }
    return count_items(
        orders,
        time,
        window_seconds,
        {**STOCK_SECTIONS, "total": lit("all")},
        {**_UNITS, **units_by_status},
    )


def inventory_report(counts: DataFrame) -> DataFrame:
    """Report stock movement, fulfillment, warehouse activity and the top products and categories."""
    score = when(col("section").isin(*STOCK_TOP_N), col("units")).otherwise(
        col("events")
    )
    totals = {
        **{name: col(name) for name in UNIT_STATUSES},
        "fulfillment_rate": fulfillment_rate(),
    }
    return rank_items(counts, score, STOCK_TOP_N).select(
        "window_start",
        "section",
        "item",
        "events",
        "units",
        "ranking",
        *[
            when(col("section") == "total", value).alias(name)
            for name, value in totals.items()
        ],
    )


def compute_behavior_breakdown(
    behavior: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count behavior events per window, in total and by dimension, excluding rows with a null dimension."""
    valid_events = behavior.where(all_not_null(*BEHAVIOR_FIELDS))
    counts = count_items(
        valid_events,
        "event_time",
        window_seconds,
        {**BEHAVIOR_SECTIONS, "total": lit("all")},
    )
    return counts.select(
        "window_start", col("section").alias("dimension"), "item", "events"
    )


def compute_product_movement(
    orders: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count order events and units per window by product and category, excluding rows with a null stock field."""
    sections = {"product": "product_id", "category": "category"}
    counts = count_items(
        orders.where(all_not_null(*STOCK_FIELDS)),
        "event_time",
        window_seconds,
        sections,
        _UNITS,
    )
    return counts.select(
        "window_start", col("section").alias("dimension"), "item", "events", "units"
    )


def rank_behavior_items(
    behavior: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute the analytics report's behavior rankings for stored events, by event time."""
    counts = count_items(
        behavior.where(all_not_null(*BEHAVIOR_FIELDS)),
        "event_time",
        window_seconds,
        BEHAVIOR_SECTIONS,
    )
    return rank_items(counts, keep=BEHAVIOR_TOP_N).drop("first_seen")


def rank_items_by_units(
    orders: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute the inventory report's product and category rankings for stored events, by event time."""
    sections = {section: STOCK_SECTIONS[section] for section in STOCK_TOP_N}
    counts = count_items(
        orders.where(all_not_null(*STOCK_FIELDS)),
        "event_time",
        window_seconds,
        sections,
        _UNITS,
    )
    return rank_items(counts, "units", STOCK_TOP_N).drop("first_seen")


def rank_values_by_frequency(
    events: DataFrame, column: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count events per window and non-null value of ``column``, ranked by descending count."""
    ranked = rank_items(
        count_items(events, "event_time", window_seconds, {column: column})
    )
    return ranked.select("window_start", col("item").alias(column), "events", "ranking")


def get_top_items_per_window(
    behavior: DataFrame, orders: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return each window's top action, product, category and warehouse by event count, and top product by units."""
    behavior_counts = count_items(
        behavior.where(all_not_null(*BEHAVIOR_FIELDS)),
        "event_time",
        window_seconds,
        {"action": "action", "product": "product_id", "category": "category"},
    )
    stock_counts = count_items(
        orders.where(all_not_null(*STOCK_FIELDS)),
        "event_time",
        window_seconds,
        {"warehouse": "warehouse_id", "product_units": "product_id"},
        _UNITS,
    )
    score = when(col("section") == "product_units", col("units")).otherwise(
        col("events")
    )
    return (
        behavior_counts.unionByName(stock_counts, allowMissingColumns=True)
        .groupBy("window_start", col("section").alias("contest"))
        .agg(top_item(score).alias("leader"), F.max(score).alias("score"))
    )
