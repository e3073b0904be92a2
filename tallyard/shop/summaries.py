"""Time series with one row per window. Incomplete events are included, with defaults for missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tallyard.functions.numbers import sum_money, rounded_ratio, total
from tallyard.functions.rows import all_not_null
from tallyard.functions.times import utc_date, window_start
from tallyard.operators.windows import count_items, fill_empty_windows, top_item
from tallyard.shop.events import WINDOW_SECONDS, has_status
from tallyard.shop.reports import UNIT_STATUSES, fulfillment_rate

NO_TOP_ITEM = "none"
UNKNOWN = "unknown"

STATUS_COUNTS = {f"orders_{status}": status for status in UNIT_STATUSES.values()}

# Map each top-item output column to the source column it ranks and, for stock, the metric to rank by.
TRAFFIC_RANKINGS = {
    "top_action": "action",
    "top_product": "product_id",
    "top_category": "category",
}
STOCK_RANKINGS = {
    "top_warehouse": ("warehouse_id", "events"),
    "top_product": ("product_id", "units"),
    "top_category": ("category", "units"),
}


def units() -> Column:
    """Return an order event's quantity, defaulting to 1 if null."""
    return coalesce("quantity", lit(1))


def status_aggregates() -> list[Column]:
    """Return aggregate expressions for the unit totals and event counts of placed, delivered and cancelled orders."""
    return [
        *[
            total(units(), has_status(status)).alias(name)
            for name, status in UNIT_STATUSES.items()
        ],
        *[
            count_if(has_status(status)).alias(name)
            for name, status in STATUS_COUNTS.items()
        ],
    ]


def compute_grand_totals(orders: DataFrame) -> DataFrame:
    """Compute one row of ``status_aggregates``, excluding null event times to match the windowed totals."""
    return orders.where(all_not_null("event_time")).agg(*status_aggregates())


def compute_order_totals(
    orders: DataFrame, time: str = "event_time", seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Aggregate event counts, revenue and units for each window that has order events.

    Revenue covers every status, including cancellations and returns. The fulfillment rate is null
    if nothing was ordered. Spark prunes any aggregates the caller does not select.
    """
    return (
        orders.where(all_not_null(time))
        .groupBy(window_start(time, seconds).alias("window_start"))
        .agg(
            count("*").alias("order_events"),
            sum_money("order_total").alias("revenue"),
            total(units()).alias("units"),
            *status_aggregates(),
        )
        .withColumns(
            {
                "total_revenue": col("revenue").cast("double"),
                "avg_order_value": rounded_ratio("revenue", "order_events", 2),
                "fulfillment_rate": fulfillment_rate(),
            }
        )
        .drop("revenue")
    )


def compute_traffic_and_sales(
    behavior: DataFrame,
    orders: DataFrame,
    time: str = "event_time",
    seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Join ``compute_order_totals`` with ``behavior_events`` counts for each window that has either event type."""
    traffic = (
        behavior.where(all_not_null(time))
        .groupBy(window_start(time, seconds).alias("window_start"))
        .agg(count("*").alias("behavior_events"))
    )
    return traffic.join(
        compute_order_totals(orders, time, seconds), "window_start", "full"
    ).fillna(0)


def analytics_summary(
    behavior: DataFrame,
    orders: DataFrame,
    seconds: int = WINDOW_SECONDS,
    contests: Sequence[str] = tuple(TRAFFIC_RANKINGS),
) -> DataFrame:
    """Summarize traffic, top items, revenue and status counts per window, including empty windows.

    Each ranking in ``contests`` aggregates every event again, so request only the ones you need.
    """
    ranking_columns = {name: _fill_unknown(TRAFFIC_RANKINGS[name]) for name in contests}
    traffic = (
        count_items(behavior, "event_time", seconds, ranking_columns)
        .groupBy("window_start")
        .agg(
            total("events", col("section") == contests[0]).alias("behavior_events"),
            *[top_item("events", name).alias(name) for name in ranking_columns],
        )
    )
    top_item_defaults = dict.fromkeys(ranking_columns, NO_TOP_ITEM)
    active_windows = (
        traffic.join(
            compute_order_totals(orders, seconds=seconds), "window_start", "full"
        )
        .select(
            *traffic.columns,
            "order_events",
            "avg_order_value",
            "total_revenue",
            *STATUS_COUNTS,
        )
        .fillna(0)
        .fillna(top_item_defaults)
    )
    return fill_empty_windows(active_windows, seconds, top_item_defaults)


def inventory_summary(
    orders: DataFrame,
    seconds: int = WINDOW_SECONDS,
    contests: Sequence[str] = tuple(STOCK_RANKINGS),
) -> DataFrame:
    """Summarize units, fulfillment, the requested top items and status counts per window, including empty windows."""
    ranking_columns = {
        name: _fill_unknown(STOCK_RANKINGS[name][0]) for name in contests
    }
    top_items = (
        count_items(orders, "event_time", seconds, ranking_columns, {"units": units()})
        .groupBy("window_start")
        .agg(
            *[top_item(STOCK_RANKINGS[name][1], name).alias(name) for name in contests]
        )
    )
    active_windows = (
        compute_order_totals(orders, seconds=seconds)
        .join(top_items, "window_start")
        .select(
            "window_start",
            "order_events",
            *UNIT_STATUSES,
            "fulfillment_rate",
            *contests,
            *STATUS_COUNTS,
        )
        .fillna(0, "fulfillment_rate")
    )
    return fill_empty_windows(
        active_windows, seconds, dict.fromkeys(contests, NO_TOP_ITEM)
    )


def build_metric_series(
    behavior: DataFrame, orders: DataFrame, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Build a single time series of traffic, revenue, order value and fulfillment rate.

    The fulfillment rate is null before a day's first order event and after its last.
    """
    output_columns = (
        "window_start",
        "behavior_events",
        "total_revenue",
        "avg_order_value",
    )
    sales = compute_traffic_and_sales(behavior, orders, seconds=seconds).select(
        *output_columns, "fulfillment_rate", "order_events"
    )
    start = col("window_start")
    day_window = Window.partitionBy(utc_date("window_start"))
    order_window_start = when(col("order_events") > 0, start)
    in_order_range = start.between(
        F.min(order_window_start).over(day_window),
        F.max(order_window_start).over(day_window),
    )
    rate = when(in_order_range, col("fulfillment_rate")).alias("fulfillment_rate")
    return (
        fill_empty_windows(sales, seconds)
        .select(*output_columns, rate)
        .orderBy("window_start")
    )


def _fill_unknown(column: str) -> Column:
    return coalesce(column, lit(UNKNOWN))
