"""Order lifecycle tracking, fulfillment metrics and the conversion funnel."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.rows import all_not_null
from tallyard.functions.times import HOUR, MICROS_PER_SECOND, micros_between
from tallyard.operators.joins import skew_aware_join
from tallyard.operators.quantiles import exact_quantile
from tallyard.operators.timeline import Timeline
from tallyard.shop.events import has_status
from tallyard.sources.storage import stash
from tallyard.sources.tables import KeyedTable
from tallyard.streaming.replays import start_deduplicated_stream
from tallyard.streaming.schedule import Schedule

# Maps each status to the statuses that may directly precede it. The initial status is "placed".
ALLOWED_PREVIOUS_STATUSES = {
    "confirmed": ["placed"],
    "packed": ["confirmed"],
    "shipped": ["packed"],
    "delivered": ["shipped"],
    "returned": ["delivered"],
    "cancelled": ["placed", "confirmed", "packed", "shipped"],
}

_STATE_FIELDS = (
    "status",
    "user_id",
    "product_id",
    "warehouse_id",
    "quantity",
    "order_total",
)
_STATE_SCHEMA = (
    "order_id string, status string, user_id string, product_id string, warehouse_id string, quantity int, "
    "order_total double, first_seen timestamp, updated_at timestamp, events bigint, event_id string"
)


def find_invalid_transitions(orders: DataFrame) -> DataFrame:
    """Return order events whose status is not a valid transition from the order's previous status."""
    events = stash(
        orders.where(all_not_null("order_id", "event_time", "status"))
        .select("event_id", "order_id", "event_time", "status")
        .distinct()
    )
    previous_status = col("previous_status")
    is_valid = has_status("placed") & previous_status.isNull()
    for status, allowed in ALLOWED_PREVIOUS_STATUSES.items():
        is_valid |= has_status(status) & previous_status.isin(allowed)
    transitions = Timeline.of(
        events, ["order_id"], ["event_time", "event_id"]
    ).with_previous("status", "previous_status")
    invalid_transitions = transitions.rows.where(~is_valid.eqNullSafe(True))
    return invalid_transitions.select(
        "event_id", "order_id", "event_time", "previous_status", "status"
    )


def compute_fulfillment_times(orders: DataFrame) -> DataFrame:
    """Compute order counts by outcome, average hours to ship and median hours to deliver per warehouse."""

    def first_event_time(status: str) -> Column:
        return F.min(when(has_status(status), col("event_time")))

    def micros_until(status: str) -> Column:
        return when(
            first_event_time(status) >= first_event_time("placed"),
            micros_between(first_event_time("placed"), first_event_time(status)),
        )

    outcomes = ("shipped", "delivered", "cancelled")
    durations = stash(
        orders.where(all_not_null("order_id", "event_time"))
        .groupBy("order_id")
        .agg(
            F.min("warehouse_id").alias("warehouse_id"),
            first_event_time("placed").alias("placed_at"),
            *[micros_until(status).alias(f"until_{status}") for status in outcomes],
        )
        .where(all_not_null("placed_at"))
        .drop("order_id", "placed_at")
    )
    micros_per_hour = HOUR * MICROS_PER_SECOND
    totals = durations.groupBy("warehouse_id").agg(
        count("*").alias("placed"),
        *[count(f"until_{status}").alias(status) for status in outcomes],
        (avg("until_shipped") / micros_per_hour).alias("avg_hours_to_ship"),
    )
    medians = exact_quantile(
        durations,
        ["warehouse_id"],
        "until_delivered",
        Fraction(1, 2),
        10 * MICROS_PER_SECOND,
    ).select(
        "warehouse_id",
        ((col("lower") + col("upper")) / (2 * micros_per_hour)).alias(
            "median_hours_to_deliver"
        ),
    )
    return skew_aware_join(totals, medians, ["warehouse_id"], nulls_match=True)


def compute_conversion_funnel(behavior: DataFrame, orders: DataFrame) -> DataFrame:
    """Count users per product at each sequential funnel stage: view, add to cart, then order."""
    join_keys = ["user_id", "product_id"]
    has_required_fields = all_not_null(*join_keys, "event_time")
    action = col("action")
    views = (
        behavior.where(has_required_fields & (action == "view"))
        .groupBy(*join_keys)
        .agg(F.min("event_time").alias("viewed_at"))
    )
    purchases = (
        orders.where(has_required_fields & has_status("placed"))
        .groupBy(*join_keys)
        .agg(F.max("event_time").alias("bought_at"))
    )
    cart_adds = (
        skew_aware_join(
            behavior.where(has_required_fields & (action == "add_to_cart")),
            views,
            join_keys,
            "inner",
        )
        .where(col("event_time") >= col("viewed_at"))
        .groupBy(*join_keys)
        .agg(F.min("event_time").alias("carted_at"))
    )
    return (
        views.unionByName(
            cart_adds.join(purchases, join_keys, "left"), allowMissingColumns=True
        )
        .groupBy("product_id")
        .agg(
            count("viewed_at").alias("viewers"),
            count("carted_at").alias("carters"),
            count_if(col("bought_at") >= col("carted_at")).alias("buyers"),
        )
        .withColumn("conversion_rate", col("buyers") / col("viewers"))
    )


class OrderStateTable:
    """A persisted table holding the current state of each order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = KeyedTable(
            spark, f"{folder}/order_states", _STATE_SCHEMA, ["order_id"]
        )

    def start(
        self, orders: DataFrame, schedule: Schedule, forget_after: str | None = None
    ) -> StreamingQuery:
        """Start upserting a stream of order events, which may be duplicated or arrive out of order."""
        valid_orders = orders.where(all_not_null("order_id", "event_time", "status"))
        events = valid_orders.select(
            "event_id", "order_id", "event_time", *_STATE_FIELDS
        )
        return start_deduplicated_stream(
            events, self._upsert, self.folder, "order_states", schedule, forget_after
        )

    def read(self) -> DataFrame:
        """Return each order's latest state, first event time and event count."""
        return self.table.read().drop("event_id")

    def _upsert(self, events: DataFrame, batch_id: int) -> None:
        """Merge new events into the stored states, treating each as a state row with an event count of 1."""
        stored_states = self.table.read(
            before=batch_id, among=events.select("order_id")
        )
        new_states = events.withColumns(
            {"first_seen": col("event_time"), "events": lit(1)}
        )
        merged = (
            stored_states.unionByName(
                new_states.withColumnRenamed("event_time", "updated_at")
            )
            .groupBy("order_id")
            .agg(
                F.max(struct("updated_at", "event_id", *_STATE_FIELDS)).alias("latest"),
                F.min("first_seen").alias("first_seen"),
                F.sum("events").alias("events"),
            )
        )
        self.table.upsert(
            merged.select("order_id", "latest.*", "first_seen", "events"), batch_id
        )
