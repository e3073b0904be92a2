"""Match successful payments to their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exists,
    explode,
    flatten,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.numbers import to_money
from tallyard.functions.rows import all_not_null, first_matching_label
from tallyard.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
    time_bucket,
)
from tallyard.operators.joins import skew_aware_join
from tallyard.shop.events import has_status
from tallyard.sources.tables import KeyedTable
from tallyard.streaming.memory import store_batch_with_lookback
from tallyard.streaming.replays import start_deduplicated_stream
from tallyard.streaming.schedule import Schedule

_PAIR_SCHEMA = "payment_event_id string, order_event_id string, order_id string, amount double, order_total double, outcome string"


def build_matchable_events(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Union successful payments and placed orders into a common schema with an ``is_payment`` flag."""
    common_cols = ("event_id", "order_id", "event_time", "user_id")
    successful_payments = payments.where(has_status("success")).select(
        *common_cols, "amount", lit(True).alias("is_payment")
    )
    placed_orders = orders.where(has_status("placed")).select(
        *common_cols, "order_total", lit(False)
    )
    return successful_payments.union(placed_orders).where(
        all_not_null("order_id", "event_time")
    )


def match_payments_to_orders(
    payment_side: DataFrame, order_side: DataFrame, tolerance: int = HOUR
) -> DataFrame:
    """Join the payments in ``payment_side`` to the orders in ``order_side`` and label each pair's outcome.

    Both inputs hold matchable events. A pair has the same order id and is at most ``tolerance`` seconds
    apart. The join key includes a time bucket, so events with a hot order id are only compared with those
    close in time. An inner join lets Spark split skewed partitions on either side.
    """
    candidate_buckets = [
        time_bucket(add_seconds("event_time", offset), 2 * tolerance)
        for offset in (-tolerance, tolerance)
    ]
    orders = order_side.where(~col("is_payment")).select(
        "order_id",
        explode(array(*candidate_buckets)).alias("slice"),
        col("event_id").alias("order_event_id"),
        col("event_time").alias("placed_at"),
        col("user_id").alias("buyer"),
        col("amount").alias("order_total"),
    )
    payments = payment_side.where("is_payment").withColumn(
        "slice", time_bucket("event_time", 2 * tolerance)
    )
    within_tolerance = (
        F.abs(micros_between("placed_at", "event_time"))
        <= tolerance * MICROS_PER_SECOND
    )
    outcome = first_matching_label(
        {
            "other_payer": col("user_id") != col("buyer"),
            "amount_differs": to_money("amount") != to_money("order_total"),
        },
        otherwise="matched",
    )
    return skew_aware_join(
        payments, orders, ["order_id", "slice"], "inner", condition=within_tolerance
    ).select(
        col("event_id").alias("payment_event_id"),
        "order_event_id",
        "order_id",
        "amount",
        "order_total",
        outcome.alias("outcome"),
    )


def find_unmatched_payments(
    payment_side: DataFrame, order_side: DataFrame, tolerance: int = HOUR
) -> DataFrame:
    """Return the payments that ``match_payments_to_orders`` leaves unmatched, with the same output schema.

    Time buckets here are ``tolerance`` seconds wide, so it is enough to check the first and last order in the
    payment's bucket and the two adjacent ones. Each payment is compared with at most six timestamps,
    regardless of the number of orders.
    """
    event_bucket = time_bucket("event_time", tolerance)
    time_bounds = array(F.min("event_time"), F.max("event_time")).alias("placed")
    order_times = (
        order_side.where(~col("is_payment"))
        .groupBy("order_id", event_bucket.alias("slice"))
        .agg(time_bounds)
        .withColumn("slice", explode(sequence(col("slice") - 1, col("slice") + 1)))
        .groupBy("order_id", "slice")
        .agg(flatten(collect_list("placed")).alias("placed"))
    )
    payments = skew_aware_join(
        payment_side.where("is_payment").withColumn("slice", event_bucket),
        order_times,
        ["order_id", "slice"],
    )
    has_order = exists(
        "placed",
        lambda ts: F.abs(micros_between(ts, "event_time"))
        <= tolerance * MICROS_PER_SECOND,
    )
    return payments.where(~has_order.eqNullSafe(True)).select(
        col("event_id").alias("payment_event_id"),
        lit(None).cast("string").alias("order_event_id"),
        "order_id",
        "amount",
        lit(None).cast("double").alias("order_total"),
        lit("no_order").alias("outcome"),
    )


class PaymentMatcher:
    """Maintains a table of payment-order pairs from the payment and order streams.

    A payment without an order is immediately written as unmatched. If its order arrives, however
    late, the matched pair replaces that row.
    """

    def __init__(self, spark: SparkSession, folder: str, tolerance: int = HOUR):
        self.spark = spark
        self.folder = folder
        self.within = tolerance
        self.pairs = KeyedTable(
            spark,
            f"{folder}/pairs",
            _PAIR_SCHEMA,
            ["payment_event_id", "order_event_id"],
        )

    def start(
        self,
        payments: DataFrame,
        orders: DataFrame,
        schedule: Schedule,
        forget_after: str | None = None,
    ) -> StreamingQuery:
        """Start matching the payment and order streams, which may contain duplicate or out-of-order events."""
        events = build_matchable_events(payments, orders)
        return start_deduplicated_stream(
            events, self._match, self.folder, "pairs", schedule, forget_after
        )

    def _match(self, events: DataFrame, batch_id: int) -> None:
        new_events, prior_events = store_batch_with_lookback(
            self.spark,
            f"{self.folder}/pair_events",
            events,
            batch_id,
            "order_id",
            self.within,
        )
        all_events = new_events.unionByName(prior_events)
        new_payment_results = match_payments_to_orders(
            new_events, all_events, self.within
        ).union(find_unmatched_payments(new_events, all_events, self.within))
        late_order_matches = match_payments_to_orders(
            prior_events, new_events, self.within
        )
        stale_unmatched = late_order_matches.withColumn(
            "order_event_id", lit(None).cast("string")
        )
        self.pairs.upsert(
            new_payment_results.unionByName(late_order_matches),
            batch_id,
            remove=stale_unmatched,
        )
