"""Sessionize each user's behavior events into visits separated by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.rows import all_not_null
from tallyard.functions.times import MINUTE, add_seconds, time_between, time_bucket
from tallyard.sources.tables import KeyedTable
from tallyard.streaming.replays import start_deduplicated_stream
from tallyard.streaming.schedule import Schedule

GAP_SECONDS = 30 * MINUTE

_VISIT_SCHEMA = "user_id string, visit_start timestamp, visit_end timestamp, events bigint, cart_adds bigint"


def build_partial_visits(
    events: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate deduplicated events into one partial visit per user and ``gap_seconds`` time bucket.

    Events in the same bucket are less than the gap apart, so they always belong to the same visit.
    Even a hot key such as the guest account is reduced to a few dozen rows per day.
    """
    single_event_visits = events.select(
        "user_id",
        col("event_time").alias("visit_start"),
        col("event_time").alias("visit_end"),
        lit(1).alias("events"),
        col("action").eqNullSafe("add_to_cart").cast("int").alias("cart_adds"),
    )
    return _aggregate_visits(
        single_event_visits.groupBy(
            "user_id", time_bucket("visit_start", gap_seconds).alias("group")
        )
    )


def merge_partial_visits(
    partial_visits: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Merge partial and complete visits that overlap or are at most ``gap_seconds`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    max_previous_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_visits = partial_visits.withColumn(
        "opens", col("visit_start") > add_seconds(max_previous_end, gap_seconds)
    ).withColumn("group", count_if("opens").over(user_window))
    return _aggregate_visits(numbered_visits.groupBy("user_id", "group"))


class VisitTracker:
    """Maintains a table of visits, including open ones. A late event can extend or merge existing visits."""

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = GAP_SECONDS
    ):
        self.folder = folder
        self.gap_seconds = gap_seconds
        self.table = KeyedTable(
            spark, f"{folder}/visits", _VISIT_SCHEMA, ["user_id", "visit_start"]
        )

    def start(
        self, behavior: DataFrame, schedule: Schedule, forget_after: str | None = None
    ) -> StreamingQuery:
        """Start sessionizing a stream of behavior events, which may be duplicated or out of order."""
        valid_events = behavior.where(all_not_null("user_id", "event_time"))
        events = valid_events.select("event_id", "user_id", "event_time", "action")
        return start_deduplicated_stream(
            events, self._upsert, self.folder, "visits", schedule, forget_after
        )

    def read(self) -> DataFrame:
        """Return all visits with their duration."""
        duration = time_between("visit_start", "visit_end").alias("duration_seconds")
        return self.table.read().select(
            "user_id", "visit_start", "visit_end", duration, "events", "cart_adds"
        )

    def _upsert(self, events: DataFrame, batch_id: int) -> None:
        merge_bounds = events.groupBy("user_id").agg(
            add_seconds(F.min("event_time"), -self.gap_seconds).alias("reach_from"),
            add_seconds(F.max("event_time"), self.gap_seconds).alias("reach_to"),
        )
        affected_visits = (
            self.table.read(before=batch_id, among=events.select("user_id"))
            .join(merge_bounds, "user_id")
            .where(
                (col("visit_end") >= col("reach_from"))
                & (col("visit_start") <= col("reach_to"))
            )
            .drop("reach_from", "reach_to")
        )
        partial_visits = affected_visits.unionByName(
            build_partial_visits(events, self.gap_seconds)
        )
        self.table.upsert(
            merge_partial_visits(partial_visits, self.gap_seconds),
            batch_id,
            remove=affected_visits,
        )


def _aggregate_visits(grouped_visits: GroupedData) -> DataFrame:
    return grouped_visits.agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("events").alias("events"),
        F.sum("cart_adds").alias("cart_adds"),
    ).drop("group")
