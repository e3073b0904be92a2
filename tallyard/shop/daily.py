"""A daily summary by event date that updates earlier days as late events arrive."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.numbers import MONEY_TYPE, sum_money, total
from tallyard.functions.rows import to_ddl
from tallyard.functions.times import HOUR, utc_date
from tallyard.operators.calendar import distinct_dates
from tallyard.operators.parsing import filter_without_reparsing
from tallyard.shop.events import is_topic, decode_readable_events
from tallyard.shop.summaries import units
from tallyard.sources.log import Log
from tallyard.sources.tables import KeyedTable, Table
from tallyard.streaming.schedule import Schedule, checkpoint_path

_METRIC_TYPES = {
    "behaviors": "bigint",
    "order_events": "bigint",
    "gross_revenue": MONEY_TYPE,
    "current_stock": "bigint",
    "late_events": "bigint",
}
_SCHEMA = f"event_date date, {to_ddl(_METRIC_TYPES)}, last_load date, loads array<struct<load_date date, {to_ddl(_METRIC_TYPES)}>>"


def daily_loads(records: DataFrame) -> DataFrame:
    """Aggregate log records into metrics per ``event_date`` and ``load_date`` (the arrival date)."""
    fields = {
        "behavior": ["event_time"],
        "orders": ["event_time", "order_total", "quantity"],
    }
    events = decode_readable_events(records.where(is_topic(*fields)), fields)
    return (
        filter_without_reparsing(events, col("event_time").isNotNull())
        .withColumns(
            {"event_date": utc_date("event_time"), "load_date": utc_date("arrived_at")}
        )
        .groupBy("event_date", "load_date")
        .agg(
            count_if(is_topic("behavior")).alias("behaviors"),
            count_if(is_topic("orders")).alias("order_events"),
            sum_money("order_total").alias("gross_revenue"),
            total(units(), is_topic("orders")).alias("current_stock"),
            count_if(col("load_date") > col("event_date")).alias("late_events"),
        )
    )


class DailySummary:
    """The daily summary table. A load consists of all records that arrived on one UTC day.

    Each row stores a per-load breakdown alongside its totals. Reapplying a load replaces only that
    load's contribution, so loads are idempotent and a partial load can be completed at any time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.table = KeyedTable(spark, f"{root}/daily_summary", _SCHEMA, ["event_date"])
        self._parts = Table(
            spark,
            f"{root}/daily_loads",
            f"event_date date, load_date date, {to_ddl(_METRIC_TYPES)}",
        )

    def start(self, log: Log, schedule: Schedule) -> StreamingQuery:
        """Start a query that processes each log file once, however late, and reapplies the affected loads."""
        records = log.stream(["behavior", "orders"])
        return schedule.start_uncached(
            records, self._take, checkpoint_path(self.root, "daily_summary"), HOUR
        )

    def _take(self, records: DataFrame, batch_id: int) -> None:
        self._parts.append(daily_loads(records), batch_id)
        loads = (
            self._parts.read().groupBy("event_date", "load_date").agg(*_sum_metrics())
        )
        for load_date in distinct_dates(self._parts.read_batch(batch_id), "load_date"):
            self.apply(loads.where(col("load_date") == load_date), load_date)

    def apply(self, load: DataFrame, load_date: datetime.date) -> None:
        """Apply one day's ``daily_loads`` rows in a single upsert, recomputing only the affected event dates."""
        other_loads = (
            self.table.read(among=load.select("event_date"))
            .select("event_date", inline("loads"))
            .where(col("load_date") != load_date)
        )
        updates = (
            other_loads.unionByName(load)
            .groupBy("event_date")
            .agg(
                *_sum_metrics(),
                F.max("load_date").alias("last_load"),
                sort_array(collect_list(struct("load_date", *_METRIC_TYPES))).alias(
                    "loads"
                ),
            )
        )
        self.table.upsert(updates)

    def read(self) -> DataFrame:
        """Return the current summary without the per-load breakdown."""
        return (
            self.table.read()
            .drop("loads")
            .withColumn("gross_revenue", col("gross_revenue").cast("double"))
        )


def _sum_metrics() -> list[Column]:
    return [
        F.sum(name).cast(sql_type).alias(name)
        for name, sql_type in _METRIC_TYPES.items()
    ]
