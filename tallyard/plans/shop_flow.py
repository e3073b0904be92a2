"""End-to-end shop pipeline: from events through topics, streaming jobs and export to the mart and dashboard."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyard.functions.numbers import total
from tallyard.functions.times import utc_date
from tallyard.operators.unions import union_all
from tallyard.plans.shop_warehouse import build_shop_warehouse, build_shop_tests
from tallyard.plans.warehouse import Warehouse
from tallyard.session import run_concurrently
from tallyard.shop import dashboard, summaries
from tallyard.shop.consumers import create_consumers
from tallyard.shop.events import EventTables, EventTopics
from tallyard.shop.export import ExportTables
from tallyard.streaming.schedule import ONCE, Schedule


class ShopFlow:
    """Orchestrates all shop pipeline stages under one root directory.

    Each stage reads upstream output from its own checkpointed offset, so rerunning resumes an
    interrupted run and subsequent runs ingest only new events.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.topics = EventTopics(spark, root)
        self.analytics, self.fraud, self.inventory = create_consumers(
            spark, f"{root}/jobs"
        )
        self.decoded = EventTables(spark, f"{root}/events")
        self.warehouse = Warehouse(spark, f"{root}/warehouse")
        self.export = ExportTables(spark, self.warehouse.root)

    def run(self, events: Mapping[str, DataFrame], schedule: Schedule = ONCE) -> None:
        """Run all stages on one event stream per topic. Events with a null ``event_time`` are not published."""
        log = self.topics.log()
        consumers = [
            partial(job.start, log)
            for job in (self.analytics, self.fraud, self.inventory, self.decoded)
        ]
        schedule.run_stages(
            self.topics.starts(
                {
                    topic: df.where(col("event_time").isNotNull())
                    for topic, df in events.items()
                }
            ),
            [
                *consumers,
                partial(self.export.start, log, topics=["behavior", "orders"]),
            ],
            [partial(self.export.start_from_alerts, self.fraud.alert_topic.as_log())],
        )
        run_concurrently(self.spark, self._build_warehouse, self._refresh_dashboard)

    def reconciliation(self) -> DataFrame:
        """Return topic and inventory job counts alongside the mart's metrics for each date in the mart."""
        report_totals = self.inventory.reports.read().where(
            self.inventory.is_record_total()
        )
        count_dfs = {
            "published": self.topics.records().select(utc_date("arrived_at"), lit(1)),
            "reported_orders": report_totals.select(utc_date("window_start"), "events"),
            "dead_orders": self.inventory.dead_letters().select(
                utc_date("failed_at"), lit(1)
            ),
        }
        combined_df = union_all(
            df.toDF("event_date", name) for name, df in count_dfs.items()
        )
        daily_counts = combined_df.groupBy("event_date").agg(
            *[total(name).alias(name) for name in count_dfs]
        )
        mart = self.warehouse.table("mart_business_health").read()
        metrics_df = mart.select(
            "event_date", "behaviors", "gross_revenue", "alert_count", "net_revenue"
        )
        return daily_counts.join(metrics_df, "event_date")

    def _build_warehouse(self) -> None:
        self.warehouse.test(
            build_shop_tests(build_shop_warehouse(self.warehouse, self.export))
        )

    def _refresh_dashboard(self) -> None:
        behavior, orders = (
            self.decoded.tables[topic].read() for topic in ("behavior", "orders")
        )
        dashboard_dfs = {
            "analytics_summary": summaries.analytics_summary(behavior, orders),
            "inventory_summary": summaries.inventory_summary(orders),
            "fraud_alerts": self.fraud.alerts().drop("partition_no", "msg_offset"),
        }
        dashboard.write_summaries(self.spark, f"{self.root}/dashboard", dashboard_dfs)
