"""Shop jobs that write output. Each returns its result by reading that output back.

``out_dir`` holds a job's outputs and checkpoints. Reuse the directory to resume from the last run;
if omitted, the job starts fresh in shared scratch space. Jobs that consume the log read it from the
data directory, or from Kafka if ``brokers`` is set. Jobs that deduplicate by event id retain the ids
indefinitely, unless ``forget_after`` sets a retention period such as ``30 days``; older events are then quarantined.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object

from tallyard.operators.unions import union_all
from tallyard.plans.shop_flow import ShopFlow
from tallyard.plans.shop_warehouse import build_shop_warehouse, build_shop_tests
from tallyard.plans.warehouse import Warehouse
from tallyard.session import run_concurrently
from tallyard.shop import (
    consumers,
    dashboard,
    events,
    failure_model,
    fraud,
    intake,
    queries,
    replay,
    segments,
)
from tallyard.shop.card_testing import CardTestingDetector
from tallyard.shop.consumers import (
    AnalyticsConsumer,
    ConsumerSettings,
    FraudConsumer,
    InventoryConsumer,
)
from tallyard.shop.daily import DailySummary
from tallyard.shop.export import ExportTables
from tallyard.shop.marts import stg_fraud
from tallyard.shop.matching import PaymentMatcher
from tallyard.shop.monitor import Monitor
from tallyard.shop.orders import OrderStateTable
from tallyard.shop.recommendations import Recommender, split_browsing
from tallyard.shop.unique_alerts import AlertDeduplicator
from tallyard.shop.visits import GAP_SECONDS, VisitTracker
from tallyard.sources.datasets import read_table, stream_table, table_path
from tallyard.sources.log import LOG_SCHEMA, FileLog, Topic, open_log
from tallyard.sources.models import ModelStore
from tallyard.sources.storage import new_scratch_path
from tallyard.sources.tables import Table
from tallyard.streaming.relay import Relay
from tallyard.streaming.replays import start_first_deliveries
from tallyard.streaming.schedule import ONCE, Schedule, checkpoint_path

log = logging.getLogger(__name__)

DEFAULT_SETTINGS = ConsumerSettings()


def publish_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
) -> DataFrame:
    """Publish each file of the three event tables once, as JSON records keyed so related events share a partition."""
    out_dir = out_dir or new_scratch_path(spark, "publish-events")
    topics = events.EventTopics(spark, out_dir)
    schedule.run(*topics.starts(_stream_events(spark, data_dir)))
    records = topics.records()
    counts = Table(spark, f"{out_dir}/records_written").replace(
        records.groupBy("topic", "partition_no").count()
    )
    for row in sorted(counts.collect()):
        log.info("published to %s, partition %d: %d records", *row)
    value = col("msg_value").cast("string")
    event_id = get_json_object(value, "$.event_id").alias("event_id")
    return records.select(
        "topic", event_id, col("msg_key").cast("string"), "partition_no", value
    )


def decode_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    brokers: str | None = None,
) -> DataFrame:
    """Decode the multi-topic log into one typed table per topic, so downstream jobs can skip JSON parsing."""
    tables = events.EventTables(
        spark, out_dir or new_scratch_path(spark, "decode-events")
    )
    schedule.run(
        partial(tables.start, open_log(spark, data_dir, "shop_log", schedule, brokers))
    )
    return tables.read()


def dedup_replays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    brokers: str | None = None,
) -> DataFrame:
    """Write a deduplicated copy of the log, keeping the first delivery of each event."""
    out_dir = out_dir or new_scratch_path(spark, "dedup-replays")
    output = Table(spark, f"{out_dir}/first_deliveries", LOG_SCHEMA)
    records = open_log(spark, data_dir, "shop_log", schedule, brokers).stream()
    schedule.run(
        partial(
            start_first_deliveries,
            records,
            "event_id",
            output,
            checkpoint_path(out_dir, "dedup"),
        )
    )
    deduplicated = events.decode_records(
        output.read(), events.fields_for_all_topics("event_id")
    )
    return deduplicated.select(
        "topic", "partition_no", "msg_offset", "arrived_at", "event_id"
    )


def analytics_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    settings: ConsumerSettings = DEFAULT_SETTINGS,
    brokers: str | None = None,
) -> DataFrame:
    """Report each window's traffic, top products and countries, order statuses and revenue."""
    job = AnalyticsConsumer(
        spark, out_dir or new_scratch_path(spark, "consumers"), settings
    )
    consumers.run_consumers(
        open_log(spark, data_dir, "shop_log", schedule, brokers), [job], schedule
    )
    return job.reports.read()


def inventory_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    settings: ConsumerSettings = DEFAULT_SETTINGS,
    brokers: str | None = None,
) -> DataFrame:
    """Report each window's stock movement, fulfillment, top products and warehouse activity."""
    job = InventoryConsumer(
        spark, out_dir or new_scratch_path(spark, "consumers"), settings
    )
    consumers.run_consumers(
        open_log(spark, data_dir, "shop_log", schedule, brokers), [job], schedule
    )
    return job.reports.read()


def fraud_report_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    settings: ConsumerSettings = DEFAULT_SETTINGS,
    brokers: str | None = None,
) -> DataFrame:
    """Run the fraud job, and report each window's payments, failures, alerts and order activity."""
    job = FraudConsumer(
        spark, out_dir or new_scratch_path(spark, "consumers"), settings
    )
    consumers.run_consumers(
        open_log(spark, data_dir, "shop_log", schedule, brokers), [job], schedule
    )
    return job.reports.read()


def fraud_alert_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    settings: ConsumerSettings = DEFAULT_SETTINGS,
    brokers: str | None = None,
) -> DataFrame:
    """Check each incoming payment against the amount rules and publish alerts immediately."""
    job = consumers.PaymentAlertConsumer(
        spark, out_dir or new_scratch_path(spark, "consumers"), settings
    )
    schedule.run(
        partial(job.start, open_log(spark, data_dir, "shop_log", schedule, brokers))
    )
    return job.alerts()


def run_consumers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    settings: ConsumerSettings = DEFAULT_SETTINGS,
    brokers: str | None = None,
) -> DataFrame:
    """Run the analytics, fraud and inventory jobs concurrently, stop them gracefully and return their health status."""
    jobs = consumers.create_consumers(
        spark, out_dir or new_scratch_path(spark, "consumers"), settings
    )
    consumers.run_consumers(
        open_log(spark, data_dir, "shop_log", schedule, brokers), jobs, schedule
    )
    return union_all(job.health() for job in jobs)


def monitor_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    window_seconds: int = events.WINDOW_SECONDS,
    brokers: str | None = None,
) -> DataFrame:
    """Run the three jobs and report each one's throughput, errors and health per window, including idle windows."""
    out_dir = out_dir or new_scratch_path(spark, "consumers")
    source = open_log(spark, data_dir, "shop_log", schedule, brokers)
    monitor = Monitor(spark, out_dir, window_seconds)
    jobs = consumers.create_consumers(spark, out_dir, ConsumerSettings(window_seconds))
    schedule.run(
        *monitor.starts(source, schedule), *[partial(job.start, source) for job in jobs]
    )
    return monitor.windows.read()


def dead_letter_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ConsumerSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Process the three jobs' backlog, replay corrected dead letters through them and recompute their reports."""
    jobs = consumers.create_consumers(
        spark, out_dir or new_scratch_path(spark, "consumers"), settings
    )
    consumers.run_consumers(open_log(spark, data_dir, "shop_log", ONCE), jobs)
    run_concurrently(
        spark,
        *[
            partial(replay.replay, job, read_table(spark, data_dir, "shop_mends"))
            for job in jobs
        ],
    )
    return replay.build_recovery_report(jobs)


def unique_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    settings: ConsumerSettings = DEFAULT_SETTINGS,
    brokers: str | None = None,
) -> DataFrame:
    """Raise fraud alerts, export only the first alert per payment and validate the exported ids."""
    out_dir = out_dir or new_scratch_path(spark, "consumers")
    alert_consumer = consumers.PaymentAlertConsumer(spark, out_dir, settings)
    deduplicator = AlertDeduplicator(spark, f"{out_dir}/unique_alerts")
    schedule.run_stages(
        [
            partial(
                alert_consumer.start,
                open_log(spark, data_dir, "shop_log", schedule, brokers),
            )
        ],
        [partial(deduplicator.start, alert_consumer.alert_topic.as_log())],
    )
    Warehouse(spark, deduplicator.root).test(deduplicator.violations())
    return deduplicator.kept.read()


def topic_relay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    topics: Sequence[str] = (),
    destination: str | None = None,
    from_log_folder: bool = False,
) -> DataFrame:
    """Forward stored topics unchanged to ``destination``, either a directory or ``kafka://BROKERS``.

    With ``from_log_folder``, the data directory is itself a log, such as a job's ``alerts`` or ``dead_letters``.
    Returns the delivered records for a directory, or the record count per partition for Kafka.
    """
    out_dir = out_dir or new_scratch_path(spark, "relay")
    source = FileLog(
        spark, data_dir if from_log_folder else table_path(data_dir, "shop_log")
    )
    relay = Relay(spark, out_dir, destination or f"{out_dir}/relayed")
    schedule.run(partial(relay.start, source, topics))
    for row in sorted(relay.sent().collect()):
        log.info("sent from %s, partition %d: %d records", *row)
    return relay.receipts() if relay.mirror else relay.sent()


def end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
) -> DataFrame:
    """Run every stage from stored events to the mart and the dashboard files, and reconcile the stages by day."""
    flow = ShopFlow(spark, out_dir or new_scratch_path(spark, "shop-flow"))
    flow.run(_stream_events(spark, data_dir), schedule)
    return flow.reconciliation()


def dead_letters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    brokers: str | None = None,
) -> DataFrame:
    """Route records that a streaming job cannot process to the dead-letter topic, with their source and error."""
    out_dir = out_dir or new_scratch_path(spark, "dead-letters")
    topic = Topic(spark, out_dir, "dead_letters")
    source = open_log(spark, data_dir, "shop_log", schedule, brokers)
    schedule.run(
        partial(
            consumers.start_quarantine,
            source,
            topic,
            checkpoint_path(out_dir, "dead_letters"),
        )
    )
    return topic.values(intake.DEAD_LETTER_SCHEMA)


def export_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    brokers: str | None = None,
) -> DataFrame:
    """Incrementally append window summaries and fraud alerts from the log to the three export tables."""
    export = ExportTables(spark, out_dir or new_scratch_path(spark, "shop-warehouse"))
    schedule.run(
        partial(export.start, open_log(spark, data_dir, "shop_log", schedule, brokers))
    )
    return export.windows()


def fraud_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
) -> DataFrame:
    """Publish fraud alerts for stored payment events, then load them from the alerts topic into the warehouse."""
    out_dir = out_dir or new_scratch_path(spark, "fraud-export")
    topic = Topic(spark, out_dir, "alerts")
    export = ExportTables(spark, f"{out_dir}/alert_export")
    alerts = fraud.fraud_alerts(stream_table(spark, data_dir, "payment_events"))
    schedule.run_stages(
        [
            partial(
                topic.start,
                alerts,
                "user_id",
                "raised_at",
                checkpoint_path(out_dir, "alerts"),
            )
        ],
        [partial(export.start_from_alerts, topic.as_log())],
    )
    staged = stg_fraud(export.fraud.read())
    staged.createOrReplaceTempView("stg_fraud")
    return staged


def business_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh and test the warehouse, and return daily revenue net of suspected fraud."""
    return _refresh_warehouse(spark, data_dir, out_dir, database)[
        "mart_business_health"
    ]


def quality_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse and return the violation count for each data quality test."""
    return _refresh_warehouse(spark, data_dir, out_dir)["test_results"]


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard's three CSV summaries and compute its KPIs from them."""
    out_dir = out_dir or new_scratch_path(spark, "dashboard")
    summaries = {
        "analytics_summary": queries.analytics_summary(spark, data_dir),
        "inventory_summary": queries.inventory_summary(spark, data_dir),
        "fraud_alerts": fraud.fraud_alerts(
            read_table(spark, data_dir, "payment_events")
        ),
    }
    dashboard.write_summaries(spark, out_dir, summaries)
    return dashboard.headline_figures(
        *[
            dashboard.get_summary_csv_table(spark, out_dir, name).read()
            for name in summaries
        ]
    )


def daily_summary_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    brokers: str | None = None,
) -> DataFrame:
    """Upsert each day's incoming records into the daily summary, recomputing the affected dates."""
    summary = DailySummary(spark, out_dir or new_scratch_path(spark, "daily-summary"))
    schedule.run(
        partial(summary.start, open_log(spark, data_dir, "shop_log", schedule, brokers))
    )
    return summary.read()


def order_state_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    forget_after: str | None = None,
) -> DataFrame:
    """Upsert order state changes into a table of each order's current state."""
    states = OrderStateTable(spark, out_dir or new_scratch_path(spark, "order-states"))
    schedule.run(
        partial(
            states.start,
            stream_table(spark, data_dir, "order_events"),
            forget_after=forget_after,
        )
    )
    return states.read()


def payment_order_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    forget_after: str | None = None,
) -> DataFrame:
    """Match payments to orders, flagging missing orders, payer mismatches and amount mismatches."""
    matcher = PaymentMatcher(
        spark, out_dir or new_scratch_path(spark, "payment-matching")
    )
    payments, orders = (
        stream_table(spark, data_dir, name)
        for name in ("payment_events", "order_events")
    )
    schedule.run(partial(matcher.start, payments, orders, forget_after=forget_after))
    return matcher.pairs.read()


def card_testing_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    forget_after: str | None = None,
) -> DataFrame:
    """Flag users with five or more failed payments within ten seconds, a sign of stolen cards."""
    detector = CardTestingDetector(
        spark, out_dir or new_scratch_path(spark, "card-testing")
    )
    schedule.run(
        partial(
            detector.start,
            stream_table(spark, data_dir, "payment_events"),
            forget_after=forget_after,
        )
    )
    return detector.read()


def visit_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    gap_seconds: int = GAP_SECONDS,
    forget_after: str | None = None,
) -> DataFrame:
    """Sessionize each user's behavior events into visits, with their duration and cart activity."""
    tracker = VisitTracker(
        spark, out_dir or new_scratch_path(spark, "visits"), gap_seconds
    )
    schedule.run(
        partial(
            tracker.start,
            stream_table(spark, data_dir, "behavior_events"),
            forget_after=forget_after,
        )
    )
    return tracker.read()


def payment_failure_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a payment failure model, score the latest three days and save the model."""
    train_df, test_df = failure_model.split_attempts(
        read_table(spark, data_dir, "payment_events")
    )
    model = failure_model.fit(train_df)
    scored = failure_model.score(model, test_df)
    store = ModelStore(spark, out_dir or new_scratch_path(spark, "failure-model"))
    store.save(model, failure_model.evaluate(scored, train_df))
    return scored.select("event_id", "failed", "failure_probability")


def product_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Recommend unseen products to each user and evaluate the recommendations on the latest three days."""
    out_dir = out_dir or new_scratch_path(spark, "recommendations")
    train_df, test_df = split_browsing(read_table(spark, data_dir, "behavior_events"))
    recommender = Recommender(train_df)
    recommendations = Table(spark, f"{out_dir}/suggestions").replace(
        recommender.suggest(count)
    )
    metrics = Table(spark, f"{out_dir}/metrics").replace(
        recommender.evaluate(recommendations, test_df, count)
    )
    log.info("recommendations: %s", metrics.first().asDict())
    return recommendations


def user_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 4
) -> DataFrame:
    """Segment users by their distribution of actions and store a description of each segment."""
    out_dir = out_dir or new_scratch_path(spark, "segments")
    profiles = segments.build_action_profiles(
        read_table(spark, data_dir, "behavior_events")
    )
    segmented = Table(spark, f"{out_dir}/user_segments").replace(
        segments.segment_users(profiles, count)
    )
    for row in sorted(
        Table(spark, f"{out_dir}/segments")
        .replace(segments.describe_segments(segmented))
        .collect()
    ):
        log.info("segment: %s", row.asDict())
    return segmented.select("user_id", "events", "segment")


def _stream_events(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = {
        "behavior": "behavior_events",
        "orders": "order_events",
        "payments": "payment_events",
    }
    return {
        topic: stream_table(spark, data_dir, name) for topic, name in tables.items()
    }


def _refresh_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None, database: str | None = None
) -> dict[str, DataFrame]:
    """Export new log records, rebuild the models and test them."""
    warehouse = Warehouse(
        spark, out_dir or new_scratch_path(spark, "shop-warehouse"), database
    )
    export = ExportTables(spark, warehouse.root)
    ONCE.run(partial(export.start, open_log(spark, data_dir, "shop_log", ONCE)))
    models = build_shop_warehouse(warehouse, export)
    return {**models, "test_results": warehouse.test(build_shop_tests(models))}
