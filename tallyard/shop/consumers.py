"""The three streaming jobs: analytics, fraud and inventory.

Each job is a single stateless streaming query. It parses a micro-batch once, publishes its dead
letters and alerts, and recomputes the reports for the windows in which its records arrived.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.numbers import total
from tallyard.operators.joins import skew_aware_join
from tallyard.session import run_concurrently
from tallyard.shop import reports
from tallyard.shop.events import EVENT_COLUMNS, WINDOW_SECONDS
from tallyard.shop.fraud import (
    ALERT_SCHEMA,
    DEFAULT_THRESHOLDS,
    FraudThresholds,
    build_fraud_alerts_on_arrival,
)
from tallyard.shop.intake import (
    ANALYTICS,
    DEAD_LETTER_SCHEMA,
    FRAUD,
    FRAUD_ALERTS,
    INPUT_SPECS,
    INVENTORY,
    InputSpec,
    dead_letters,
    decode_for_jobs,
)
from tallyard.sources.log import LOG_SCHEMA, STREAM, Log, Topic
from tallyard.sources.tables import Table, evenly_sized
from tallyard.streaming.schedule import ONCE, Schedule, checkpoint_path
from tallyard.streaming.windows import WindowReports

# Records reach a job either from its stream or from a replay of repaired dead letters.
REPLAY = "replay"
DEAD_LETTER_SOURCE_COLUMNS = ("source_topic", "source_partition", "source_offset")

_Output = Callable[[DataFrame, int, str], None]


@dataclass(frozen=True)
class ConsumerSettings:
    """Settings shared by the streaming jobs.

    Windows are based on arrival time, so a late event counts in the window in which it arrived.
    ``from_beginning`` starts every job at the earliest offset, even one that defaults to the latest.
    """

    window_seconds: int = WINDOW_SECONDS
    limits: FraudThresholds = DEFAULT_THRESHOLDS
    from_beginning: bool = True


class Consumer(ABC):
    """Base class for a streaming job, with its outputs under ``root/NAME`` and its own log offsets."""

    name: str
    intake: InputSpec
    report_schema: str
    usual_interval: float | None = None

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: ConsumerSettings = ConsumerSettings(),
    ):
        self.spark = spark
        self.settings = settings
        self.folder = f"{root}/{self.name}"
        self.reports = WindowReports(
            spark, self.folder, self.report_schema, self.report, [STREAM, REPLAY]
        )
        self.dead_letter_topic = Topic(spark, self.folder, "dead_letters")
        self.recovered = Table(spark, f"{self.folder}/recovered", LOG_SCHEMA)
        self._checkpoint = checkpoint_path(root, self.name)

    @abstractmethod
    def count(self, events: DataFrame) -> DataFrame:
        """Aggregate accepted records into the job's per-window counts."""

    @abstractmethod
    def report(self, counts: DataFrame) -> DataFrame:
        """Build report rows from the full counts of each window."""

    @abstractmethod
    def is_record_total(self) -> Column:
        """Return a filter for the report rows that together count each accepted record exactly once."""

    def start(self, log: Log, schedule: Schedule) -> StreamingQuery:
        """Start the job. The trigger interval is one window unless ``usual_interval`` overrides it."""
        starting_offsets = (
            "earliest" if self.settings.from_beginning else self.intake.start
        )
        decoded = self.decode(
            log.stream(
                self.intake.topics, starting_offsets, f"{self.folder}/first_position"
            )
        )
        trigger_interval = (
            self.settings.window_seconds
            if self.usual_interval is None
            else self.usual_interval
        )
        return schedule.start(decoded, self.process, self._checkpoint, trigger_interval)

    def decode(self, records: DataFrame) -> DataFrame:
        """Decode the job's fields and flag invalid records as ``refused``. Only those retain ``msg_value``."""
        validated = decode_for_jobs(records, [self.intake]).withColumn(
            "refused", self.intake.error().isNotNull()
        )
        return validated.drop("msg_key").withColumn(
            "msg_value", when(col("refused"), col("msg_value"))
        )

    def process(self, decoded: DataFrame, batch_id: int, origin: str = STREAM) -> None:
        """Write all outputs for a batch of decoded records. The writes are idempotent."""
        run_concurrently(
            self.spark,
            *[partial(writer, decoded, batch_id, origin) for writer in self._outputs()],
        )

    def dead_letters(self) -> DataFrame:
        """Return the dead letters written so far, excluding records that have since been recovered."""
        recovered = (
            self.recovered.read()
            .select("topic", "partition_no", "msg_offset")
            .toDF(*DEAD_LETTER_SOURCE_COLUMNS)
        )
        return skew_aware_join(
            self.dead_letter_topic.values(DEAD_LETTER_SCHEMA),
            recovered,
            DEAD_LETTER_SOURCE_COLUMNS,
            "left_anti",
        )

    def health(self) -> DataFrame:
        """Return one row of processed and error counts. The job is healthy if no dead letters remain."""
        processed = (
            self.reports.read()
            .where(self.is_record_total())
            .select("events", lit(0).alias("errors"))
        )
        return (
            processed.union(self.dead_letters().select(lit(0), lit(1)))
            .agg(total("events").alias("processed"), total("errors").alias("errors"))
            .select(
                lit(self.intake.job).alias("job"),
                "*",
                (col("errors") == 0).alias("healthy"),
            )
        )

    def _outputs(self) -> list[_Output]:
        return [self._report_windows, self._publish_dead_letters]

    def _report_windows(self, decoded: DataFrame, batch_id: int, origin: str) -> None:
        self.reports.add(self.count(decoded.where(~col("refused"))), batch_id, origin)

    def _publish_dead_letters(
        self, decoded: DataFrame, batch_id: int, origin: str
    ) -> None:
        dead_letter_records = dead_letters(
            evenly_sized(decoded.where("refused")), [self.intake]
        )
        self.dead_letter_topic.publish(
            dead_letter_records, "source_topic", "failed_at", batch_id, origin
        )


class AnalyticsConsumer(Consumer):
    """Reports traffic, the top products, categories and countries, order statuses and revenue."""

    name = "analytics"
    intake = ANALYTICS
    report_schema = reports.ANALYTICS_REPORT_SCHEMA

    def count(self, events: DataFrame) -> DataFrame:
        return reports.compute_analytics_counts(
            events, "arrived_at", self.settings.window_seconds
        )

    def report(self, counts: DataFrame) -> DataFrame:
        return reports.analytics_report(counts)

    def is_record_total(self) -> Column:
        return col("section").isin("behavior", "orders")


class InventoryConsumer(Consumer):
    """Reports stock movement, fulfillment, the top products and warehouse activity."""

    name = "inventory"
    intake = INVENTORY
    report_schema = reports.INVENTORY_REPORT_SCHEMA

    def count(self, events: DataFrame) -> DataFrame:
        return reports.compute_inventory_counts(
            events, "arrived_at", self.settings.window_seconds
        )

    def report(self, counts: DataFrame) -> DataFrame:
        return reports.inventory_report(counts)

    def is_record_total(self) -> Column:
        return col("section") == "total"


class FraudConsumer(Consumer):
    """Publishes an alert for each suspicious payment, keyed by user, and reports payment activity."""

    name = "fraud"
    intake = FRAUD
    report_schema = reports.FRAUD_REPORT_SCHEMA
    usual_interval = 0

    @property
    def alert_topic(self) -> Topic:
        """The output topic for alerts."""
        return Topic(self.spark, self.folder, "alerts")

    def alerts(self) -> DataFrame:
        """Return the alerts published so far, each with its source record's partition and offset."""
        return self.alert_topic.values(
            f"partition_no int, msg_offset bigint, {ALERT_SCHEMA}"
        )

    def count(self, events: DataFrame) -> DataFrame:
        return reports.compute_fraud_counts(
            events, "arrived_at", self.settings.window_seconds, self.settings.limits
        )

    def report(self, counts: DataFrame) -> DataFrame:
        return reports.fraud_report(counts)

    def is_record_total(self) -> Column:
        return (col("section") == "total") & col("item").isin(
            "payments", "order_events"
        )

    def _outputs(self) -> list[_Output]:
        return [self._publish_alerts, *super()._outputs()]

    def _publish_alerts(self, decoded: DataFrame, batch_id: int, origin: str) -> None:
        alerts = evenly_sized(
            build_fraud_alerts_on_arrival(decoded, self.settings.limits)
        )
        self.alert_topic.publish(alerts, "user_id", "raised_at", batch_id, origin)


class PaymentAlertConsumer(FraudConsumer):
    """An alerts-only variant of the fraud job that reads just the payments topic and writes no reports."""

    name = "fraud_payments"
    intake = FRAUD_ALERTS

    def _outputs(self) -> list[_Output]:
        return [self._publish_alerts, self._publish_dead_letters]


def create_consumers(
    spark: SparkSession, root: str, settings: ConsumerSettings = ConsumerSettings()
) -> tuple[AnalyticsConsumer, FraudConsumer, InventoryConsumer]:
    """Create the analytics, fraud and inventory consumers under one root folder."""
    return tuple(
        cls(spark, root, settings)
        for cls in (AnalyticsConsumer, FraudConsumer, InventoryConsumer)
    )


def run_consumers(
    log: Log, consumers: Sequence[Consumer], schedule: Schedule = ONCE
) -> None:
    """Run the consumers concurrently."""
    schedule.run(*[partial(consumer.start, log) for consumer in consumers])


def start_quarantine(
    log: Log, topic: Topic, checkpoint: str, schedule: Schedule
) -> StreamingQuery:
    """Start publishing the dead letters of all three jobs, decoding the log only once."""
    dead_letter_records = dead_letters(
        decode_for_jobs(log.stream(list(EVENT_COLUMNS)), INPUT_SPECS)
    )
    return topic.start(
        dead_letter_records, "source_topic", "failed_at", checkpoint, schedule
    )
