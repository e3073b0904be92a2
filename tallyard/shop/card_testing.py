"""Detect card testing, where someone tries many cards in quick succession to find one that works."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.rows import all_not_null
from tallyard.functions.times import MICROS_PER_SECOND, time_bucket
from tallyard.operators.joins import skew_aware_join
from tallyard.operators.ranking import get_latest_records
from tallyard.shop.events import has_status
from tallyard.sources.log import Topic
from tallyard.streaming.memory import store_batch_with_lookback
from tallyard.streaming.replays import start_deduplicated_stream
from tallyard.streaming.schedule import Schedule

_FINDING_SCHEMA = "event_id string, user_id string, event_time timestamp, failures bigint, run_start timestamp"


def failure_runs(
    failures: DataFrame, seconds: int = 10, min_failures: int = 5
) -> DataFrame:
    """Return the failures that end a run of at least ``min_failures`` by one user within ``seconds``.

    The input must be deduplicated. A sliding window frame would put all of a user's rows in one
    task and recompute the frame for every row. Instead, time is split into buckets of ``seconds``.
    A run then covers the current bucket up to the failure, plus the previous bucket after the same
    offset, and both parts are running totals.
    """
    bucket_offset = pmod(unix_micros("event_time"), lit(seconds * MICROS_PER_SECOND))
    is_current_bucket = col("shift") == 0
    is_previous_bucket = col("shift") == 1
    bucket_window = Window.partitionBy(
        "user_id", time_bucket("event_time", seconds) + col("shift")
    )
    up_to_offset = bucket_window.orderBy(bucket_offset).rangeBetween(
        Window.unboundedPreceding, 0
    )
    after_offset = bucket_window.orderBy(-bucket_offset).rangeBetween(
        Window.unboundedPreceding, -1
    )
    frames = ((is_current_bucket, up_to_offset), (is_previous_bucket, after_offset))
    runs = (
        failures.groupBy("user_id", "event_time")
        .count()
        .withColumn("shift", explode(lit([0, 1])))
        .withColumns(
            {
                "failures": sum(
                    zeroifnull(F.sum(when(cond, col("count"))).over(frame))
                    for cond, frame in frames
                ),
                "run_start": least(
                    *[
                        F.min(when(cond, col("event_time"))).over(frame)
                        for cond, frame in frames
                    ]
                ),
            }
        )
        .where(is_current_bucket & (col("failures") >= min_failures))
        .select("user_id", "event_time", "failures", "run_start")
    )
    return skew_aware_join(failures, runs, ["user_id", "event_time"], "inner")


class CardTestingDetector:
    """Publishes card-testing findings keyed by user. A late failure can complete or extend an earlier run."""

    def __init__(
        self, spark: SparkSession, folder: str, seconds: int = 10, min_failures: int = 5
    ):
        self.spark = spark
        self.folder = folder
        self.seconds = seconds
        self.least = min_failures
        self.topic = Topic(spark, folder, "card_testing")

    def start(
        self, payments: DataFrame, schedule: Schedule, forget_after: str | None = None
    ) -> StreamingQuery:
        """Start detection on a stream of payment events, which may be duplicated or out of order."""
        failed_payments = payments.where(
            has_status("failed") & all_not_null("user_id", "event_time")
        )
        failures = failed_payments.select("event_id", "user_id", "event_time")
        return start_deduplicated_stream(
            failures,
            self._detect,
            self.folder,
            "card_testing",
            schedule,
            forget_after,
            0,
        )

    def read(self) -> DataFrame:
        """Return the latest finding for each failure. Runs only grow, so the latest has the highest count."""
        return get_latest_records(
            self.topic.values(_FINDING_SCHEMA), ["event_id"], ["failures"]
        )

    def _detect(self, failures: DataFrame, batch_id: int) -> None:
        batch, history = store_batch_with_lookback(
            self.spark,
            f"{self.folder}/failures",
            failures,
            batch_id,
            "user_id",
            self.seconds,
        )
        current_runs = failure_runs(
            history.unionByName(batch), self.seconds, self.least
        )
        previous_runs = failure_runs(history, self.seconds, self.least)
        findings = current_runs.join(
            previous_runs, ["event_id", "failures"], "left_anti"
        ).select(*current_runs.columns)
        self.topic.publish(findings, "user_id", "event_time", batch_id)
