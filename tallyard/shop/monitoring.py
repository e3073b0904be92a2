"""Log metrics: volume, partition skew, arrival lag and the offsets consumed by each job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    grouping_id,
    inline_outer,
    lit,
    struct,
    try_divide,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    time_between,
    window_start,
)
from tallyard.shop.events import decode_records, fields_for_all_topics
from tallyard.sources.log import Log, StartPosition
from tallyard.sources.tables import Table
from tallyard.streaming.schedule import Schedule, checkpoint_path


def compute_topic_stats(records: DataFrame) -> DataFrame:
    """Compute record count, share and throughput per partition, per topic and for the whole log."""
    scope = lit(["partition", "topic", None, "all"])[grouping_id()]
    rate = zeroifnull(
        try_divide(count("*"), time_between(F.min("arrived_at"), F.max("arrived_at")))
    )
    rollup_stats = records.rollup("topic", "partition_no").agg(
        scope.alias("scope"), count("*").alias("records"), rate.alias("rate")
    )
    # The rollup has about one row per log partition, so it is safe to collect into one row with the grand total.
    collected_stats = rollup_stats.agg(
        F.max("records").alias("everything"), collect_list(struct("*")).alias("levels")
    )
    return collected_stats.select("everything", inline_outer("levels")).select(
        coalesce("scope", lit("all")).alias("scope"),
        "topic",
        "partition_no",
        zeroifnull("records").alias("records"),
        (col("records") * 100 / col("everything")).alias("share_pct"),
        zeroifnull("rate").alias("records_per_second"),
    )


def compute_arrival_lag(records: DataFrame) -> DataFrame:
    """Compute the lag between event time and arrival time, per topic and arrival hour."""
    lag = col("lag")
    return (
        decode_records(records, fields_for_all_topics("event_time"))
        .withColumn("lag", micros_between("event_time", "arrived_at"))
        .groupBy("topic", window_start("arrived_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("records"),
            count_if(lag.isNull()).alias("untimed"),
            count_if(lag > MINUTE * MICROS_PER_SECOND).alias("over_minute"),
            count_if(lag > HOUR * MICROS_PER_SECOND).alias("over_hour"),
            (avg(lag) / MICROS_PER_SECOND).alias("avg_lag_seconds"),
            (F.max(lag) / MICROS_PER_SECOND).alias("max_lag_seconds"),
        )
    )


class ReadAudit:
    """Consumes the log as a job would, using its own checkpoint, and records the offsets read by each run."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        job: str,
        topics: Sequence[str],
        start_position: StartPosition = "earliest",
    ):
        self.job = job
        self.topics = topics
        self.first = start_position
        self.folder = f"{root}/{job}"
        self._reads = Table(
            spark,
            f"{self.folder}/reads",
            "run_no int, topic string, partition_no int, records bigint, first_offset bigint, last_offset bigint",
        )

    def start(self, log: Log, run_no: int, schedule: Schedule) -> StreamingQuery:
        """Start a run from the checkpoint, or from the job's start position on the first run."""

        def record_offsets(records: DataFrame, batch_id: int) -> None:
            offset_ranges = records.groupBy(
                lit(run_no).alias("run_no"), "topic", "partition_no"
            ).agg(
                count("*").alias("records"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
            )
            self._reads.append(offset_ranges, batch_id)

        records = log.stream(self.topics, self.first, f"{self.folder}/first_position")
        offsets = records.select("topic", "partition_no", "msg_offset")
        return schedule.start_uncached(
            offsets, record_offsets, checkpoint_path(self.folder, "audit")
        )

    def read(self) -> DataFrame:
        """Return the record count and offset range read per run and partition."""
        return (
            self._reads.read()
            .groupBy(lit(self.job).alias("job"), "run_no", "topic", "partition_no")
            .agg(
                F.sum("records").alias("records"),
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
            )
        )
