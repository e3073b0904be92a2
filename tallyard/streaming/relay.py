"""Byte-for-byte replication of a stored log to Kafka or to another stored log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5
from pyspark.sql.streaming import StreamingQuery

from tallyard.sources.log import LOG_SCHEMA, Log, to_kafka_rows
from tallyard.sources.tables import Table
from tallyard.streaming.schedule import Schedule, checkpoint_path

KAFKA_SCHEME = "kafka://"

_PARTITION_COLUMNS = ("topic", "partition_no")


class Relay:
    """Replicates records to ``kafka://BROKERS`` or a folder, storing its checkpoint and counts under ``root``.

    The checkpoint advances only after a successful send. Delivery to a stored log is exactly-once and
    retains source offsets, which preserves ordering regardless of file arrival order. Delivery to Kafka
    is ordered within a batch and at-least-once: a batch is resent if the job fails before committing it.
    """

    def __init__(self, spark: SparkSession, root: str, destination: str):
        self.root = root
        self.destination = destination
        is_folder = not destination.startswith(KAFKA_SCHEME)
        self.mirror = (
            Table(spark, destination, LOG_SCHEMA, merge=None) if is_folder else None
        )
        self._tallies = Table(
            spark,
            f"{root}/records_sent",
            "topic string, partition_no int, count bigint",
        )

    def start(
        self, log: Log, topics: Sequence[str], schedule: Schedule
    ) -> StreamingQuery:
        """Start replicating the given topics, or all topics if ``topics`` is empty."""
        return schedule.start(
            log.stream(topics),
            self._send,
            checkpoint_path(self.root, "relay"),
            usual_interval=0,
        )

    def sent(self) -> DataFrame:
        """Return the number of ``records`` sent so far per topic and partition."""
        return (
            self._tallies.read()
            .groupBy(*_PARTITION_COLUMNS)
            .agg(F.sum("count").alias("records"))
        )

    def receipts(self) -> DataFrame:
        """Return the records in a folder destination, with MD5 digests in place of keys and values."""
        return self.mirror.read().select(
            *_PARTITION_COLUMNS,
            col("msg_offset").alias("source_offset"),
            col("msg_offset").alias("target_offset"),
            "arrived_at",
            md5("msg_key").alias("key_md5"),
            md5("msg_value").alias("value_md5"),
        )

    def _send(self, df: DataFrame, batch_id: int) -> None:
        if self.mirror:
            self.mirror.append(df, batch_id)
        else:
            # Kafka appends records in arrival order, so each partition needs a single producer task.
            sorted_df = df.repartition(*_PARTITION_COLUMNS).sortWithinPartitions(
                *_PARTITION_COLUMNS, "msg_offset"
            )
            brokers = self.destination.removeprefix(KAFKA_SCHEME)
            to_kafka_rows(sorted_df).write.format("kafka").option(
                "kafka.bootstrap.servers", brokers
            ).save()
        self._tallies.append(df.groupBy(*_PARTITION_COLUMNS).count(), batch_id)
