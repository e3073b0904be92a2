"""Keyed message logs: read topics from files or Kafka, and publish rows as JSON records.

A log record is identified by its topic, partition and offset. It also has an arrival timestamp
and a binary key and value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.documents import to_json_object
from tallyard.functions.rows import to_ddl
from tallyard.sources.datasets import LOG_COLUMNS, table_path
from tallyard.sources.files import (
    read_parquet,
    repartition_if_few_files,
    stream_parquet,
)
from tallyard.sources.storage import make_folder
from tallyard.sources.tables import Table, evenly_sized
from tallyard.streaming.schedule import Schedule

LOG_SCHEMA = to_ddl(LOG_COLUMNS)
LOG_ORDER = ("arrived_at", "partition_no", "msg_offset")

StartPosition = Literal["earliest", "latest"]

# Default publisher name, used by the streaming job that owns the topic.
STREAM = "stream"
# Far more tasks than Spark can run in one stage.
_MAX_TASKS = 2**24


class Log(Protocol):
    """Interface for sources whose topics can be read as log records."""

    def stream(
        self,
        topics: Sequence[str] = (),
        start: StartPosition = "earliest",
        bookmark: str = "",
    ) -> DataFrame:
        """Stream records from the given topics, or from all topics if none are given.

        ``start`` only applies to the first run; after that the query resumes from its checkpoint.
        ``bookmark`` is a folder where a reader starting from ``latest`` can persist its starting
        position.
        """

    def read(
        self,
        topics: Sequence[str] = (),
        start: StartPosition = "earliest",
        bookmark: str = "",
    ) -> DataFrame:
        """Read the currently available records as a batch, with the same selection as ``stream``."""


@dataclass(frozen=True)
class FileLog:
    """A log backed by a Parquet file or directory.

    ``settled`` means no new files arrive during the read, so a log with few files can be repartitioned.
    """

    spark: SparkSession
    path: str
    settled: bool = False

    def stream(
        self,
        topics: Sequence[str] = (),
        start: StartPosition = "earliest",
        bookmark: str = "",
    ) -> DataFrame:
        """See ``Log.stream``."""
        records = self._chosen(
            stream_parquet(self.spark, self.path, LOG_COLUMNS), topics, start, bookmark
        )
        return repartition_if_few_files(records, self.path) if self.settled else records

    def read(
        self,
        topics: Sequence[str] = (),
        start: StartPosition = "earliest",
        bookmark: str = "",
    ) -> DataFrame:
        """See ``Log.read``."""
        return self._chosen(
            read_parquet(self.spark, self.path, LOG_COLUMNS), topics, start, bookmark
        )

    def _chosen(
        self,
        records: DataFrame,
        topics: Sequence[str],
        start: StartPosition,
        bookmark: str,
    ) -> DataFrame:
        if topics:
            records = records.where(col("topic").isin(*topics))
        if start == "latest" and bookmark:
            records = self._after_bookmark(records, Table(self.spark, bookmark))
        elif start != "earliest":
            raise ValueError(
                "start must be 'earliest', or 'latest' together with a bookmark folder"
            )
        return records

    def _after_bookmark(self, records: DataFrame, bookmark_table: Table) -> DataFrame:
        """Skip records that were already in each partition when the bookmark was first used."""
        position = struct("arrived_at", "msg_offset")
        if not bookmark_table.folders():
            existing_records = read_parquet(self.spark, self.path, LOG_COLUMNS)
            bookmark_table.replace(
                existing_records.groupBy("topic", "partition_no").agg(
                    F.max(position).alias("end")
                )
            )
        end_positions = bookmark_table.read()
        if min_end_micros := end_positions.agg(
            unix_micros(F.min("end.arrived_at"))
        ).first()[0]:
            # A literal bound allows predicate pushdown, which avoids a full scan of old files.
            records = records.where(
                col("arrived_at") >= timestamp_micros(lit(min_end_micros))
            )
        return (
            records.join(end_positions, ["topic", "partition_no"], "left")
            .where(col("end").isNull() | (position > col("end")))
            .select(*LOG_COLUMNS)
        )


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by Kafka. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    brokers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(
        self, topics: Sequence[str], start: StartPosition
    ) -> dict[str, str]:
        """Return the connector options for the given topics and starting position."""
        subscription = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": "[^_].*"}
        )
        return {
            "kafka.bootstrap.servers": self.brokers,
            "startingOffsets": start,
            # Topics have few partitions and may be skewed, so split large partitions across tasks.
            "maxRecordsPerPartition": "500000",
            **subscription,
            **self.options,
        }

    def stream(
        self,
        topics: Sequence[str] = (),
        start: StartPosition = "earliest",
        bookmark: str = "",
    ) -> DataFrame:
        """See ``Log.stream``. The Kafka source stores its own starting offsets in the query's checkpoint."""
        if start == "latest" and bookmark:
            self._joined_at(bookmark)
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(topics, start)
        )
        return from_kafka_rows(reader.load())

    def read(
        self,
        topics: Sequence[str] = (),
        start: StartPosition = "earliest",
        bookmark: str = "",
    ) -> DataFrame:
        """See ``Log.read``. With ``latest``, return records that arrived since the bookmark was first used."""
        reader = self.spark.read.format("kafka").options(
            **self.reader_options(topics, "earliest")
        )
        records = from_kafka_rows(reader.load())
        return (
            records
            if start == "earliest"
            else records.where(col("arrived_at") >= self._joined_at(bookmark))
        )

    def _joined_at(self, bookmark: str) -> Column:
        """Return the bookmark's timestamp, recording the current time on first use."""
        if not bookmark:
            raise ValueError("reading from 'latest' needs a bookmark folder")
        bookmark_table = Table(self.spark, bookmark, "joined_at timestamp")
        bookmark_table.append(
            self.spark.range(1, numPartitions=1).select(
                current_timestamp().alias("joined_at")
            ),
            0,
        )
        return bookmark_table.read().scalar()


def open_log(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schedule: Schedule,
    brokers: str | None = None,
) -> Log:
    """Return a ``KafkaLog`` if brokers are given, otherwise a ``FileLog`` in the data directory."""
    if brokers:
        return KafkaLog(spark, brokers)
    return FileLog(spark, table_path(data_dir, name), settled=not schedule.live)


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to log records."""
    return df.select("topic", "partition", "offset", "timestamp", "key", "value").toDF(
        *LOG_COLUMNS
    )


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert log records to rows for Spark's Kafka sink."""
    projected = records.select("topic", "partition_no", "msg_key", "msg_value")
    return projected.toDF("topic", "partition", "key", "value")


class Topic:
    """A sink that writes rows as keyed JSON records to a folder that ``FileLog`` can read.

    Offsets increase across writes but are not contiguous. Multiple publishers may write, one at a time.
    Each has its own batch IDs, and publishing is idempotent: a replayed batch is skipped.

    ``values`` returns every record exactly once. Streaming readers get at-least-once delivery, like
    Kafka consumers: they may see duplicates if a publisher crashed mid-commit.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, partitions: int = 1):
        self.name = name
        self.partitions = partitions
        # Disable compaction, which would redeliver records to streams reading this folder.
        self.table = Table(spark, f"{root}/{name}", LOG_SCHEMA, merge=None)

    def publish(
        self, df: DataFrame, key: str, time: str, batch_id: int, publisher: str = STREAM
    ) -> None:
        """Publish each row as a record timestamped with its ``time`` column, without a shuffle."""
        row_in_task = monotonically_increasing_id() - shiftleft(
            spark_partition_id().cast("bigint"), 33
        )
        relative_offset = row_in_task * _MAX_TASKS + spark_partition_id()
        self._append(
            self._records(df, key, col(time), relative_offset), batch_id, publisher
        )

    def start(
        self, df: DataFrame, key: str, time: str, checkpoint: str, schedule: Schedule
    ) -> StreamingQuery:
        """Start a streaming query that publishes rows as soon as they arrive."""

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.publish(evenly_sized(batch_df), key, time, batch_id)

        return schedule.start_uncached(df, publish_batch, checkpoint, usual_interval=0)

    def publish_in_order(
        self,
        df: DataFrame,
        key: str,
        time: Column,
        order_by: Sequence[str],
        batch_id: int,
    ) -> None:
        """Publish rows with offsets that increase in the given sort order.

        A range-partitioned sort distributes a hot key across tasks, unlike one task per topic partition.
        The input partition ID breaks ties, so even identical rows are distributed.
        """
        sorted_df = (
            df.withColumn("_split", spark_partition_id())
            .orderBy(*order_by, "_split")
            .drop("_split")
        )
        self._append(
            self._records(sorted_df, key, time, monotonically_increasing_id()),
            batch_id,
            STREAM,
        )

    def as_log(self) -> FileLog:
        """Return the topic as a log that other jobs can consume, even before any records are published."""
        make_folder(self.table.spark, self.table.path)
        return FileLog(self.table.spark, self.table.path)

    def values(self, schema: str) -> DataFrame:
        """Read and deserialize the published rows."""
        return decode_values(self.table.read(), schema)

    def _append(self, records: DataFrame, batch_id: int, publisher: str) -> None:
        """Append a batch idempotently, tagging the write with its publisher, batch ID and base offset."""
        tags = (write.tag.split(".") for write in self.table.writes())
        if batch_id > next(
            (
                int(written_batch_id)
                for name, written_batch_id, _ in tags
                if name == publisher
            ),
            -1,
        ):
            base_offset = self._next_offset()
            rebased_records = records.withColumn(
                "msg_offset", col("msg_offset") + base_offset
            )
            self.table.append(
                rebased_records, tag=f"{publisher}.{batch_id}.{base_offset}"
            )

    def _next_offset(self) -> int:
        latest_write = next(self.table.writes(), None)
        if latest_write is None:
            return 0
        max_offset = (
            self.table.read_batch(latest_write.last).agg(F.max("msg_offset")).first()[0]
        )
        return (
            int(latest_write.tag.rpartition(".")[2])
            if max_offset is None
            else max_offset + 1
        )

    def _records(
        self, df: DataFrame, key: str, time: Column, offset: Column
    ) -> DataFrame:
        key_text = col(key).cast("string")
        partition_hash = when(key_text.isNotNull(), xxhash64(key_text)).otherwise(
            xxhash64(*df.columns)
        )
        return df.select(
            lit(self.name).alias("topic"),
            pmod(partition_hash, lit(self.partitions))
            .cast("int")
            .alias("partition_no"),
            offset.alias("msg_offset"),
            time.alias("arrived_at"),
            key_text.cast("binary").alias("msg_key"),
            to_json_object(*df.columns).cast("binary").alias("msg_value"),
        )


def decode_values(records: DataFrame, schema: str) -> DataFrame:
    """Deserialize a batch or stream of ``Topic`` records back into the published rows."""
    return records.select(
        inline(array(from_json(col("msg_value").cast("string"), schema)))
    )
