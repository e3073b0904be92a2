"""The shop's three event types, and their serialization to and from the keyed log."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.rows import to_ddl
from tallyard.operators.parsing import with_json_fields
from tallyard.operators.unions import union_all
from tallyard.session import run_concurrently
from tallyard.sources.datasets import COLUMNS
from tallyard.sources.log import FileLog, Log, Topic
from tallyard.sources.storage import make_folder
from tallyard.sources.tables import Table
from tallyard.streaming.schedule import Schedule, QueryStarter, checkpoint_path

WINDOW_SECONDS = 10

EVENT_COLUMNS = {
    "behavior": COLUMNS["behavior_events"],
    "orders": COLUMNS["order_events"],
    "payments": COLUMNS["payment_events"],
}
FIELD_TYPES = {
    name: sql_type
    for columns in EVENT_COLUMNS.values()
    for name, sql_type in columns.items()
}

# Partition key and partition count per topic. Orders and payments are co-partitioned so an order's events align.
TOPIC_LAYOUT = {
    "behavior": ("user_id", 6),
    "orders": ("order_id", 3),
    "payments": ("order_id", 3),
}

_POSITION_COLUMNS = {"partition_no": "int", "msg_offset": "bigint"}


def is_topic(*topics: str) -> Column:
    """Return whether a record belongs to one of the given topics."""
    return col("topic").isin(*topics)


def has_status(*statuses: str) -> Column:
    """Return whether an event's status exactly matches one of the given statuses."""
    return col("status").isin(*statuses)


def fields_for_all_topics(*fields: str) -> dict[str, Collection[str]]:
    """Build a ``decode_records`` field mapping that selects the same fields from every topic."""
    return dict.fromkeys(EVENT_COLUMNS, fields)


def decode_records(
    records: DataFrame, fields: Mapping[str, Collection[str]] = EVENT_COLUMNS
) -> DataFrame:
    """Parse each topic's requested fields into typed columns, and add the ``is_json`` and ``readable`` flags.

    A record is readable if its value is a single JSON object. A field is null if it is missing, null,
    of the wrong JSON type or not requested for the record's topic; the other fields are not affected.
    """
    topics_by_field: dict[str, list[str]] = {}
    for topic, names in fields.items():
        for name in dict.fromkeys(names):
            topics_by_field.setdefault(name, []).append(topic)
    decoded = with_json_fields(
        records,
        "msg_value",
        {name: (_wire_name(name), FIELD_TYPES[name]) for name in topics_by_field},
    )
    topic_specific = {
        name: topics
        for name, topics in topics_by_field.items()
        if len(topics) < len(EVENT_COLUMNS)
    }
    return decoded.withColumns(
        {
            name: when(is_topic(*topics), col(name))
            for name, topics in topic_specific.items()
        }
    )


def decode_readable_events(
    records: DataFrame, fields: Mapping[str, Collection[str]] = EVENT_COLUMNS
) -> DataFrame:
    """Decode readable log records into events, retaining their topic, partition, offset and arrival time."""
    return (
        decode_records(records, fields)
        .where("readable")
        .drop("is_json", "readable", "msg_key", "msg_value")
    )


class EventTables:
    """One table of decoded events per topic, with that topic's columns and each record's partition and offset."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables = {
            topic: Table(
                spark, f"{root}/{topic}", to_ddl({**_POSITION_COLUMNS, **columns})
            )
            for topic, columns in EVENT_COLUMNS.items()
        }

    def start(self, log: Log, schedule: Schedule) -> StreamingQuery:
        """Start decoding the log into the tables, parsing each record once."""
        events = decode_readable_events(log.stream(list(self.tables)))
        return schedule.start(
            events, self._append, checkpoint_path(self.root, "decode")
        )

    def read(self) -> DataFrame:
        """Return the union of all three tables, with nulls for the columns that a topic does not have."""
        topic_dfs = [
            table.read().select(lit(topic).alias("topic"), "*")
            for topic, table in self.tables.items()
        ]
        return union_all(topic_dfs).select(
            "topic",
            *_POSITION_COLUMNS,
            *dict.fromkeys(["event_id", "event_time", *FIELD_TYPES]),
        )

    def _append(self, events: DataFrame, batch_id: int) -> None:
        def append_topic(topic: str) -> None:
            topic_events = events.where(is_topic(topic)).select(
                *_POSITION_COLUMNS, *EVENT_COLUMNS[topic]
            )
            self.tables[topic].append(topic_events, batch_id)

        run_concurrently(
            self.spark, *[partial(append_topic, topic) for topic in self.tables]
        )


class EventTopics:
    """The three event topics under ``root/log``. Arrival time is the event time, or the current time if null."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.topics = {
            name: Topic(spark, f"{root}/log", name, num_partitions)
            for name, (_, num_partitions) in TOPIC_LAYOUT.items()
        }

    def starts(self, events: Mapping[str, DataFrame]) -> list[QueryStarter]:
        """Return one query starter per topic that publishes its stream, ordering each batch by event time."""
        return [partial(self._start, name, df) for name, df in events.items()]

    def log(self) -> FileLog:
        """Return the topics as one log, which can be streamed even before any record is published."""
        make_folder(self.spark, f"{self.root}/log")
        return FileLog(self.spark, f"{self.root}/log")

    def records(self) -> DataFrame:
        """Return all records published so far."""
        return union_all(topic.table.read() for topic in self.topics.values())

    def _start(
        self, name: str, events: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        def publish_batch(batch: DataFrame, batch_id: int) -> None:
            partition_key = TOPIC_LAYOUT[name][0]
            arrival_time = coalesce("timestamp", current_timestamp())
            self.topics[name].publish_in_order(
                batch, partition_key, arrival_time, ["timestamp", "event_id"], batch_id
            )

        wire_events = events.toDF(*map(_wire_name, events.columns))
        return schedule.start_uncached(
            wire_events, publish_batch, checkpoint_path(self.root, f"publish_{name}"), 0
        )


def _wire_name(column: str) -> str:
    return "timestamp" if column == "event_time" else column
