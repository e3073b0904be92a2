"""Streaming match processing: current-state upserts and change detection."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.rows import all_not_null
from tallyard.league.staging import MATCH_TOPIC, current_matches, stage_log_matches
from tallyard.operators.changes import ChangeRule
from tallyard.operators.parsing import filter_without_reparsing
from tallyard.sources.log import LOG_ORDER, Log, Topic
from tallyard.sources.tables import KeyedTable, Table, evenly_sized
from tallyard.streaming.changes import forward_changes
from tallyard.streaming.schedule import Schedule, checkpoint_path

MATCH_CHANGE_RULE = ChangeRule(
    keys=["match_id"],
    order=LOG_ORDER,
    tracked=["status", "home_score", "away_score"],
    version=["ingested_at"],
)

_RECORD_SCHEMA = (
    "arrived_at timestamp, partition_no int, msg_offset bigint, match_id bigint, league_code string, season_year int, "
    "match_date timestamp, status string, home_team string, away_team string, home_score int, away_score int, "
    "ingested_at timestamp"
)


class CurrentMatches:
    """A table of the latest record per match. Late-arriving older records are ignored."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = KeyedTable(
            spark, f"{folder}/current_matches", _RECORD_SCHEMA, ["match_id"]
        )

    def start(self, log: Log, schedule: Schedule) -> StreamingQuery:
        """Start upserting the log's match records."""
        return schedule.start(
            _stream_match_records(log),
            self._upsert,
            checkpoint_path(self.folder, "current_matches"),
        )

    def read(self) -> DataFrame:
        """Return the current row for each match."""
        return self.table.read().drop(*LOG_ORDER)

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        existing = self.table.read(before=batch_id, among=batch_df.select("match_id"))
        self.table.upsert(current_matches(existing.unionByName(batch_df)), batch_id)


class MatchChanges:
    """A topic, keyed by match ID, containing only records that change a match's status or score."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.topic = Topic(spark, folder, "match_changes", partitions=3)
        self.stale = Table(spark, f"{folder}/stale_matches", _RECORD_SCHEMA)

    def start(self, log: Log, schedule: Schedule) -> StreamingQuery:
        """Start publishing changes. Records that are out of order by ``ingested_at`` go to the ``stale`` table."""
        records = filter_without_reparsing(
            _stream_match_records(log),
            all_not_null("ingested_at") & (col("match_id") != 0),
        )
        return schedule.start(
            records,
            self._forward,
            checkpoint_path(self.folder, "match_changes"),
            usual_interval=0,
        )

    def read(self) -> DataFrame:
        """Return the published changes, each with its source record's partition and offset."""
        changes = self.topic.values(_RECORD_SCHEMA)
        return changes.select(
            "partition_no",
            "msg_offset",
            "match_id",
            "ingested_at",
            *MATCH_CHANGE_RULE.tracked,
        )

    def _forward(self, batch_df: DataFrame, batch_id: int) -> None:
        publish = partial(
            self.topic.publish, key="match_id", time="arrived_at", batch_id=batch_id
        )

        def write_stale(stale: DataFrame) -> None:
            self.stale.append(evenly_sized(stale), batch_id)

        forward_changes(
            batch_df,
            batch_id,
            MATCH_CHANGE_RULE,
            f"{self.folder}/last_states",
            publish,
            write_stale,
        )


def _stream_match_records(log: Log) -> DataFrame:
    return stage_log_matches(log.stream([MATCH_TOPIC])).withColumnRenamed(
        "match_status", "status"
    )
