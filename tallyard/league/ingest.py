"""Ingestion jobs that clean landed API responses and publish them to the two league topics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_join, col, lit, size
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.text import fingerprint
from tallyard.league.cleaning import STAT_FIELDS, clean_matches, clean_standings
from tallyard.operators.changes import ChangeRule
from tallyard.operators.unions import union_all
from tallyard.session import run_concurrently
from tallyard.sources.log import FileLog, Topic
from tallyard.sources.storage import make_folder
from tallyard.sources.tables import Table, evenly_sized
from tallyard.streaming.changes import forward_changes
from tallyard.streaming.schedule import Schedule, checkpoint_path

POLL_SECONDS = 60

MATCH_SCHEMA = (
    "poll_id bigint, id bigint, competition_code string, season_year int, utcDate string, status string, matchday int, "
    "home_team string, away_team string, home_score int, away_score int, ingestion_timestamp timestamp"
)
_TEAM_ROW_SCHEMA = "position int, team_id bigint, team_name string, " + ", ".join(
    f"{stat} int" for stat in STAT_FIELDS
)
SNAPSHOT_SCHEMA = (
    "poll_id bigint, competition_code string, season_year int, type string, "
    f"table array<struct<{_TEAM_ROW_SCHEMA}>>, ingestion_timestamp timestamp"
)
_REJECT_SCHEMA = "poll_id bigint, competition_code string, ingestion_timestamp timestamp, problem string"

STANDINGS_CHANGE_RULE = ChangeRule(
    keys=["competition_code"],
    order=["ingestion_timestamp", "poll_id"],
    tracked=["fingerprint"],
)


class Ingest:
    """Publishes to the match and standings topics under ``root/log``, each with a table of rejects and reasons."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.matches = Topic(spark, f"{root}/log", "matches", partitions=3)
        self.standings = Topic(spark, f"{root}/log", "STANDINGS", partitions=3)
        self.rejected_matches = Table(
            spark, f"{root}/rejected_matches", f"{_REJECT_SCHEMA}, id bigint"
        )
        self.rejected_standings = Table(
            spark, f"{root}/rejected_standings", _REJECT_SCHEMA
        )

    def log(self) -> FileLog:
        """Return both topics as a single log that can be streamed even before any record is published."""
        make_folder(self.spark, f"{self.root}/log")
        return FileLog(self.spark, f"{self.root}/log")

    def start_matches(
        self, polls: DataFrame, schedule: Schedule, status: str = ""
    ) -> StreamingQuery:
        """Start publishing valid matches keyed by id, optionally filtered by ``status``."""

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            valid_df = (
                _select_valid(batch_df).where(col("status") == status.upper())
                if status
                else _select_valid(batch_df)
            )
            run_concurrently(
                self.spark,
                partial(
                    self.matches.publish,
                    valid_df,
                    "id",
                    "ingestion_timestamp",
                    batch_id,
                ),
                partial(
                    self.rejected_matches.append,
                    _select_rejects(batch_df, "id"),
                    batch_id,
                ),
            )

        return schedule.start(
            clean_matches(polls),
            publish_batch,
            checkpoint_path(self.root, "match_ingest"),
            POLL_SECONDS,
        )

    def start_standings(self, polls: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start publishing each valid standings snapshot that differs from the competition's previous one.

        Change detection compares fingerprints, so only changed snapshots are transferred in full. A poll
        that arrives after a newer one for the same competition has been processed is rejected as stale.
        """

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            def publish_changes(changes_df: DataFrame) -> None:
                snapshots = _select_valid(batch_df).join(
                    changes_df.select("poll_id"), "poll_id", "semi"
                )
                self.standings.publish(
                    snapshots, "competition_code", "ingestion_timestamp", batch_id
                )

            def write_rejects(stale_df: DataFrame) -> None:
                late_rejects = stale_df.withColumn(
                    "problem", lit("it landed after a newer poll of its competition")
                )
                self.rejected_standings.append(
                    _select_rejects(union_all([batch_df, late_rejects])), batch_id
                )

            state_df = (
                _select_valid(batch_df)
                .withColumn("fingerprint", fingerprint("table"))
                .select(*STANDINGS_CHANGE_RULE.state_columns)
            )
            forward_changes(
                state_df,
                batch_id,
                STANDINGS_CHANGE_RULE,
                f"{self.root}/last_tables",
                publish_changes,
                write_rejects,
            )

        checkpoint = checkpoint_path(self.root, "standings_ingest")
        return schedule.start(
            clean_standings(polls), publish_batch, checkpoint, POLL_SECONDS
        )

    def published_matches(self) -> DataFrame:
        """Return the match records published so far."""
        column_mapping = {
            "id": "match_id",
            "utcDate": "utc_date",
            "ingestion_timestamp": "ingested_at",
        }
        return self.matches.values(MATCH_SCHEMA).withColumnsRenamed(column_mapping)

    def published_standings(self) -> DataFrame:
        """Return one summary row per standings snapshot published so far."""
        total_points = aggregate(
            "table.points", lit(0).cast("bigint"), lambda acc, points: acc + points
        )
        return self.standings.values(SNAPSHOT_SCHEMA).select(
            "poll_id",
            "competition_code",
            col("ingestion_timestamp").alias("fetched_at"),
            "season_year",
            col("type").alias("table_type"),
            size("table").alias("teams"),
            total_points.alias("total_points"),
            array_join("table.team_name", "|").alias("team_names"),
        )


def _select_valid(cleaned_df: DataFrame) -> DataFrame:
    return cleaned_df.where(col("problem").isNull()).drop("problem")


def _select_rejects(cleaned_df: DataFrame, *extra_cols: str) -> DataFrame:
    rejected_df = cleaned_df.where(col("problem").isNotNull())
    return evenly_sized(
        rejected_df.select(
            "poll_id", "competition_code", "ingestion_timestamp", "problem", *extra_cols
        )
    )
