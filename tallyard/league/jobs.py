"""League jobs that write output. Each returns a result read back from that output.

``out_dir`` holds a job's outputs and checkpoints. Reuse the same directory to resume from the
previous run; if omitted, the job starts from a new path in shared scratch space. Jobs that consume
the log read it from the data directory, or from Kafka if ``brokers`` is set.
"""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyard.league import result_model, staging
from tallyard.league.archive import Archive, RawDocumentTables
from tallyard.league.ingest import Ingest
from tallyard.league.inputs import (
    read_log,
    read_match_documents,
    read_snapshots,
    stream_polls,
)
from tallyard.league.live import CurrentMatches, MatchChanges
from tallyard.league.marts import season_totals
from tallyard.plans.league_refresh import LeagueRefresh
from tallyard.plans.league_warehouse import build_league_warehouse, run_league_flow
from tallyard.plans.warehouse import Warehouse
from tallyard.session import cached
from tallyard.sources.datasets import read_table
from tallyard.sources.log import open_log
from tallyard.sources.models import ModelStore
from tallyard.sources.storage import new_scratch_path
from tallyard.streaming.schedule import ONCE, Schedule


def match_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    status: str = "",
) -> DataFrame:
    """Publish valid matches from the landed responses as flat records, and record reject reasons for the rest."""
    ingest = Ingest(spark, out_dir or new_scratch_path(spark, "league-ingest"))
    schedule.run(
        partial(
            ingest.start_matches, stream_polls(spark, data_dir, schedule), status=status
        )
    )
    return ingest.published_matches()


def standings_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
) -> DataFrame:
    """Validate the polled standings and publish a snapshot only when it has changed."""
    ingest = Ingest(spark, out_dir or new_scratch_path(spark, "league-ingest"))
    schedule.run(
        partial(ingest.start_standings, stream_polls(spark, data_dir, schedule))
    )
    return ingest.published_standings()


def archive_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    brokers: str | None = None,
) -> DataFrame:
    """Archive both topics as JSON partitioned by kind and date, and return counts per partition."""
    archive = Archive(spark, out_dir or new_scratch_path(spark, "league-archive"))
    schedule.run(
        *archive.starts(open_log(spark, data_dir, "league_log", schedule, brokers))
    )
    return archive.folders()


def archive_load(
    spark: SparkSession,
    archive_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
) -> DataFrame:
    """Incrementally load new archive files into the raw tables and return a summary of those tables."""
    raw_tables = RawDocumentTables(
        spark, out_dir or new_scratch_path(spark, "league-warehouse")
    )
    schedule.run(*raw_tables.starts(archive_dir))
    return raw_tables.contents()


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build and test the star schema and marts from the log, and return each team's home record."""
    warehouse = Warehouse(
        spark, out_dir or new_scratch_path(spark, "league-warehouse"), database
    )
    # Cache the documents: several models and tests read them, and each would otherwise reparse them.
    with cached(read_match_documents(spark, data_dir)) as matches, cached(
        read_snapshots(spark, data_dir)
    ) as snapshots:
        tables = build_league_warehouse(warehouse, matches, snapshots)
    return tables["mart_team_performance"].orderBy(desc("avg_goals_per_game"), "team")


def scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Refresh the warehouse from each new quarter of the log and return a change summary per run.

    A quarter that has not ended by ``until`` (``yyyy-MM-dd``, usually today) is deferred to a later call.
    """
    refresh = LeagueRefresh(
        spark, f"{out_dir or new_scratch_path(spark, 'league-refresh')}/scheduled"
    )
    end_date = datetime.date.fromisoformat(until) if until else datetime.date.max
    refresh.catch_up(read_table(spark, data_dir, "league_log"), end_date)
    return refresh.runs.read().orderBy("run_date")


def end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
) -> DataFrame:
    """Run every stage from landed responses to the marts, and return season totals from the match fact table."""
    polls = stream_polls(spark, data_dir, schedule)
    tables = run_league_flow(
        polls, out_dir or new_scratch_path(spark, "league-flow"), schedule
    )
    return season_totals(tables["fct_matches"])


def match_changes_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    brokers: str | None = None,
) -> DataFrame:
    """Publish a match record only if it changes the match's status or score."""
    changes = MatchChanges(spark, out_dir or new_scratch_path(spark, "match-changes"))
    schedule.run(
        partial(
            changes.start, open_log(spark, data_dir, "league_log", schedule, brokers)
        )
    )
    return changes.read()


def match_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = ONCE,
    brokers: str | None = None,
) -> DataFrame:
    """Upsert the latest row per match, handling duplicate, corrected and late-arriving records."""
    current = CurrentMatches(
        spark, out_dir or new_scratch_path(spark, "current-matches")
    )
    schedule.run(
        partial(
            current.start, open_log(spark, data_dir, "league_log", schedule, brokers)
        )
    )
    return current.read()


def match_result_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the match result model on earlier matches, score the last 60 days, and save the model."""
    staged = staging.stage_log_matches(read_log(spark, data_dir))
    training, holdout = result_model.split_matches(
        staging.get_finished_matches(staged, *result_model.REQUIRED_COLUMNS)
    )
    model = result_model.fit(training)
    scored = result_model.score(model, holdout)
    store = ModelStore(spark, out_dir or new_scratch_path(spark, "result-model"))
    store.save(model, result_model.evaluate(scored, training))
    return scored.select("match_id", "match_result", *result_model.OUTCOMES)
