"""Scheduled incremental refresh of the league warehouse. Each run parses only its own batch of documents."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    current_timestamp,
    lit,
    struct,
    trunc,
    when,
)

from tallyard.functions.numbers import total
from tallyard.functions.rows import to_ddl
from tallyard.functions.times import utc_date
from tallyard.league import marts, staging
from tallyard.league.archive import NO_VARIANT_SHREDDING_CONF
from tallyard.operators.calendar import count_rows_by_date
from tallyard.operators.joins import skew_aware_join
from tallyard.operators.unions import union_all
from tallyard.plans.league_warehouse import build_staging_tests
from tallyard.plans.warehouse import Warehouse
from tallyard.session import run_concurrently
from tallyard.sources.ledger import LoadLedger
from tallyard.sources.log import LOG_ORDER
from tallyard.sources.tables import KeyedTable, Table

_RAW_SCHEMA = (
    "arrived_at timestamp, partition_no int, msg_offset bigint, raw_data variant"
)
_TEAM_SCHEMA = "team_pk string, team_id bigint, team_name string, league_code string, created_at timestamp"
_METRICS = "documents matches_added matches_updated matches_removed matches total_goals teams_created".split()


class LeagueRefresh:
    """Maintains the raw tables, match fact table, team dimension, marts and run log under one root directory.

    Each run processes one calendar quarter of arrivals and is dated the day after the quarter ends. Every
    step reads its table's pre-run state and writes under the run ID, so an interrupted run is safe to retry.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.warehouse = Warehouse(spark, root)
        self.raw_matches, self.raw_standings, self._snapshots = (
            Table(
                spark, f"{root}/{name}", _RAW_SCHEMA, options=NO_VARIANT_SHREDDING_CONF
            )
            for name in ("raw_matches", "raw_standings", "newest_snapshots")
        )
        stg_matches = staging.stg_matches(self.raw_matches.read(before=0))
        # Track unfinished matches too, or a stale record could reinsert them into the fact table.
        self._newest = KeyedTable(
            spark,
            f"{root}/newest_matches",
            to_ddl(dict(stg_matches.dtypes)),
            ["match_id"],
        )
        self.fact = KeyedTable(
            spark,
            f"{root}/fct_matches",
            to_ddl(dict(marts.fct_matches(stg_matches).dtypes)),
            ["match_id"],
        )
        self.teams = self.warehouse.table("dim_teams", _TEAM_SCHEMA)
        self.runs = self.warehouse.table(
            "runs", to_ddl({"run_date": "date", **dict.fromkeys(_METRICS, "bigint")})
        )
        self._ledger = LoadLedger(spark, f"{root}/runs_done")

    def catch_up(
        self, records: DataFrame, until: datetime.date = datetime.date.max
    ) -> None:
        """Execute all runs due by ``until``. Late records for an already processed quarter raise an error."""
        row_counts = count_rows_by_date(
            records, add_months(trunc(utc_date("arrived_at"), "quarter"), 3)
        )
        for run_date in self._ledger.due(
            {day: count for day, count in row_counts.items() if day <= until}
        ):
            end = datetime.datetime.combine(run_date, datetime.time(), datetime.UTC)
            start = (end - datetime.timedelta(days=80)).replace(day=1)
            self._run(
                records.where((col("arrived_at") >= start) & (col("arrived_at") < end)),
                run_date,
            )

    def _run(self, records: DataFrame, run_date: datetime.date) -> None:
        run_id = run_date.toordinal()

        def load_topic(table: Table, topic: str) -> DataFrame:
            table.append(staging.parse_raw_documents(records, topic), run_id)
            return table.read_batch(run_id)

        raw_matches, raw_standings = run_concurrently(
            self.spark,
            partial(load_topic, self.raw_matches, staging.MATCH_TOPIC),
            partial(load_topic, self.raw_standings, staging.STANDINGS_TOPIC),
        )
        stg_matches = staging.stg_matches(raw_matches)
        stg_standings = staging.stg_standings(raw_standings)
        run_concurrently(
            self.spark,
            partial(self._update_matches, stg_matches, run_id),
            partial(self._update_standings, raw_standings, run_id),
            partial(self._add_teams, stg_standings, run_id),
            partial(
                self.warehouse.test, build_staging_tests(stg_matches, stg_standings)
            ),
        )
        metric_dfs = [
            union_all([raw_matches, raw_standings]).select(lit(1).alias("documents")),
            self._fact_changes(run_id),
            self.fact.read().select(lit(1).alias("matches"), "total_goals"),
            self.teams.read_batch(run_id).select(lit(1).alias("teams_created")),
        ]
        agg_exprs = [total(name).alias(name) for name in _METRICS]
        self.runs.append(
            union_all(metric_dfs).agg(lit(run_date).alias("run_date"), *agg_exprs),
            run_id,
        )

    def _update_matches(self, stg_matches: DataFrame, run_id: int) -> None:
        existing_df = self._newest.read(
            before=run_id, among=stg_matches.select("match_id")
        )
        self._newest.upsert(
            staging.current_matches(existing_df.unionByName(stg_matches)), run_id
        )
        upserted_df = self._newest.changes.read_batch(run_id).select(
            stg_matches.columns
        )
        is_finished = col("match_status").eqNullSafe("FINISHED")
        self.fact.upsert(
            marts.fct_matches(upserted_df.where(is_finished)),
            run_id,
            remove=upserted_df.where(~is_finished),
        )
        self.warehouse.table("mart_team_performance").replace(
            marts.mart_team_performance(self.fact.read())
        )

    def _update_standings(self, raw_standings: DataFrame, run_id: int) -> None:
        latest_df = staging.newest_snapshots(
            self._snapshots.read(before=run_id).unionByName(raw_standings)
        )
        stg_standings = staging.stg_standings(
            self._snapshots.replace(latest_df, run_id)
        )
        self.warehouse.table("mart_league_standings").replace(
            marts.mart_league_standings(stg_standings)
        )

    def _add_teams(self, stg_standings: DataFrame, run_id: int) -> None:
        batch_teams = marts.dim_teams(stg_standings, identified_only=True)
        keys = ["team_id", "team_name", "league_code"]
        new_teams = skew_aware_join(
            batch_teams,
            self.teams.read(before=run_id).select(keys),
            keys,
            "left_anti",
            nulls_match=True,
        )
        self.teams.append(
            new_teams.withColumn("created_at", current_timestamp()), run_id
        )

    def _fact_changes(self, run_id: int) -> DataFrame:
        """Flag whether each match written by the run was inserted, updated or deleted in the fact table."""
        log_position = struct(*LOG_ORDER)
        after_df = self.fact.changes.read_batch(run_id).select(
            "match_id", when(col("_present"), log_position).alias("now")
        )
        before_df = self.fact.read(
            before=run_id, among=after_df.select("match_id")
        ).select("match_id", log_position.alias("then"))
        current, previous = col("now"), col("then")
        return after_df.join(before_df, "match_id", "left").select(
            (previous.isNull() & current.isNotNull())
            .cast("int")
            .alias("matches_added"),
            (current != previous).cast("int").alias("matches_updated"),
            (previous.isNotNull() & current.isNull())
            .cast("int")
            .alias("matches_removed"),
        )
