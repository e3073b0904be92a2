"""League warehouse models and the end-to-end pipeline that loads them from landed responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tallyard.league import marts, staging
from tallyard.league.archive import Archive, RawDocumentTables
from tallyard.league.checks import find_game_count_mismatches
from tallyard.league.ingest import Ingest
from tallyard.operators.quality import find_rows_with_nulls, find_duplicate_keys
from tallyard.plans.warehouse import Model, Warehouse
from tallyard.streaming.schedule import ONCE, Schedule

LEAGUE_MODELS = {
    "stg_matches": Model("view", staging.stg_matches, ["raw_matches"]),
    "stg_standings": Model("view", staging.stg_standings, ["raw_standings"]),
    "dim_teams": Model("table", marts.dim_teams, ["stg_standings"]),
    "fct_matches": Model(
        "table",
        lambda df: marts.fct_matches(staging.get_finished_matches(df)),
        ["stg_matches"],
    ),
    "mart_team_performance": Model(
        "table", marts.mart_team_performance, ["fct_matches"]
    ),
    "mart_league_standings": Model(
        "table",
        lambda df: marts.mart_league_standings(staging.get_latest_standings(df)),
        ["raw_standings"],
    ),
}


def build_league_warehouse(
    warehouse: Warehouse, raw_matches: DataFrame, raw_standings: DataFrame
) -> dict[str, DataFrame]:
    """Build and test all models from raw documents. Return them by name, along with ``test_results``."""
    model_dfs = warehouse.build(
        LEAGUE_MODELS, {"raw_matches": raw_matches, "raw_standings": raw_standings}
    )
    violations = build_staging_tests(
        model_dfs["stg_matches"], model_dfs["stg_standings"]
    )
    violations["one_fact_per_match"] = find_duplicate_keys(
        model_dfs["fct_matches"], "match_id"
    )
    return {**model_dfs, "test_results": warehouse.test(violations)}


def build_staging_tests(
    matches: DataFrame, standings: DataFrame
) -> dict[str, DataFrame]:
    """Return staging violations by test name, before the fact table drops null IDs and deduplicates by ID."""
    return {
        "match_id_not_null": find_rows_with_nulls(matches, "match_id"),
        "match_id_unique": find_duplicate_keys(matches, "match_id"),
        "games_add_up": find_game_count_mismatches(standings),
    }


def run_league_flow(
    responses: DataFrame, root: str, schedule: Schedule = ONCE
) -> dict[str, DataFrame]:
    """Process a stream of landed responses through the topics, archive and raw tables into the marts.

    Each stage checkpoints its progress under ``root``, so rerunning resumes an interrupted run
    and subsequent runs ingest only new data.
    """
    spark = responses.sparkSession
    ingest = Ingest(spark, f"{root}/ingest")
    archive = Archive(spark, f"{root}/archive")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    raw = RawDocumentTables(spark, warehouse.root)
    schedule.run_stages(
        [
            partial(ingest.start_matches, responses, status="FINISHED"),
            partial(ingest.start_standings, responses),
        ],
        archive.starts(ingest.log()),
        raw.starts(archive.root),
    )
    return build_league_warehouse(
        warehouse, raw.tables["matches"].read(), raw.tables["standings"].read()
    )
