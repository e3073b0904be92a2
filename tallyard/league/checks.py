"""Data quality checks for the league feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tallyard.functions.rows import all_not_null, first_matching_label
from tallyard.league.teams import unpivot_team_results
from tallyard.operators.parsing import with_json_fields
from tallyard.operators.quality import (
    find_rows_with_nulls,
    find_orphan_keys,
    find_duplicate_keys,
    find_invalid_values,
)
from tallyard.operators.ranking import get_earliest_records
from tallyard.operators.unions import union_all
from tallyard.sources.storage import stash

# Competition codes available from the football API.
SUPPORTED_COMPETITIONS = (
    "WC",
    "CL",
    "BL1",
    "DED",
    "BSA",
    "PD",
    "FL1",
    "ELC",
    "PPL",
    "EC",
    "SA",
    "PL",
)


def find_game_count_mismatches(standings: DataFrame) -> DataFrame:
    """Return team rows whose wins, draws and losses do not sum to games played. Rows with null counts pass."""
    return standings.where(
        col("won").cast("bigint") + col("draw") + col("lost") != col("played")
    )


def find_match_violations(staged_matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Check staged matches for null ids, duplicate ids and home teams missing from the team dimension."""
    ids_df = stash(staged_matches.select("match_id", "home_team_id"))
    violations = {
        "match_id_not_null": find_rows_with_nulls(ids_df, "match_id")
        .groupBy("match_id")
        .count(),
        "match_id_unique": find_duplicate_keys(ids_df, "match_id"),
        "home_team_known": find_orphan_keys(ids_df, "home_team_id", teams, "team_id"),
    }
    return union_all(
        df.select(lit(name), "*").toDF("check_name", "bad_value", "row_count")
        for name, df in violations.items()
    )


def find_unsupported_competitions(
    records: DataFrame, supported: Sequence[str] = SUPPORTED_COMPETITIONS
) -> DataFrame:
    """Return unsupported competition codes per topic, with record counts and first and last seen times."""
    code_stats = (
        with_json_fields(
            records, "msg_value", {"competition_code": ("competition_code", "string")}
        )
        .groupBy("topic", "competition_code")
        .agg(
            count("*").alias("records"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    return find_invalid_values(code_stats, "competition_code", supported)


def reconcile_standings(matches: DataFrame, standings: DataFrame) -> DataFrame:
    """Reconcile each team's games and points from finished matches against the current standings."""
    team_keys = ["league_code", "season_year", "team_name"]
    result_totals = (
        unpivot_team_results(matches)
        .groupBy(*team_keys)
        .agg(count("*").alias("result_played"), F.sum("points").alias("result_points"))
    )
    standings_totals = get_earliest_records(
        standings.where(all_not_null("team_name")), team_keys, ["row_no"]
    ).select(
        *team_keys,
        col("played").alias("table_played"),
        col("points").alias("table_points"),
        "row_no",
    )
    verdict_conditions = {
        "results_only": col("row_no").isNull(),
        "table_only": col("result_played").isNull(),
        "agree": expr("result_played = table_played and result_points = table_points"),
    }
    joined_df = result_totals.join(standings_totals, team_keys, "full")
    return joined_df.withColumn(
        "verdict", first_matching_label(verdict_conditions, otherwise="differ")
    ).drop("row_no")
