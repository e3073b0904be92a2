"""Read-only league reports. Each takes a Spark session and a data directory, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyard.league import checks, cleaning, marts, polls, ratings, staging, teams
from tallyard.league.inputs import read_log, read_polls, read_snapshots
from tallyard.operators import profiles


def filter_matches(
    spark: SparkSession,
    data_dir: str,
    competitions: Sequence[str] = polls.MAIN_COMPETITIONS,
    season: int = polls.CURRENT_SEASON,
    status: str = "FINISHED",
) -> DataFrame:
    """Filter the landed matches by competition, season and status."""
    return polls.filter_matches(
        read_polls(spark, data_dir), competitions, season, status
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each competition's feeds fail and the age of their last successful response."""
    return polls.source_freshness(read_polls(spark, data_dir))


def path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the types and frequency of every JSON path in the responses and log to detect schema drift early."""
    responses = read_polls(spark, data_dir).selectExpr(
        "'payloads'", "endpoint", "binary(payload)", "fetched_at"
    )
    records = read_log(spark, data_dir).selectExpr(
        "'log'", "topic", "msg_value", "arrived_at"
    )
    payloads = responses.union(records).toDF("source", "feed", "text", "time")
    return profiles.profile_json_paths(payloads, ["source", "feed"], "text", "time")


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count match and standings validation failures by feed and reason, to show what is being dropped."""
    return cleaning.summarize_reject_reasons(read_polls(spark, data_dir))


def match_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every match record in the log, with its total goals, result and home points."""
    return marts.fct_matches(_read_staged_matches(spark, data_dir)).drop(
        "arrived_at", "ingested_at"
    )


def standings_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every standings snapshot into one row per team."""
    return _read_staged_standings(spark, data_dir).drop("arrived_at")


def dim_teams(
    spark: SparkSession,
    data_dir: str,
    identified_only: bool = False,
    stamped: bool = False,
) -> DataFrame:
    """Build the team dimension, with a stable surrogate key per team and league."""
    return marts.dim_teams(
        _read_staged_standings(spark, data_dir), identified_only, stamped
    )


def standings_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest standings per league and season, with a label for each team's position."""
    return marts.mart_league_standings(
        staging.get_latest_standings(read_snapshots(spark, data_dir))
    )


def qualification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every standings row with its qualification or relegation zone, based on league size."""
    return marts.qualification_zones(_read_staged_standings(spark, data_dir))


def nested_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage matches directly from the responses, which include the team IDs that the log lacks."""
    return marts.with_score_margin(
        staging.stg_nested_matches(read_polls(spark, data_dir))
    )


def keyed_match_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match fact table with home and away foreign keys to the team dimension."""
    return marts.fct_keyed_matches(
        staging.stg_nested_matches(read_polls(spark, data_dir)),
        dim_teams(spark, data_dir),
    )


def weekly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's home points and goals per week."""
    return marts.weekly_performance(
        staging.get_finished_matches(
            _read_staged_matches(spark, data_dir), "match_date"
        )
    )


def standings_math_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the standings rows whose wins, draws and losses do not add up to the games played."""
    return checks.find_game_count_mismatches(
        _read_staged_standings(spark, data_dir)
    ).select(
        "partition_no",
        "msg_offset",
        "row_no",
        "league_code",
        "team_id",
        "played",
        "won",
        "draw",
        "lost",
    )


def match_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the landed matches for missing IDs, duplicate IDs and unknown home teams."""
    return checks.find_match_violations(
        staging.stg_nested_matches(read_polls(spark, data_dir)),
        _read_staged_standings(spark, data_dir),
    )


def unsupported_competitions(
    spark: SparkSession,
    data_dir: str,
    supported: Sequence[str] = checks.SUPPORTED_COMPETITIONS,
) -> DataFrame:
    """List the unsupported competition codes found in the log."""
    return checks.find_unsupported_competitions(read_log(spark, data_dir), supported)


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each team's games and points from the results, and reconcile with the published standings."""
    published = staging.get_latest_standings(read_snapshots(spark, data_dir))
    return checks.reconcile_standings(
        _read_finished_matches(spark, data_dir), published
    )


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each team's cumulative points and last five results through a season."""
    return teams.team_form(_read_finished_matches(spark, data_dir, "match_date"))


def position_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each team's position changes between consecutive standings snapshots."""
    return teams.detect_position_changes(_read_staged_standings(spark, data_dir))


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate the teams of each league and season by their results and their opponents' strength."""
    return ratings.colley_ratings(_read_finished_matches(spark, data_dir))


def _read_staged_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_log_matches(read_log(spark, data_dir))


def _read_finished_matches(
    spark: SparkSession, data_dir: str, *extra_required_cols: str
) -> DataFrame:
    return staging.get_finished_matches(
        _read_staged_matches(spark, data_dir),
        *teams.RESULT_COLUMNS,
        *extra_required_cols,
    )


def _read_staged_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_standings(read_snapshots(spark, data_dir))
