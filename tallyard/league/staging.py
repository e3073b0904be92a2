"""Staging: convert raw league documents to typed rows and select the latest version per key.

Raw documents have the variant column ``raw_data``. Documents read from the log also have log position
columns, which staging preserves; documents loaded from the archive do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, to_json

from tallyard.functions.documents import JsonPath
from tallyard.functions.rows import all_not_null
from tallyard.league.polls import MATCH_JSON, explode_matches
from tallyard.operators.parsing import (
    filter_without_reparsing,
    with_json_fields,
    with_parsed_json,
)
from tallyard.operators.ranking import get_latest_records
from tallyard.sources.log import LOG_ORDER

MATCH_TOPIC = "matches"
STANDINGS_TOPIC = "STANDINGS"

DOCUMENT_JSON = JsonPath("raw_data")

_MATCH_FIELDS = {
    "match_id": ("id", "bigint"),
    "league_code": ("competition_code", "string"),
    "season_year": ("season_year", "int"),
    "match_date": ("utcDate", "timestamp"),
    "match_status": ("status", "string"),
    "home_team": ("home_team", "string"),
    "away_team": ("away_team", "string"),
    "home_score": ("home_score", "int"),
    "away_score": ("away_score", "int"),
    "ingested_at": ("ingestion_timestamp", "timestamp"),
}
_NESTED_MATCH_FIELDS = {
    "match_date": ("utcDate", "timestamp"),
    "match_status": ("status", "string"),
    "home_team_id": ("homeTeam.id", "bigint"),
    "home_team": ("homeTeam.name", "string"),
    "away_team_id": ("awayTeam.id", "bigint"),
    "away_team": ("awayTeam.name", "string"),
    "home_score": ("score.fullTime.home", "int"),
    "away_score": ("score.fullTime.away", "int"),
}
_SNAPSHOT_FIELDS = {
    name: _MATCH_FIELDS[name] for name in ("league_code", "season_year", "ingested_at")
}
_TEAM_ROW_FIELDS = {
    "team_id": ("team_id", "bigint"),
    "team_name": ("team_name", "string"),
    "position": ("position", "int"),
    "played": ("playedGames", "int"),
    "won": ("won", "int"),
    "draw": ("draw", "int"),
    "lost": ("lost", "int"),
    "points": ("points", "int"),
    "goals_for": ("goalsFor", "int"),
    "goals_against": ("goalsAgainst", "int"),
    "goal_diff": ("goalDifference", "int"),
}


def parse_raw_documents(records: DataFrame, topic: str) -> DataFrame:
    """Parse one topic's records into raw documents, dropping any that are not valid JSON objects."""
    parsed = with_parsed_json(
        records.where(col("topic") == topic), "msg_value", "raw_data"
    )
    return parsed.where(DOCUMENT_JSON.is_object()).select(*LOG_ORDER, "raw_data")


def stg_matches(raw: DataFrame) -> DataFrame:
    """Return one typed row per match document, including all versions and duplicates."""
    return raw.select("*", *DOCUMENT_JSON.fields(_MATCH_FIELDS)).drop("raw_data")


def stage_log_matches(records: DataFrame) -> DataFrame:
    """Build the ``stg_matches`` rows directly from the log, which is faster than going through raw documents."""
    decoded = with_json_fields(
        records.where(col("topic") == MATCH_TOPIC), "msg_value", _MATCH_FIELDS
    )
    return decoded.where("readable").select(*LOG_ORDER, *_MATCH_FIELDS)


def stg_standings(raw: DataFrame) -> DataFrame:
    """Explode each standings snapshot into typed team rows with a 1-based ``row_no``."""
    return (
        raw.select("*", *DOCUMENT_JSON.fields(_SNAPSHOT_FIELDS))
        .select(
            "*",
            posexplode(DOCUMENT_JSON["table"].elements()).alias("row_no", "team_row"),
        )
        .withColumn("row_no", col("row_no") + 1)
        .select(
            *raw.drop("raw_data").columns,
            "row_no",
            *_SNAPSHOT_FIELDS,
            *JsonPath("team_row").fields(_TEAM_ROW_FIELDS),
        )
    )


def stg_nested_matches(polls: DataFrame) -> DataFrame:
    """Flatten the responses into one typed row per match, with team IDs and no default values applied."""
    return explode_matches(polls).select(
        "poll_id",
        MATCH_JSON["id"].typed("bigint").alias("match_id"),
        col("competition_code").alias("league_code"),
        "season_year",
        *MATCH_JSON.fields(_NESTED_MATCH_FIELDS),
        col("fetched_at").alias("loaded_at"),
    )


def current_matches(matches: DataFrame) -> DataFrame:
    """Return the latest staged row per match, dropping rows with a null match ID.

    Ties on ``ingested_at`` are broken by log order if available, otherwise by row content.
    """
    content_cols = (
        "home_score",
        "away_score",
        "league_code",
        "season_year",
        "match_date",
        "home_team",
        "away_team",
    )
    tiebreakers = (
        LOG_ORDER if _has_log_order(matches) else (*content_cols, "match_status")
    )
    return get_latest_records(
        matches.where(all_not_null("match_id")),
        ["match_id"],
        ["ingested_at", *tiebreakers],
    )


def get_finished_matches(matches: DataFrame, *required_cols: str) -> DataFrame:
    """Return matches whose latest staged row is FINISHED and has no nulls in the required columns."""
    return current_matches(matches).where(
        (col("match_status") == "FINISHED") & all_not_null("match_id", *required_cols)
    )


def get_latest_standings(raw: DataFrame) -> DataFrame:
    """Return the team rows of the latest non-empty snapshot per league and season.

    Snapshots are selected first to avoid flattening the older ones.
    """
    return stg_standings(newest_snapshots(raw))


def newest_snapshots(raw: DataFrame) -> DataFrame:
    """Return the latest non-empty raw snapshot per league and season."""
    keys = ["league_code", "season_year"]
    snapshots = raw.select("*", *DOCUMENT_JSON.fields(_SNAPSHOT_FIELDS))
    valid_snapshots = filter_without_reparsing(
        snapshots, all_not_null(*keys) & (DOCUMENT_JSON["table"].length() > 0)
    )
    tiebreakers = LOG_ORDER if _has_log_order(raw) else [to_json("raw_data")]
    return get_latest_records(
        valid_snapshots, keys, ["ingested_at", *tiebreakers]
    ).select(*raw.columns)


def _has_log_order(df: DataFrame) -> bool:
    return set(LOG_ORDER) <= set(df.columns)
