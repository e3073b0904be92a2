"""Validate API responses and flatten them into documents for publishing.

Invalid rows are kept, with the reject reason in ``problem``, so a single pass yields both valid
documents and rejects. Works on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    lit,
    regexp_extract,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
)

from tallyard.functions.documents import JsonPath
from tallyard.functions.rows import first_matching_label
from tallyard.functions.text import strip_whitespace
from tallyard.league.polls import BODY_JSON, CURRENT_SEASON, MATCH_JSON, parse_polls
from tallyard.operators.parsing import filter_without_reparsing
from tallyard.operators.unions import union_all

STAT_FIELDS = (
    "playedGames",
    "won",
    "draw",
    "lost",
    "points",
    "goalsFor",
    "goalsAgainst",
    "goalDifference",
)


def clean_matches(polls: DataFrame) -> DataFrame:
    """Return one row per match, plus one per response with no match list. Matches are validated independently.

    Missing optional fields get defaults, whereas a field that is present but null or of the wrong
    type is an error. Scores are the exception: non-numeric values default to 0.
    """
    status = MATCH_JSON["status"].typed("string")
    sides = {"home": "homeTeam", "away": "awayTeam"}
    exploded_df = (
        parse_polls(polls, "matches")
        .withColumn("is_readable", BODY_JSON.is_object())
        .withColumn(
            "match",
            explode(coalesce(BODY_JSON["matches"].elements(), array(lit(None)))),
        )
    )
    flattened_df = exploded_df.withColumns(
        {
            "id": MATCH_JSON["id"].typed("bigint"),
            "utcDate": MATCH_JSON["utcDate"].typed("string"),
            "status": when(status == "", "UNKNOWN").otherwise(upper(status)),
            "matchday": MATCH_JSON["matchday"].typed("int"),
            **{
                f"{side}_team": _name_or_unknown(MATCH_JSON[team]["name"])
                for side, team in sides.items()
            },
            **{
                f"{side}_score": zeroifnull(
                    MATCH_JSON["score.fullTime"][side].coerced("int")
                )
                for side in sides
            },
        }
    )
    reject_conditions = {
        "the payload is not a JSON object": ~col("is_readable"),
        "the payload has no list of matches": col("match").isNull(),
        "id is not a non-zero integer": zeroifnull("id") == 0,
        "utcDate is not a string": col("utcDate").isNull(),
        "status is not a string": col("status").isNull(),
        "matchday is not an integer": col("matchday").isNull()
        & MATCH_JSON["matchday"].is_filled(),
        "a team name is not a string": col("home_team").isNull()
        | col("away_team").isNull(),
        **{
            f"{path} is not an object": ~MATCH_JSON[path].is_object()
            & MATCH_JSON[path].is_present()
            for path in ("score", "score.fullTime", *sides.values())
        },
    }
    return flattened_df.select(
        "poll_id",
        "id",
        "competition_code",
        "season_year",
        "utcDate",
        "status",
        "matchday",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
        col("fetched_at").alias("ingestion_timestamp"),
        first_matching_label(reject_conditions).alias("problem"),
    )


def clean_standings(polls: DataFrame) -> DataFrame:
    """Return one row per standings poll with its first league table. Any invalid team row rejects the whole poll."""
    first_standings = BODY_JSON["standings"][0]
    season = BODY_JSON["filters.season"]
    season_digits = regexp_extract(season.coerced("string"), r"\A[0-9]+\z", 0)
    parsed_df = parse_polls(polls, "standings").withColumns(
        {
            "season_year": when(
                season.is_present(), season_digits.try_cast("int")
            ).otherwise(CURRENT_SEASON),
            "type": upper(first_standings["type"].typed("string")),
            "table": transform(first_standings["table"].elements(), _parse_team_row),
        }
    )
    reject_conditions = {
        "the payload is not a JSON object": ~BODY_JSON.is_object(),
        "filters is not an object": ~BODY_JSON["filters"].is_object(),
        "the season is not a number": col("season_year").isNull(),
        "there is no table": col("table").isNull(),
        "type is not a string": col("type").isNull(),
        "a team row is incomplete": exists("table", _is_incomplete),
    }
    return parsed_df.select(
        "poll_id",
        "competition_code",
        "season_year",
        when(col("type").isin("HOME", "AWAY"), col("type"))
        .otherwise("TOTAL")
        .alias("type"),
        "table",
        col("fetched_at").alias("ingestion_timestamp"),
        first_matching_label(reject_conditions).alias("problem"),
    )


def summarize_reject_reasons(polls: DataFrame) -> DataFrame:
    """Count rejected matches and polls by competition, endpoint and reason, with the last seen time of each."""
    cleaned_dfs = [
        clean_fn(polls).select(
            "competition_code",
            lit(endpoint).alias("endpoint"),
            "problem",
            "ingestion_timestamp",
        )
        for endpoint, clean_fn in (
            ("matches", clean_matches),
            ("standings", clean_standings),
        )
    ]
    return (
        filter_without_reparsing(union_all(cleaned_dfs), col("problem").isNotNull())
        .groupBy("competition_code", "endpoint", "problem")
        .agg(
            count("*").alias("rejects"), F.max("ingestion_timestamp").alias("last_seen")
        )
    )


def _name_or_unknown(name: JsonPath) -> Column:
    return coalesce(name.typed("string"), when(~name.is_present(), "Unknown"))


def _parse_team_row(element: Column) -> Column:
    row_json = JsonPath(element)
    name = row_json["team.name"].typed("string")
    return struct(
        *row_json.fields(
            {"position": ("position", "int"), "team_id": ("team.id", "bigint")}
        ),
        when(name == "", "Unknown Team")
        .otherwise(strip_whitespace(name))
        .alias("team_name"),
        *row_json.fields({stat: (stat, "int") for stat in STAT_FIELDS}),
    )


def _is_incomplete(team_row: Column) -> Column:
    return greatest(
        *[
            team_row[field].isNull()
            for field in ("position", "team_id", "team_name", *STAT_FIELDS)
        ]
    )
