"""Extract raw matches and feed health metrics from landed football API responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, upper, when

from tallyard.functions.documents import JsonPath
from tallyard.functions.times import HOUR, time_between
from tallyard.operators.parsing import with_parsed_json

# Competition codes selected by default.
MAIN_COMPETITIONS = ("PL", "CL", "BL1", "SA", "PD")
CURRENT_SEASON = 2024

BODY_JSON = JsonPath("body")
MATCH_JSON = JsonPath("match")


def parse_polls(polls: DataFrame, endpoint: str) -> DataFrame:
    """Filter polls to one endpoint and parse the payload into ``body``, which is null for invalid JSON."""
    return with_parsed_json(polls.where(col("endpoint") == endpoint), "payload", "body")


def explode_matches(polls: DataFrame) -> DataFrame:
    """Explode responses into one row per match object, with the poll columns and a ``match`` variant column."""
    return (
        parse_polls(polls, "matches")
        .withColumn("match", explode(BODY_JSON["matches"].elements()))
        .where(MATCH_JSON.is_object())
        .drop("payload", "body")
    )


def filter_matches(
    polls: DataFrame,
    competitions: Sequence[str] = MAIN_COMPETITIONS,
    season: int = CURRENT_SEASON,
    status: str = "FINISHED",
) -> DataFrame:
    """Filter matches by competition, season and status (unless empty), dropping null or zero match IDs.

    Polls are filtered on their metadata first, so only the relevant responses are parsed.
    """
    selected = polls.where(
        col("competition_code").isin(list(competitions))
        & (col("season_year") == season)
    )
    matches = explode_matches(selected)
    if status:
        matches = matches.where(
            upper(MATCH_JSON["status"].typed("string")) == status.upper()
        )
    fields = MATCH_JSON.fields(
        {"match_id": ("id", "bigint"), "utc_date": ("utcDate", "string")}
    )
    return matches.select("poll_id", "competition_code", *fields).where(
        col("match_id") != 0
    )


def source_freshness(polls: DataFrame) -> DataFrame:
    """Return each feed's failed poll count and the lag between its last success and the latest poll overall."""
    lengths = [
        when(col("endpoint") == name, BODY_JSON[name].length())
        for name in ("matches", "standings")
    ]
    return (
        with_parsed_json(polls, "payload", "body")
        .withColumn("is_good", coalesce(*lengths).isNotNull())
        .groupBy("competition_code", "endpoint")
        .agg(
            count("*").alias("polls"),
            count_if(~col("is_good")).alias("failed_polls"),
            F.max(when(col("is_good"), col("fetched_at"))).alias("last_good_at"),
        )
        .withColumn(
            "age_hours",
            time_between("last_good_at", polls.agg(F.max("fetched_at")).scalar(), HOUR),
        )
    )
