"""The league star schema and its marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    desc,
    try_add,
    try_subtract,
    when,
)

from tallyard.functions.numbers import rounded_ratio
from tallyard.functions.rows import first_matching_label
from tallyard.functions.text import surrogate_key
from tallyard.functions.times import utc_week
from tallyard.operators.joins import skew_aware_join
from tallyard.sources.storage import stash

RESULT_POINTS = {"HOME_WIN": 3, "DRAW": 1, "AWAY_WIN": 0}


def match_result() -> Column:
    """Return HOME_WIN or AWAY_WIN based on the scores, or DRAW if they are equal or either is null."""
    home = col("home_score")
    away = col("away_score")
    return first_matching_label(
        {"HOME_WIN": home > away, "AWAY_WIN": home < away}, otherwise="DRAW"
    )


def dim_teams(
    standings: DataFrame, identified_only: bool = False, stamped: bool = False
) -> DataFrame:
    """Build the team dimension: one row per team, name and league, with a surrogate key stable across renames.

    Rows with a null team ID share one key per league, unless ``identified_only`` filters them out.
    ``stamped`` adds ``created_at``, the dimension's build timestamp.
    """
    if identified_only:
        standings = standings.where(col("team_id").isNotNull())
    teams = standings.select("team_id", "team_name", "league_code").distinct()
    keyed = teams.select(surrogate_key("team_id", "league_code").alias("team_pk"), "*")
    return keyed.withColumn("created_at", current_timestamp()) if stamped else keyed


def fct_matches(matches: DataFrame) -> DataFrame:
    """Add total goals, result and home points to staged matches. Points are 0 if either score is null."""
    home = col("home_score")
    away = col("away_score")
    return matches.withColumns(
        {
            "total_goals": try_add(home, away),
            "match_result": match_result(),
            "home_points_earned": when(home > away, 3)
            .when(home == away, 1)
            .otherwise(0),
        }
    )


def with_score_margin(nested_matches: DataFrame) -> DataFrame:
    """Add the score difference and result to staged nested matches, keeping ``loaded_at`` as the last column."""
    return nested_matches.select(
        *[column for column in nested_matches.columns if column != "loaded_at"],
        try_subtract("home_score", "away_score").alias("score_diff"),
        match_result().alias("match_result"),
        "loaded_at",
    )


def fct_keyed_matches(nested_matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Build match facts with home and away foreign keys to the team dimension (null for unknown teams).

    The lookup has one row per team and league, so multiple names or competitions do not fan out the join.
    """
    lookup = teams.select("league_code", "team_id", "team_pk").distinct()
    keyed = with_score_margin(nested_matches)
    for side in ("home", "away"):
        id_col = f"{side}_team_id"
        keyed = skew_aware_join(
            keyed,
            lookup.toDF("league_code", id_col, f"{side}_team_pk"),
            ["league_code", id_col],
        )
    return keyed.select(
        "poll_id",
        "match_id",
        "match_date",
        "league_code",
        "home_team_pk",
        "away_team_pk",
        "home_score",
        "away_score",
        "score_diff",
        "match_result",
        col("loaded_at").alias("processed_at"),
    )


def mart_league_standings(standings: DataFrame) -> DataFrame:
    """Label standings rows using fixed position thresholds: first, top four, and 18th or below."""
    position = col("position")
    zones = {
        "League Leader": position == 1,
        "Champions League Spot": position <= 4,
        "Relegation Zone": position >= 18,
    }
    return standings.select(
        "team_name",
        "league_code",
        "season_year",
        "points",
        "position",
        "played",
        "goal_diff",
        first_matching_label(zones, otherwise="Mid-Table").alias("league_status"),
    ).orderBy("league_code", "position")


def qualification_zones(standings: DataFrame) -> DataFrame:
    """Label standings rows by qualification zone, with relegation covering each league's bottom four positions."""
    team_rows = stash(
        standings.select(
            "league_code",
            "season_year",
            "ingested_at",
            "team_name",
            "position",
            "points",
            "played",
            "won",
            col("draw").alias("drawn"),
            "lost",
            "goals_for",
            "goals_against",
            try_subtract("goals_for", "goals_against").alias("goal_diff"),
        )
    )
    position = col("position")
    zones = {
        "League Leader": position == 1,
        "Champions League Spot": position <= 4,
        "Europa League Spot": position == 5,
        "Relegation Zone": position >= col("last_place") - 3,
    }
    league_sizes = team_rows.groupBy("league_code").agg(
        F.max(position).cast("bigint").alias("last_place")
    )
    return (
        skew_aware_join(team_rows, league_sizes, ["league_code"], nulls_match=True)
        .select(
            *team_rows.columns,
            first_matching_label(zones, otherwise="Mid-Table").alias(
                "qualification_status"
            ),
        )
        .orderBy("league_code", "season_year", "position", "ingested_at")
    )


def mart_team_performance(facts: DataFrame) -> DataFrame:
    """Aggregate each team's home record across leagues and seasons, sorted by average goals descending."""
    return (
        facts.groupBy(col("home_team").alias("team"))
        .agg(
            count("*").alias("total_matches"),
            avg("total_goals").alias("avg_goals_per_game"),
            count_if(col("match_result") == "HOME_WIN").alias("total_home_wins"),
        )
        .orderBy(desc("avg_goals_per_game"), "team")
    )


def weekly_performance(matches: DataFrame) -> DataFrame:
    """Aggregate each team's home points and goals per week, sorted by week and points descending."""
    home_points = coalesce(
        *[
            when(match_result() == result, points)
            for result, points in RESULT_POINTS.items()
        ]
    )
    match_count = count("*")
    total_points = F.sum(home_points)
    return (
        matches.groupBy(
            utc_week("match_date").alias("week_start"),
            col("home_team").alias("team_name"),
        )
        .agg(
            match_count.alias("matches_played"),
            total_points.alias("points"),
            F.sum("home_score").alias("goals_scored"),
            F.sum("away_score").alias("goals_conceded"),
            (F.sum("home_score") - F.sum("away_score")).alias("goal_diff"),
            avg("home_score").alias("avg_goals_scored"),
            avg("away_score").alias("avg_goals_conceded"),
            rounded_ratio(total_points * 100, match_count * 3, 2).alias(
                "points_per_game_pct"
            ),
        )
        .orderBy(desc("week_start"), desc("points"), "team_name")
    )


def season_totals(facts: DataFrame) -> DataFrame:
    """Aggregate match, goal and result counts per competition and season."""
    outcomes = {"home_wins": "HOME_WIN", "draws": "DRAW", "away_wins": "AWAY_WIN"}
    return facts.groupBy(
        col("league_code").alias("competition_code"), "season_year"
    ).agg(
        count("*").alias("matches"),
        F.sum("total_goals").alias("total_goals"),
        *[
            count_if(col("match_result") == result).alias(name)
            for name, result in outcomes.items()
        ],
    )
