"""Team-level season metrics: results, form and standings position changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    try_subtract,
    when,
)

from tallyard.functions.rows import all_not_null, first_matching_label
from tallyard.operators.parsing import filter_without_reparsing
from tallyard.operators.ranking import get_earliest_records
from tallyard.operators.timeline import Timeline
from tallyard.sources.log import LOG_ORDER
from tallyard.sources.storage import stash

# Columns that must be non-null for a finished match to count toward team results.
RESULT_COLUMNS = (
    "league_code",
    "season_year",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
)


def unpivot_team_results(matches: DataFrame) -> DataFrame:
    """Unpivot each match into two rows, one per ``side`` (home and away)."""

    def build_side_struct(side: str, opponent_side: str) -> Column:
        return struct(
            lit(side.upper()).alias("side"),
            col(f"{side}_team").alias("team_name"),
            col(f"{opponent_side}_team").alias("opponent"),
            (col(f"{side}_score").cast("bigint") - col(f"{opponent_side}_score")).alias(
                "margin"
            ),
        )

    margin = col("margin")
    both_sides = inline(
        array(build_side_struct("home", "away"), build_side_struct("away", "home"))
    )
    return matches.select(
        "match_id", "league_code", "season_year", "match_date", both_sides
    ).withColumns(
        {
            "result": first_matching_label(
                {"W": margin > 0, "D": margin == 0}, otherwise="L"
            ),
            "points": when(margin > 0, 3).when(margin == 0, 1).otherwise(0),
        }
    )


def team_form(matches: DataFrame, length: int = 5) -> DataFrame:
    """Compute both teams' cumulative season points and last ``length`` results after each match."""
    team_keys = ["league_code", "season_year", "team_name"]
    lag_cols = [f"result_{lag}_back" for lag in range(1, length)]
    timeline = (
        Timeline.of(
            stash(unpivot_team_results(matches)),
            team_keys,
            ["match_date", "match_id", "side"],
        )
        .with_running_sum(col("points"), "points_so_far")
        .with_previous("result", *lag_cols)
    )
    return timeline.rows.select(
        "match_id",
        "side",
        *team_keys,
        "match_date",
        "result",
        "points_so_far",
        concat_ws("", *reversed(lag_cols), "result").alias("form"),
    )


def detect_position_changes(standings: DataFrame) -> DataFrame:
    """Return each team's position changes between consecutive log snapshots, numbered from 1."""
    team_keys = ["league_code", "season_year", "team_id"]
    valid_standings = filter_without_reparsing(
        standings, all_not_null(*team_keys, "ingested_at", "position")
    )
    positions = get_earliest_records(
        valid_standings, [*LOG_ORDER, "team_id"], ["row_no"]
    )
    order_cols = ["ingested_at", *LOG_ORDER]
    changes = (
        Timeline.of(
            stash(positions.select(*team_keys, *order_cols, "position")),
            team_keys,
            order_cols,
        )
        .with_previous("position", "from_position")
        .where("position != from_position")
        .with_running_sum(lit(1), "move_no")
    )
    return changes.rows.select(
        *team_keys,
        col("move_no").cast("int"),
        col("ingested_at").alias("moved_at"),
        "from_position",
        col("position").alias("to_position"),
        try_subtract("from_position", "position").alias("places_gained"),
    )
