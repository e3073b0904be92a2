"""Colley ratings, which adjust a team's results for the strength of its opponents.

Within each league and season, the ratings satisfy this equation for every team (Colley, "Colley's
bias free college football ranking method", 2002):

    (2 + games) * rating - sum of the opponent's rating over its games = 1 + (wins - losses) / 2
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, sqrt

from tallyard.league.teams import unpivot_team_results
from tallyard.operators.joins import skew_aware_join
from tallyard.sources.storage import stash

_SEASON_KEY = ["league_code", "season_year"]
_TEAM_KEY = [*_SEASON_KEY, "team_name"]
_RECORD_COLUMNS = ["games", "wins", "losses"]
_SCHEMA = "league_code string, season_year int, team_name string, games bigint, wins bigint, losses bigint, rating double"


def colley_ratings(matches: DataFrame, max_teams_per_task: int = 1000) -> DataFrame:
    """Compute each team's win-loss record and Colley rating per league and season.

    Matches are first aggregated to one row per team and opponent. A season with at most
    ``max_teams_per_task`` teams is solved directly in a single task. Larger seasons use a
    distributed conjugate gradient solver.
    """
    matchups = stash(
        unpivot_team_results(matches.where("home_team != away_team"))
        .groupBy(*_TEAM_KEY, "opponent")
        .agg(
            count("*").alias("games"),
            expr("count_if(margin > 0) wins"),
            expr("count_if(margin < 0) losses"),
        )
    )
    team_counts = matchups.groupBy(*_SEASON_KEY).agg(
        count_distinct("team_name").alias("teams")
    )
    large_seasons = team_counts.where(col("teams") > max_teams_per_task)
    if large_seasons.isEmpty():
        return _solve_directly(matchups)
    small_df, large_df = (
        skew_aware_join(matchups, large_seasons, _SEASON_KEY, how)
        for how in ("left_anti", "semi")
    )
    return _solve_directly(small_df).unionByName(_solve_iteratively(stash(large_df)))


def _solve_directly(matchups: DataFrame) -> DataFrame:
    def solve_season(season: pd.DataFrame) -> pd.DataFrame:
        teams = season.groupby(_TEAM_KEY, as_index=False)[_RECORD_COLUMNS].sum()
        names = pd.Index(teams["team_name"])
        matrix = np.diag(2.0 + teams["games"])
        matrix[
            names.get_indexer(season["team_name"]),
            names.get_indexer(season["opponent"]),
        ] = -season["games"]
        return teams.assign(
            rating=np.linalg.solve(matrix, 1 + (teams["wins"] - teams["losses"]) / 2)
        )

    return matchups.groupBy(*_SEASON_KEY).applyInPandas(solve_season, _SCHEMA)


def _solve_iteratively(matchups: DataFrame, tolerance: float = 1e-11) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradient. Each iteration joins and aggregates the matchups once.

    The matrix is symmetric with all eigenvalues at least 2, so the iteration converges and each
    rating's error is bounded by the residual norm.
    """
    residual = col("residual")
    direction = col("direction")
    diagonal = col("games") + 2
    teams = stash(
        matchups.groupBy(*_TEAM_KEY)
        .agg(*[F.sum(name).alias(name) for name in _RECORD_COLUMNS])
        .withColumns(
            {
                "rating": lit(0.5),
                "residual": (col("wins") - col("losses")) / 2,
                "direction": lit(0.0),
            }
        )
    )
    previous_rho = 1.0
    while True:
        residual_norm, rho = teams.agg(
            sqrt(F.sum(residual**2)), F.sum(residual**2 / diagonal)
        ).first()
        if residual_norm <= tolerance:
            return teams.select(*_TEAM_KEY, *_RECORD_COLUMNS, "rating")
        teams = teams.withColumn(
            "direction", residual / diagonal + direction * (rho / previous_rho)
        )
        opponents = teams.select(
            *_SEASON_KEY, col("team_name").alias("opponent"), "direction"
        )
        opponent_sums = (
            skew_aware_join(matchups, opponents, [*_SEASON_KEY, "opponent"], "inner")
            .groupBy(*_TEAM_KEY)
            .agg(F.sum(col("games") * direction).alias("pull"))
        )
        teams = stash(
            teams.join(opponent_sums, _TEAM_KEY)
            .withColumn("image", diagonal * direction - col("pull"))
            .drop("pull")
        )
        step_size = rho / teams.agg(F.sum(direction * col("image"))).first()[0]
        teams = teams.withColumns(
            {
                "rating": col("rating") + direction * step_size,
                "residual": residual - col("image") * step_size,
            }
        )
        previous_rho = rho
