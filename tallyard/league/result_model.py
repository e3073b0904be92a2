"""A model that predicts home win, draw and away win probabilities.

A team's strength is its mean goal margin, stored in a table because the number of teams is unbounded.
Multinomial logistic regression maps the difference between two strengths to three probabilities.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from tallyard.league.marts import match_result
from tallyard.league.teams import unpivot_team_results
from tallyard.operators.calendar import get_holdout_cutoff
from tallyard.operators.joins import skew_aware_join
from tallyard.sources.models import FittedModel
from tallyard.sources.storage import stash

REQUIRED_COLUMNS = (
    "match_date",
    "league_code",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
)
OUTCOMES = {"p_home": "HOME_WIN", "p_draw": "DRAW", "p_away": "AWAY_WIN"}

# Shrink each team's strength toward 0 by adding this many pseudo-draws; unseen teams have strength 0.
_PRIOR_MATCH_COUNT = 8
# Clip goal margins to this value, since larger ones carry no extra signal about a team.
_MAX_MARGIN = 5
_MIN_PROBABILITY = 1e-4


def split_matches(
    matches: DataFrame, holdout_days: int = 60
) -> tuple[DataFrame, DataFrame]:
    """Add ``match_result`` to finished matches and split them into training (before the cutoff) and holdout sets."""
    results = stash(matches.withColumn("match_result", match_result()))
    is_training = col("match_date") < get_holdout_cutoff(
        results, "match_date", holdout_days
    )
    return results.where(is_training), results.where(~is_training)


def fit(training: DataFrame) -> FittedModel:
    """Estimate team strengths and fit a logistic regression on the strength difference.

    Training features use leave-one-out strengths to prevent target leakage. The regression is
    weighted by counts per strength difference, rounded to 0.01 goals. One pseudo-observation per
    outcome is added at zero difference, so all three classes are present even with sparse history.
    """
    teams = stash(
        unpivot_team_results(training)
        .groupBy("league_code", "team_name")
        .agg(
            count("*").alias("games"),
            F.sum(_clip_margin(col("margin"))).alias("margins"),
        )
    )
    own_margin = _clip_margin(col("home_score").cast("bigint") - col("away_score"))
    label = array_position(lit(list(OUTCOMES.values())), col("match_result")) - 1
    counts = (
        _with_strength_diff(training, teams, own_margin, own_games=1)
        .groupBy(F.round("gap", 2).alias("gap"), label.alias("label"))
        .count()
    )
    prior = training.sparkSession.range(len(OUTCOMES), numPartitions=1).select(
        lit(0.0), "id", lit(1)
    )
    assembler = VectorAssembler(inputCols=["gap"], outputCol="features")
    regression = LogisticRegression(
        family="multinomial", weightCol="count", regParam=0.001, tol=1e-5
    )
    regression_model = regression.fit(assembler.transform(counts.union(prior)))
    return FittedModel(PipelineModel([assembler, regression_model]), {"teams": teams})


def score(model: FittedModel, matches: DataFrame) -> DataFrame:
    """Add ``p_home``, ``p_draw`` and ``p_away`` to matches, using only the league and team names."""
    scored = model.pipeline.transform(
        _with_strength_diff(matches, model.tables["teams"], lit(0), own_games=0)
    )
    probs = vector_to_array(col("probability"))
    remaining_mass = 1 - len(OUTCOMES) * _MIN_PROBABILITY
    smoothed_probs = [
        (probs[i] * remaining_mass + _MIN_PROBABILITY).alias(name)
        for i, name in enumerate(OUTCOMES)
    ]
    return scored.select(*matches.columns, *smoothed_probs)


def evaluate(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compute mean log loss for the model and for a baseline that predicts the training class frequencies."""

    def log_loss(probs: Column) -> Column:
        label_probs = [
            when(col("match_result") == result, probs[name])
            for name, result in OUTCOMES.items()
        ]
        return avg(-log(coalesce(*label_probs)))

    priors = [
        avg((col("match_result") == result).cast("double")).alias(name)
        for name, result in OUTCOMES.items()
    ]
    return scored.withColumn("usual", training.agg(struct(*priors)).scalar()).agg(
        count("*").alias("scored_rows"),
        log_loss(struct(*OUTCOMES)).alias("log_loss"),
        log_loss(col("usual")).alias("baseline_log_loss"),
    )


def _clip_margin(margin: Column) -> Column:
    return least(greatest(margin, lit(-_MAX_MARGIN)), lit(_MAX_MARGIN))


def _with_strength_diff(
    matches: DataFrame, teams: DataFrame, own_margin: Column, own_games: int
) -> DataFrame:
    """Add ``gap``, home strength minus away strength, excluding the match's own contribution from both."""
    strengths = []
    for side, side_margin in (("home", own_margin), ("away", -own_margin)):
        team_col = f"{side}_team"
        games_col = f"{side}_games"
        margins_col = f"{side}_margins"
        matches = skew_aware_join(
            matches,
            teams.toDF("league_code", team_col, games_col, margins_col),
            ["league_code", team_col],
        )
        strengths.append(
            zeroifnull(
                (col(margins_col) - side_margin)
                / (col(games_col) - own_games + _PRIOR_MATCH_COUNT)
            )
        )
    return matches.withColumn("gap", strengths[0] - strengths[1])
