"""A logistic regression model that predicts which payment attempts fail."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    lower,
    trim,
    when,
)

from tallyard.functions.rows import all_not_null
from tallyard.functions.times import utc_hour
from tallyard.operators.calendar import get_holdout_cutoff
from tallyard.shop.events import has_status
from tallyard.shop.fraud import DEFAULT_THRESHOLDS
from tallyard.sources.models import FittedModel
from tallyard.sources.storage import escape_glob, new_scratch_path

_FEATURES = ("method", "new_account", "amount_band", "time_of_day")
_MIN_PROBABILITY = 1e-6


def split_attempts(
    payments: DataFrame, holdout_days: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Split distinct completed attempts, labeled by ``failed``, into a training set and a latest-days holdout."""
    completed = payments.where(
        has_status("success", "failed") & all_not_null("event_time")
    )
    is_training = col("event_time") < get_holdout_cutoff(
        completed, "event_time", holdout_days, whole_days=True
    )
    attempts = completed.select(
        "event_id",
        "event_time",
        "payment_method",
        "amount",
        "account_age_days",
        has_status("failed").alias("failed"),
    ).distinct()
    return attempts.where(is_training), attempts.where(~is_training)


def fit(attempts: DataFrame) -> FittedModel:
    """Fit the failure model on payment method, account age, amount band and time of day.

    All features are categorical, so one pass aggregates the attempts to a count per combination, and
    the optimizer iterates over only those counts. A pseudocount of 0.5 is added for each label, which
    keeps the fit well defined when the training data is small or contains only one class.
    """
    counts = (
        _with_features(attempts)
        .groupBy(*_FEATURES, col("failed").cast("double").alias("label"))
        .count()
    )
    prior = (
        attempts.sparkSession.range(2, numPartitions=1)
        .toDF("label")
        .withColumn("count", lit(0.5))
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=4096
    )
    estimator = LogisticRegression(weightCol="count", regParam=0.005, tol=1e-4)
    model = estimator.fit(
        hasher.transform(counts.unionByName(prior, allowMissingColumns=True))
    )
    # The training summary references the session, which cannot be serialized to executors once it has observed metrics.
    # Saving and reloading the model drops the summary.
    model_path = new_scratch_path(attempts.sparkSession, "model")
    model.save(model_path)
    return FittedModel(
        PipelineModel([hasher, LogisticRegressionModel.load(escape_glob(model_path))])
    )


def score(model: FittedModel, payments: DataFrame) -> DataFrame:
    """Add ``failure_probability`` to payments, using only features available at the time of the attempt."""
    probability = vector_to_array(col("probability"))[1]
    clipped_probability = least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    scored = model.pipeline.transform(_with_features(payments))
    return scored.select(
        *payments.columns, clipped_probability.alias("failure_probability")
    )


def evaluate(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Return the mean log loss of scored attempts and of a baseline that predicts the training failure rate."""

    def log_loss(probability: Column) -> Column:
        return avg(-log(when(col("failed"), probability).otherwise(1 - probability)))

    return scored.withColumn(
        "usual", training.agg(avg(col("failed").cast("double"))).scalar()
    ).agg(
        count("*").alias("scored_rows"),
        log_loss(col("failure_probability")).alias("log_loss"),
        log_loss(col("usual")).alias("baseline_log_loss"),
    )


def _with_features(payments: DataFrame) -> DataFrame:
    feature_exprs = (
        lower(trim("payment_method")),
        DEFAULT_THRESHOLDS.is_new_account(),
        floor(log2("amount")),
        floor(utc_hour("event_time") / 6),
    )
    return payments.withColumns(
        {name: expr.cast("string") for name, expr in zip(_FEATURES, feature_exprs)}
    )
