"""Predict an order's delivery time in days from features available at purchase.

A linear regression on the promised delivery time and route gives a base prediction. Per-seller mean
residuals are stored in a lookup table, since the number of sellers is unbounded.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    percentile_approx,
    when,
    zeroifnull,
)

from tallyard.functions.rows import all_not_null
from tallyard.functions.times import DAY, time_between
from tallyard.market.staging import merge_duplicates_by_key
from tallyard.operators.calendar import get_holdout_cutoff
from tallyard.operators.joins import skew_aware_join
from tallyard.sources.models import FittedModel
from tallyard.sources.storage import stash

# Shrink each seller's mean residual as if the seller had this many extra orders with zero residual.
_PRIOR_ORDER_COUNT = 5


def build_order_facts(
    orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return one row per order with the model inputs and the actual delivery time for training and evaluation."""
    item_summary = items.groupBy("order_id").agg(
        F.min("seller_id").alias("seller_id"),
        avg(col("freight_value").cast("double")).alias("freight"),
    )
    joined = merge_duplicates_by_key(orders, "order_id").join(
        item_summary, "order_id", "left"
    )
    joined = skew_aware_join(
        joined, merge_duplicates_by_key(customers, "customer_id"), ["customer_id"]
    )
    joined = skew_aware_join(
        joined, merge_duplicates_by_key(sellers, "seller_id"), ["seller_id"]
    )
    delivery_days = time_between(
        "order_purchase_timestamp", "order_delivered_customer_date", DAY
    )
    return joined.select(
        "order_id",
        "customer_state",
        "seller_id",
        "seller_state",
        "freight",
        time_between(
            "order_purchase_timestamp", "order_estimated_delivery_date", DAY
        ).alias("promised_days"),
        col("order_purchase_timestamp").alias("purchased_at"),
        col("order_delivered_customer_date").alias("delivered_at"),
        when(delivery_days >= 0, delivery_days).alias("actual_days"),
    )


def split_orders(
    facts: DataFrame, holdout_days: int = 60
) -> tuple[DataFrame, DataFrame]:
    """Split orders into a training set delivered before the cutoff and a holdout set placed at or after it."""
    facts = stash(facts)
    cutoff = get_holdout_cutoff(facts, "purchased_at", holdout_days)
    training = facts.where(all_not_null("actual_days") & (col("delivered_at") < cutoff))
    return training, facts.where(col("purchased_at") >= cutoff)


def fit(training: DataFrame) -> FittedModel:
    """Fit the regression in one pass over the orders, then compute each seller's smoothed mean residual.

    Two dummy rows with near-zero weight keep the fit defined when the training set is empty.
    """
    dummy_rows = training.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("actual_days"), lit(1e-3).alias("weight")
    )
    examples = _with_features(
        training.withColumn("weight", lit(1.0)).unionByName(
            dummy_rows, allowMissingColumns=True
        )
    )
    feature_cols = [name for name in examples.columns if name.startswith("x_")]
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=1024
    )
    regression = LinearRegression(
        labelCol="actual_days", weightCol="weight", regParam=0.05, solver="normal"
    )
    pipeline = PipelineModel([hasher, regression.fit(hasher.transform(examples))])
    mean_residual = F.sum(col("actual_days") - col("prediction")) / (
        count("*") + _PRIOR_ORDER_COUNT
    )
    seller_residuals = (
        pipeline.transform(_with_features(training))
        .groupBy("seller_id")
        .agg(mean_residual.alias("seller_days"))
    )
    return FittedModel(pipeline, {"sellers": stash(seller_residuals)})


def score(model: FittedModel, facts: DataFrame) -> DataFrame:
    """Add ``predicted_days`` to order facts. It is never null or negative."""
    predictions = model.pipeline.transform(
        _with_features(skew_aware_join(facts, model.tables["sellers"], ["seller_id"]))
    )
    predicted_days = greatest(col("prediction") + zeroifnull("seller_days"), lit(0.0))
    return predictions.select(*facts.columns, predicted_days.alias("predicted_days"))


def evaluate(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the predictions and of a baseline that predicts the training median."""
    actual = col("actual_days")
    return scored.withColumn(
        "usual", training.agg(percentile_approx(actual, 0.5)).scalar()
    ).agg(
        count(actual).alias("scored_rows"),
        avg(F.abs(actual - col("predicted_days"))).alias("mean_absolute_error"),
        avg(F.abs(actual - col("usual"))).alias("baseline_mean_absolute_error"),
    )


def _with_features(facts: DataFrame) -> DataFrame:
    """Add feature columns. Out-of-range ``promised_days`` is treated as missing so outliers cannot skew the fit."""
    promised_days = when(col("promised_days").between(0, 365), col("promised_days"))
    log_freight = log1p("freight")
    return facts.withColumns(
        {
            "x_promise": zeroifnull(promised_days),
            "x_no_promise": promised_days.isNull().cast("double"),
            "x_freight": zeroifnull(log_freight),
            "x_no_freight": log_freight.isNull().cast("double"),
            "x_from": col("seller_state"),
            "x_to": col("customer_state"),
            "x_same_state": col("seller_state") == col("customer_state"),
        }
    )
