"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallyard.functions.rows import all_not_null
from tallyard.operators.unions import union_all


def find_rows_with_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows with a null in any of the given columns."""
    return df.where(~all_not_null(*columns))


def find_duplicate_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain a null."""
    return _count_keys(df, *columns).where(col("row_count") > 1)


def find_orphan_keys(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str | None = None
) -> DataFrame:
    """Return non-null foreign keys that have no matching parent row, with their ``row_count``.

    Both sides are reduced to one row per key before the join, so hot keys cause no skew.
    """
    parent_keys = parent.select(col(parent_column or column).alias(column)).distinct()
    return _count_keys(child, column).join(parent_keys, column, "left_anti")


def find_invalid_values(
    df: DataFrame, column: str, allowed_values: Collection[object]
) -> DataFrame:
    """Return rows where the column is non-null and not in ``allowed_values``."""
    return df.where(col(column).isNotNull() & ~col(column).isin(list(allowed_values)))


def count_failures(violations: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check with ``check_name``, ``failures`` and ``passed``.

    Failures are reported rather than raised, so every check runs even if others fail.
    """
    failure_counts = [
        df.agg(lit(name).alias("check_name"), count("*").alias("failures"))
        for name, df in violations.items()
    ]
    return union_all(failure_counts).withColumn("passed", col("failures") == 0)


def _count_keys(df: DataFrame, *columns: str) -> DataFrame:
    return (
        df.where(all_not_null(*columns))
        .groupBy(*columns)
        .agg(count("*").alias("row_count"))
    )
