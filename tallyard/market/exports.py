"""Read marketplace exports from a data directory, regardless of source format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyard.market.staging import TEXT_DATASETS, latest_extract, parse_csv_records
from tallyard.sources.datasets import read_table


def read_exports(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named datasets as typed DataFrames, including all loads and extracts."""
    return [
        (
            parse_csv_records(read_table(spark, data_dir, "market_csv_records"), name)
            if name in TEXT_DATASETS
            else read_table(spark, data_dir, f"market_{name}")
        )
        for name in names
    ]


def read_current(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named datasets like ``read_exports``, but filter customers to the latest extract."""
    tables = read_exports(spark, data_dir, *names)
    return [
        latest_extract(df) if name == "customers" else df
        for name, df in zip(names, tables)
    ]
