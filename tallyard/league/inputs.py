"""Readers for the league feeds in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyard.league.staging import MATCH_TOPIC, STANDINGS_TOPIC, parse_raw_documents
from tallyard.sources.datasets import read_table, stream_table
from tallyard.streaming.schedule import Schedule


def read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed API responses as a batch DataFrame."""
    return read_table(spark, data_dir, "league_payloads", to_parse=True)


def stream_polls(spark: SparkSession, data_dir: str, schedule: Schedule) -> DataFrame:
    """Read the landed API responses as a streaming DataFrame."""
    return stream_table(spark, data_dir, "league_payloads", spread=not schedule.live)


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from the match and standings topics."""
    return read_table(spark, data_dir, "league_log", to_parse=True)


def read_match_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read match records from the log as raw documents."""
    return parse_raw_documents(read_log(spark, data_dir), MATCH_TOPIC)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read standings snapshots from the log as raw documents."""
    return parse_raw_documents(read_log(spark, data_dir), STANDINGS_TOPIC)
