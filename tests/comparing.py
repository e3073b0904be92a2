"""Helpers for comparing Spark results with DuckDB results or plain Python rows."""

from __future__ import annotations

import datetime
import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyard.sources.datasets import COLUMNS


def database(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in COLUMNS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def get_domain(function: Callable) -> str:
    """Return the domain that a job or report belongs to."""
    return function.__module__.split(".")[1]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the session time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[map(_to_utc, column.to_pylist()) for column in table.columns]))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """A result has the columns and rows that a DuckDB statement gives over the same data."""
    expected = database(data_dir).execute(sql)
    columns = [column[0] for column in expected.description]
    assert sorted(df.columns) == sorted(columns)
    assert_same_rows(collect_rows(df, *columns), expected.fetchall())


def _to_utc(value: object) -> object:
    return (
        value.astimezone(datetime.UTC)
        if isinstance(value, datetime.datetime)
        else value
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
