"""Define, materialize and test models in a directory of warehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyard.operators.joins import skew_aware_join, bloom_filter_by_keys
from tallyard.operators.quality import count_failures
from tallyard.session import run_concurrently
from tallyard.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """A transformation of named inputs and its materialization strategy.

    A ``view`` is registered as a temp view, a ``table`` is overwritten on each build, an
    ``incremental`` table appends rows with new ``keys``, and an ``inline`` model is only
    passed to downstream models. Tables are also registered as temp views for SQL access.
    """

    kept_as: Literal["view", "table", "incremental", "inline"]
    compute: Callable[..., DataFrame]
    inputs: Sequence[str]
    keys: Sequence[str] = ()


def append_new_rows(
    table: Table, df: DataFrame, keys: Sequence[str], full_refresh: bool = False
) -> DataFrame:
    """Idempotently append rows whose key is not yet in the table, and return the table's contents.

    An initial load or full refresh writes all rows. Existing rows are never updated, duplicate
    keys within a batch are retained, and key comparison is null-safe.
    """
    if full_refresh or not table.folders():
        return table.replace(df)
    existing_df = Table(table.spark, table.path).read()
    if dict(existing_df.dtypes) != dict(df.dtypes):
        raise ValueError(
            f"{table.path} has the columns {existing_df.dtypes}, but the new rows have {df.dtypes}"
        )
    # The table is much larger than a batch, so prune it with a Bloom filter on the batch's keys before shuffling.
    existing_keys = bloom_filter_by_keys(existing_df.select(*keys), df, keys).distinct()
    table.append(
        skew_aware_join(df, existing_keys, keys, "left_anti", nulls_match=True)
    )
    return table.read()


class Warehouse:
    """A collection of tables under one root directory.

    If ``database`` is set, each built table is registered in that database of the session catalog
    so that other sessions and BI tools can query it by name.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root
        self.database = database
        if database:
            spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
            )

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{name}", schema)

    def build(
        self,
        models: Mapping[str, Model],
        sources: Mapping[str, DataFrame],
        selected: Collection[str] = (),
        full_refresh: bool = False,
    ) -> dict[str, DataFrame]:
        """Build all models, or the selected models and their dependencies, and return them by name.

        Models whose inputs are ready are built concurrently.
        """
        pending = _with_ancestors(models, selected or models)
        model_dfs: dict[str, DataFrame] = {}
        while pending:
            available = {**sources, **model_dfs}
            ready = [
                name
                for name in pending
                if all(input_name in available for input_name in models[name].inputs)
            ]
            if not ready:
                raise ValueError(
                    f"the inputs of {pending} are missing or depend on each other"
                )
            actions = [
                partial(self._materialize, name, models[name], available, full_refresh)
                for name in ready
            ]
            model_dfs.update(zip(ready, run_concurrently(self.spark, *actions)))
            pending = [name for name in pending if name not in model_dfs]
        return model_dfs

    def test(self, violations: Mapping[str, DataFrame]) -> DataFrame:
        """Run data tests, store the results, and log any failures.

        Each test's failing rows are registered as the temp view ``violations_of_NAME``.
        """
        for name, df in violations.items():
            df.createOrReplaceTempView(f"violations_of_{name}")
        results = self.table("test_results").replace(count_failures(violations))
        for failed_test in results.where("not passed").collect():
            log.warning(
                "data test %s found %d violations",
                failed_test.check_name,
                failed_test.failures,
            )
        return results

    def _materialize(
        self,
        name: str,
        model: Model,
        available: Mapping[str, DataFrame],
        full_refresh: bool,
    ) -> DataFrame:
        df = model.compute(*[available[input_name] for input_name in model.inputs])
        if model.kept_as == "table":
            df = self.table(name).replace(df)
        elif model.kept_as == "incremental":
            df = append_new_rows(self.table(name), df, model.keys, full_refresh)
        if self.database and model.kept_as in ("table", "incremental"):
            self.table(name).list_in_catalog(self.database, name)
        if model.kept_as != "inline":
            df.createOrReplaceTempView(name)
        return df


def _with_ancestors(
    models: Mapping[str, Model], selected: Collection[str]
) -> list[str]:
    if unknown := [name for name in selected if name not in models]:
        raise ValueError(f"unknown models {unknown}; choose from {list(models)}")
    required = list(dict.fromkeys(selected))
    for name in required:
        required.extend(
            parent
            for parent in models[name].inputs
            if parent in models and parent not in required
        )
    return required
