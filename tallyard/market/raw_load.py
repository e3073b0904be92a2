"""Load directories of CSV exports into typed raw tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from tallyard.functions.rows import to_ddl
from tallyard.market.staging import DATASETS, TYPED_DATASETS
from tallyard.session import cached, run_concurrently
from tallyard.sources.csv_files import read_csv_records
from tallyard.sources.storage import has_glob_match
from tallyard.sources.tables import Table


class RawTables:
    """Manage a raw table and a rejected-records table for each dataset under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.loaded = {
            name: Table(spark, f"{root}/raw_{name}", to_ddl(schema))
            for name, schema in DATASETS.items()
        }
        self.rejected = {
            name: Table(
                spark, f"{root}/rejected_{name}", "file_name string, record_text string"
            )
            for name in DATASETS
        }

    def load(
        self, export_dir: str, line_end: str = "\n", batch_id: int | None = None
    ) -> list[str]:
        """Load each dataset found under ``export_dir`` and return the loaded dataset names.

        Each dataset is a directory of CSV files with headers. Tables are overwritten, or appended to
        idempotently if ``batch_id`` is given. No cleaning is applied: duplicates are kept and text is not
        trimmed. Records with the wrong field count go to the rejected table with their raw text, and
        unparseable fields are loaded as null.
        """
        datasets = [
            name for name in DATASETS if has_glob_match(self.spark, export_dir, name)
        ]
        tasks = [
            partial(
                self._load_dataset, name, f"{export_dir}/{name}", line_end, batch_id
            )
            for name in datasets
        ]
        run_concurrently(self.spark, *tasks)
        return datasets

    def read(self) -> dict[str, DataFrame]:
        """Return the raw tables keyed by dataset name, as expected by the warehouse build."""
        return {name: table.read() for name, table in self.loaded.items()}

    def report(self) -> DataFrame:
        """Count loaded rows, rejected rows and null fields in loaded rows for each non-empty dataset."""
        stats_dfs = []
        for name, df in self.read().items():
            null_count = expr(
                " + ".join(f"int(`{column}` is null)" for column in DATASETS[name])
            )
            stats_dfs.append(df.select(lit(name), lit(True), null_count))
            stats_dfs.append(
                self.rejected[name].read().select(lit(name), lit(False), lit(0))
            )
        return (
            reduce(DataFrame.union, stats_dfs)
            .toDF("dataset", "is_loaded", "nulls")
            .groupBy("dataset")
            .agg(
                count_if("is_loaded").alias("loaded_rows"),
                count_if(~col("is_loaded")).alias("rejected_rows"),
                F.sum("nulls").alias("null_fields"),
            )
        )

    def _load_dataset(
        self, name: str, dataset_dir: str, line_end: str, batch_id: int | None
    ) -> None:
        records = read_csv_records(
            self.spark, dataset_dir, DATASETS[name], line_end, name in TYPED_DATASETS
        )
        corrupt_text = col("broken_text")
        write = Table.replace if batch_id is None else Table.append
        with cached(records):
            rejected_df = records.where(corrupt_text.isNotNull()).select(
                "file_name", corrupt_text.alias("record_text")
            )
            write(self.rejected[name], rejected_df, batch_id)
            write(
                self.loaded[name],
                records.where(corrupt_text.isNull()).select(*DATASETS[name]),
                batch_id,
            )
