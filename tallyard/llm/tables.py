"""Schemas and reader for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources.datasets import table_path
from tallyard.sources.files import read_parquet, repartition_if_few_files

COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>", "label": "bigint"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}
_CPU_INTENSIVE_TABLES = ("documents", "pages")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema. Narrower numeric types in the files are widened."""
    path = table_path(data_dir, table_name)
    df = read_parquet(spark, path, COLUMNS[table_name])
    return (
        repartition_if_few_files(df, path)
        if table_name in _CPU_INTENSIVE_TABLES
        else df
    )
