"""Batch and streaming readers for file sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.rows import to_ddl
from tallyard.sources.storage import (
    list_file_sizes,
    escape_glob,
    has_glob_match,
    is_folder,
)

# Maximum micro-batch size when processing a backlog, e.g. ``200g``. Defaults to 256 MiB per core.
BATCH_BYTES_SETTING = "spark.tallyard.maxBytesPerTrigger"
_BATCH_BYTES_PER_CORE = 256 * 1024**2

# Compressed JSON of about this size takes long enough to parse to justify a separate task.
_MIN_BYTES_PER_TASK = 128 * 1024
# Spark automatically splits files larger than this.
_SPLIT_SIZE = 128 * 1024 * 1024


def read_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the declared columns from a Parquet file or directory.

    Subdirectories named ``column=value`` support partition pruning. Others are plain file containers.
    """
    reader = spark.read.schema(to_ddl(columns)).options(
        **_file_lookup_options(spark, path)
    )
    return reader.parquet(escape_glob(path)).select(*columns)


def stream_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Stream the declared columns from Parquet. A partitioned directory needs at least one partition at startup."""
    return stream_files(
        spark, path, "parquet", to_ddl(columns), **_file_lookup_options(spark, path)
    ).select(*columns)


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    unlogged: bool = False,
    **options: str,
) -> DataFrame:
    """Stream a single file, or all existing and new files under a directory, processing each once.

    If Spark's file sink writes the directory, only files committed to its metadata log are read.
    Set ``unlogged`` to bypass the log and read every file.
    """
    # By default Spark ignores files much older than the newest, which would drop files copied in late.
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d", **options}
    default_batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    options["maxBytesPerTrigger"] = spark.conf.get(
        BATCH_BYTES_SETTING, str(default_batch_bytes)
    )
    pattern = escape_glob(path.rstrip("/"))
    if unlogged or not is_folder(spark, path):
        # Braces turn the path into a glob, which forces a file listing and can match a single file.
        parent, slash, name = pattern.rpartition("/")
        pattern = f"{parent}{slash}{{{name}}}"
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(pattern)
    )


def repartition_if_few_files(df: DataFrame, path: str) -> DataFrame:
    """Repartition rows that are expensive to parse if their files are too few and too small to use all cores.

    Larger inputs are returned unchanged, so this never shuffles more than one split per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = list_file_sizes(df.sparkSession, path, cores)
    num_partitions = min(cores, sum(file_sizes) // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if len(file_sizes) * 2 <= num_partitions
        and 0 < sum(file_sizes) < cores * _SPLIT_SIZE
        else df
    )


def _file_lookup_options(spark: SparkSession, path: str) -> dict[str, str]:
    return {
        "recursiveFileLookup": "false" if has_glob_match(spark, path, "*=*") else "true"
    }
