"""Hadoop file system helpers and scratch storage shared by all executors."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape the glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern, or an empty list if the folder is missing."""
    file_system, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    # Join the paths into one string in the JVM to avoid several Py4J calls per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(path)
    )
    joined = paths and getattr(spark._jvm, "scala.Predef").genericWrapArray(
        paths
    ).mkString("\0")
    return sorted(joined.split("\0")) if joined else []


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under a folder matches a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return bool(file_system.globStatus(path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_file_sizes(spark: SparkSession, path: str, max_files: int) -> list[int]:
    """Return the sizes in bytes of up to ``max_files`` non-empty files at or under a path."""
    file_system, root = _resolve_hadoop_path(spark, path)
    files = file_system.listFiles(root, True)
    sizes = []
    while len(sizes) < max_files and files.hasNext():
        if size := files.next().getLen():
            sizes.append(size)
    return sizes


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under a path."""
    file_system, root = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(root).getLength()


def concatenate_files(
    spark: SparkSession,
    part_paths: Sequence[str],
    target_path: str,
    header: bytes = b"",
) -> None:
    """Concatenate part files into one file, writing the header once and skipping it in each part."""
    file_system, path = _resolve_hadoop_path(spark, target_path)
    with closing(file_system.create(path, True)) as output_stream:
        output_stream.write(header)
        for part in (
            _resolve_hadoop_path(spark, part_path)[1] for part_path in part_paths
        ):
            with closing(file_system.open(part)) as input_stream:
                input_stream.seek(len(header))
                input_stream.transferTo(output_stream)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it is missing, so a stream can watch it before the first file arrives."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, where data outlives any executor.

    Only a local session may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyard-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def stash(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared scratch storage and read it back.

    Use this to reuse an expensive result across branches, or to truncate lineage in a loop.
    Unlike a cache, the copy survives executor loss and gives the join planner size statistics.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "stash")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(escape_glob(folder))


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
