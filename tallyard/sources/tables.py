"""File-based tables with atomic, idempotent writes.

Parquet has no transactions, so every write goes to a new directory, named after the batch ID range
it covers, and is committed only once Spark writes its ``_SUCCESS`` marker. Files are never modified
or deleted. Readers therefore never see a partial write, an interrupted run leaves the table
unchanged, and a replayed batch is detected by its ID. Concurrent writers are not supported.

Batch directories are grouped into range partitions (``shelf-*``) of 1,000 batch IDs each. Only
partitions with an active directory are listed, so read and append costs do not grow with table age.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyard.operators.joins import bloom_filter_by_keys
from tallyard.operators.ranking import get_latest_records
from tallyard.sources.storage import escape_glob, has_glob_match, list_paths


class Write(NamedTuple):
    """Metadata for one write: its inclusive batch ID range, output directory and caller-supplied tag."""

    first: int
    last: int
    folder: str
    tag: str


def evenly_sized(rows: DataFrame) -> DataFrame:
    """Rebalance partitions so that sparse output does not produce one small file per input task."""
    return rows.hint("rebalance")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


class Table:
    """A table that supports append and overwrite. Given a schema, it reads as empty before the first write.

    A streaming job appends thousands of times a day, so accumulated appends are compacted into one
    directory, with ``merge`` applied to their rows. Passing ``merge=None`` disables compaction.
    """

    most_folders = 32
    shelf_size = 1000

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = evenly_sized,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._format = file_format
        self._options = dict(options or {})
        self._merge = merge

    def append(
        self, rows: DataFrame, batch_id: int | None = None, tag: str = ""
    ) -> None:
        """Append rows. Batch IDs must increase, and replaying a committed batch is a no-op.

        ``tag`` must not contain hyphens. It is committed with the rows and available from ``writes`` until compaction.
        """
        resolved_batch_id = self.next_batch() if batch_id is None else batch_id
        if self.has_batch(resolved_batch_id):
            return
        if self._merge:
            writes = list(self.writes())
            if writes and resolved_batch_id < writes[0].last:
                raise ValueError(
                    f"batch {resolved_batch_id} comes before batch {writes[0].last} of {self.path}"
                )
            if len(writes) >= self.most_folders:
                self._merge_recent(writes)
        self._write(rows, resolved_batch_id, resolved_batch_id, tag)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Atomically overwrite the table and return the rows read back from storage."""
        self.schema = self.schema or rows.schema
        if batch_id is not None and self.has_batch(batch_id):
            return self.read_batch(batch_id)
        return self._load(
            [self._write(rows, 0, self.next_batch() if batch_id is None else batch_id)]
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch with this ID has ever been committed."""
        return has_glob_match(
            self.spark, self._shelf(batch_id), f"batch-*-{batch_id:08d}-*-*/_SUCCESS"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding batch ``before`` (needed when retrying a batch)."""
        return self._load(self.folders(before))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of the batch that was just appended."""
        return self._load([next(self.writes(batch_id + 1)).folder])

    def next_batch(self) -> int:
        """Return the latest committed batch ID plus one, or 0 if the table does not exist yet."""
        return next((write.last + 1 for write in self.writes()), 0)

    def folders(self, before: int | None = None) -> list[str]:
        """Return the snapshot's data directories, newest first. Any engine can read them."""
        return [write.folder for write in self.writes(before)]

    def writes(self, before: int | None = None) -> Iterator[Write]:
        """Yield the snapshot's committed writes, newest first. Partitions are listed lazily."""
        upper_bound = math.inf if before is None else before
        for min_batch_id, partition_dir in self._shelves():
            for write in (
                self._attempts(partition_dir) if min_batch_id < upper_bound else []
            ):
                if write.last < upper_bound and has_glob_match(
                    self.spark, write.folder, "_SUCCESS"
                ):
                    upper_bound = write.first
                    yield write

    def list_in_catalog(self, database: str, name: str) -> None:
        """Create or replace a persistent view of the current snapshot. Readers switch over atomically."""
        relative_paths = ",".join(
            "/".join(directory.split("/")[-2:]) for directory in self.folders()
        )
        path_glob = f"{escape_glob(self.path)}/{{{relative_paths}}}"
        view = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {self._format}.{_quote_identifier(path_glob)}"
        )

    def superseded(self) -> list[str]:
        """List overwritten, compacted and orphaned directories for retention cleanup once readers finish."""
        active_writes = list(self.writes())
        attempts = [
            write
            for _, partition_dir in self._shelves()
            for write in self._attempts(partition_dir)
        ]
        older_attempts = [
            write
            for write in attempts
            if active_writes and write.last < active_writes[0].last
        ]
        return sorted(
            write.folder for write in older_attempts if write not in active_writes
        )

    def _merge_recent(self, writes: list[Write]) -> None:
        """Compact recent writes into one directory.

        To limit write amplification, an older write is included only if it spans no more batches
        than all the writes selected so far.
        """
        to_compact = writes[: len(writes) // 2 + 1]
        for older_write in writes[len(to_compact) :]:
            if (
                older_write.last - older_write.first
                > to_compact[0].last - to_compact[-1].first
            ):
                break
            to_compact.append(older_write)
        self._write(
            self._merge(self._load([w.folder for w in to_compact])),
            to_compact[-1].first,
            to_compact[0].last,
        )

    def _shelf(self, batch_id: int) -> str:
        return f"{self.path}/shelf-{batch_id - batch_id % self.shelf_size:08d}"

    def _shelves(self) -> list[tuple[int, str]]:
        """Return each partition's starting batch ID and directory, newest first."""
        partition_dirs = list_paths(self.spark, self.path, "shelf-*")
        return sorted(
            (
                (int(directory.rpartition("-")[2]), directory)
                for directory in partition_dirs
            ),
            reverse=True,
        )

    def _attempts(self, partition_dir: str) -> list[Write]:
        """List a partition's writes, committed or not, newest first and then by widest batch range."""
        writes = []
        for directory in list_paths(self.spark, partition_dir, "batch-*"):
            first, last, tag, _attempt_id = directory.split("-")[-4:]
            writes.append(Write(int(first), int(last), directory, tag))
        return sorted(writes, key=lambda write: (-write.last, write))

    def _write(self, rows: DataFrame, first: int, last: int, tag: str = "") -> str:
        output_dir = f"{self._shelf(last)}/batch-{first:08d}-{last:08d}-{tag}-{uuid.uuid4().hex[:12]}"
        options = {
            **self._options,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        rows.write.format(self._format).options(**options).save(output_dir)
        return output_dir

    def _load(self, directories: Sequence[str]) -> DataFrame:
        if directories:
            paths = [escape_glob(directory) for directory in directories]
            return self.spark.read.load(
                paths, self._format, self.schema, **self._options
            )
        if self.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return self.spark.createDataFrame([], self.schema).limit(0)


class KeyedTable:
    """A merge-on-read table with one current row per key.

    An upsert writes only the changed rows, and reads deduplicate to the latest row per key. Small
    upserts are compacted as they accumulate, which bounds the read cost.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.keys = list(keys)
        self.changes = Table(
            spark,
            path,
            f"{schema}, _batch bigint, _present boolean",
            merge=self._latest,
        )

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        remove: DataFrame | None = None,
    ) -> None:
        """Atomically upsert ``rows`` and delete the keys in ``remove``. A key present in both is upserted."""
        resolved_batch_id = self.changes.next_batch() if batch_id is None else batch_id
        changes_df = rows.withColumn("_present", lit(True))
        if remove is not None:
            tombstones_df = remove.select(
                *self.keys, lit(False).alias("_present")
            ).distinct()
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.changes.append(
            changes_df.withColumn("_batch", lit(resolved_batch_id).cast("bigint")),
            resolved_batch_id,
        )

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding batch ``before``.

        ``among`` restricts the result to the given values of some key columns. A Bloom filter prunes rows
        at the scan, which avoids shuffling the whole table even when the batch is too large to broadcast.
        """
        df = self.changes.read(before)
        if among is not None:
            # Cast to the table's key types: equal values only hash identically if their types match.
            keys_df = among.select(
                *(
                    col(name).try_cast(df.schema[name].dataType)
                    for name in among.columns
                )
            )
            candidates_df = bloom_filter_by_keys(df, keys_df, among.columns)
            df = candidates_df.join(among.distinct(), among.columns, "semi").select(
                *df.columns
            )
        if len(self.changes.folders(before)) > 1:
            df = self._latest(df)
        return df.where("_present").drop("_batch", "_present")

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return get_latest_records(changes_df, self.keys, ["_batch", "_present"])
