"""Window reports updated incrementally from partial counts, so late records are never dropped."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank

from tallyard.operators.joins import skew_aware_join
from tallyard.operators.unions import union_all
from tallyard.operators.windows import merge_counts
from tallyard.sources.tables import Table


class WindowReports:
    """Stores a job's versioned window reports and their underlying partial counts.

    Each batch's counts are stored once. The affected windows are then re-aggregated from all their
    counts, and ``build_reports`` turns the totals into reports that supersede earlier versions.
    A window is therefore reported on its first record and updated whenever more arrive.
    Each of the ``sources`` has its own batch ID sequence, and only one may run at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        build_reports: Callable[[DataFrame], DataFrame],
        sources: Sequence[str],
    ):
        self._spark = spark
        self._folders = {source: f"{folder}/counts/{source}" for source in sources}
        self._finish = build_reports
        self.editions = Table(
            spark,
            f"{folder}/reports",
            f"{schema}, edition bigint",
            merge=_get_latest_versions,
        )

    def add(self, counts: DataFrame, batch_id: int, source: str) -> None:
        """Apply one batch of ``count_items`` output. Replaying a batch leaves the reports unchanged."""
        tables = {
            name: Table(self._spark, folder, counts.schema, merge=_compact_counts)
            for name, folder in self._folders.items()
        }
        source_table = tables.pop(source)
        source_table.append(counts, batch_id)
        totals_df = source_table.read_batch(batch_id)
        if source_table.folders(before=batch_id) or any(
            table.folders() for table in tables.values()
        ):
            history_df = union_all(
                [
                    source_table.read(before=batch_id),
                    *(table.read() for table in tables.values()),
                ]
            )
            totals_df = merge_counts(
                totals_df.unionByName(
                    _filter_to_affected_windows(history_df, totals_df)
                )
            )
        version = self.editions.next_batch()
        self.editions.append(
            self._finish(totals_df).withColumn("edition", lit(version).cast("bigint")),
            version,
        )

    def read(self) -> DataFrame:
        """Return the latest report for each window. Safe to call while the job is running."""
        reports_df = self.editions.read()
        return (
            _get_latest_versions(reports_df)
            if len(self.editions.folders()) > 1
            else reports_df
        ).drop("edition")


def _filter_to_affected_windows(counts: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter counts to the batch's windows, pushing their time range down to the scan to skip other files."""
    min_start, max_start = (
        batch_df.agg(agg_func("window_start")).scalar() for agg_func in (F.min, F.max)
    )
    in_range_df = counts.where(col("window_start").between(min_start, max_start))
    return skew_aware_join(
        in_range_df,
        batch_df.select("window_start").distinct(),
        ["window_start"],
        "semi",
    )


def _compact_counts(counts: DataFrame) -> DataFrame:
    return merge_counts(counts).orderBy("window_start", "section", "item")


def _get_latest_versions(reports: DataFrame) -> DataFrame:
    version_rank = rank().over(
        Window.partitionBy("window_start").orderBy(desc("edition"))
    )
    return reports.withColumn("_age", version_rank).where("_age = 1").drop("_age")
