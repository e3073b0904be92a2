"""Replay corrected dead-letter records through the jobs that rejected them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyard.functions.numbers import total
from tallyard.functions.times import window_start
from tallyard.operators.joins import skew_aware_join
from tallyard.operators.ranking import get_earliest_records
from tallyard.operators.unions import union_all
from tallyard.session import cached
from tallyard.shop.consumers import DEAD_LETTER_SOURCE_COLUMNS, REPLAY, Consumer
from tallyard.sources.datasets import LOG_COLUMNS

# One metric per job, as (metric name, report section, report item, report column).
_METRICS_BY_JOB = {
    "analytics": ("revenue", "orders", "all", "total_revenue"),
    "inventory": ("units", "total", "all", "units"),
    "fraud": ("alerts", "total", "alerts_raised", "events"),
}


def replay(job: Consumer, mends: DataFrame) -> None:
    """Recover each of a job's dead letters using the earliest correction in ``mends`` that it accepts.

    A recovered record keeps its log position and arrival time, so it counts in its original window.
    Appending the recovered records is the commit point. All downstream updates derive from that
    batch, so an interrupted replay is completed first. The job's stream must not be running.
    """
    _apply_latest_batch(job)
    dead_letters = job.dead_letters().select(
        *DEAD_LETTER_SOURCE_COLUMNS, col("failed_at").alias("arrived_at")
    )
    candidates = (
        skew_aware_join(mends, dead_letters, DEAD_LETTER_SOURCE_COLUMNS, "inner")
        .withColumnsRenamed(dict(zip(DEAD_LETTER_SOURCE_COLUMNS, LOG_COLUMNS)))
        .withColumn("msg_key", lit(None).cast("binary"))
    )
    recovered = get_earliest_records(
        job.intake.accepted(candidates),
        ["topic", "partition_no", "msg_offset"],
        ["mended_at", "mend_id"],
    )
    job.recovered.append(recovered.select(*LOG_COLUMNS))
    _apply_latest_batch(job)


def build_recovery_report(jobs: Sequence[Consumer]) -> DataFrame:
    """Count initially processed, recovered and unrecovered records per job and window, with restated metrics."""
    job_dfs = []
    for job in jobs:
        metric_name, section, item, column = _METRICS_BY_JOB[job.intake.job]
        reports = job.reports.read()
        window_seconds = job.settings.window_seconds
        metric_rows = reports.where((col("section") == section) & (col("item") == item))
        sources = {
            "taken": reports.where(job.is_record_total()).select(
                "window_start", "events"
            ),
            metric_name: metric_rows.select("window_start", column),
            "recovered": job.recovered.read().select(
                window_start("arrived_at", window_seconds), lit(1)
            ),
            "still_dead": job.dead_letters().select(
                window_start("failed_at", window_seconds), lit(1)
            ),
        }
        job_metrics = union_all(
            df.toDF("window_start", name) for name, df in sources.items()
        )
        job_dfs.append(job_metrics.withColumn("job", lit(job.intake.job)))
    sums = [
        total(name).alias(name)
        for name in ("recovered", "still_dead", "revenue", "units", "alerts")
    ]
    processed = (total("taken") - total("recovered")).alias("processed")
    return union_all(job_dfs).groupBy("job", "window_start").agg(processed, *sums)


def _apply_latest_batch(job: Consumer) -> None:
    if (batch_id := job.recovered.next_batch() - 1) >= 0:
        with cached(job.decode(job.recovered.read_batch(batch_id))) as decoded:
            job.process(decoded, batch_id, REPLAY)
