"""Streaming monitor for each job's throughput, errors and health per window, including idle windows."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    timestamp_seconds,
    transform,
    unix_date,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.numbers import total
from tallyard.functions.rows import unpivot_values
from tallyard.functions.times import DAY, utc_date, window_start
from tallyard.shop.events import WINDOW_SECONDS, is_topic
from tallyard.shop.intake import INPUT_SPECS, decode_for_jobs
from tallyard.sources.log import Log
from tallyard.sources.tables import KeyedTable, Table
from tallyard.streaming.schedule import Schedule, QueryStarter, checkpoint_path

_KEY_COLUMNS = ["job", "window_start"]
_METRICS = ("processed", "errors")
_COUNTS_SCHEMA = "job string, window_start timestamp, processed bigint, errors bigint"
_ROW_SCHEMA = (
    f"{_COUNTS_SCHEMA}, total_processed bigint, total_errors bigint, healthy boolean"
)


class Monitor:
    """Consumes the log with the same validation as the three jobs. Its output can be read while it runs.

    A late record updates its own window and the running totals of all later ones. In live mode, the monitor
    also writes a heartbeat to ``pulses`` per wall-clock window, to distinguish an idle log from a failed monitor.
    """

    def __init__(self, spark: SparkSession, root: str, seconds: int = WINDOW_SECONDS):
        if DAY % seconds:
            raise ValueError("the monitor's windows must divide a day")
        self.spark = spark
        self.root = root
        self.seconds = seconds
        self.windows = KeyedTable(
            spark, f"{root}/monitor/windows", _ROW_SCHEMA, _KEY_COLUMNS
        )
        self.pulses = Table(spark, f"{root}/monitor/pulses", _ROW_SCHEMA)
        self._tallies = Table(
            spark, f"{root}/monitor/tallies", _COUNTS_SCHEMA, merge=_sum_metrics
        )

    def starts(self, log: Log, schedule: Schedule) -> list[QueryStarter]:
        """Return the query starters for the schedule, including the heartbeat query in live mode."""
        return [
            partial(self._start_tallies, log),
            *([self._start_pulse] if schedule.live else []),
        ]

    def read(self) -> DataFrame:
        """Return the per-window metrics, plus any heartbeats after the latest window."""
        windows = self.windows.read()
        is_later = coalesce(
            col("window_start") > windows.agg(F.max("window_start")).scalar(), lit(True)
        )
        return windows.unionByName(self.pulses.read().where(is_later))

    def _start_tallies(self, log: Log, schedule: Schedule) -> StreamingQuery:
        error_flags = {
            spec.job: when(is_topic(*spec.topics), isnotnull(spec.error()))
            for spec in INPUT_SPECS
        }
        window = window_start("arrived_at", self.seconds).alias("window_start")
        validation_results = decode_for_jobs(log.stream(), INPUT_SPECS).select(
            window, unpivot_values(error_flags, "job", "refused")
        )
        return schedule.start_uncached(
            validation_results,
            self._restate,
            checkpoint_path(self.root, "monitor"),
            self.seconds,
        )

    def _restate(self, validation_results: DataFrame, batch_id: int) -> None:
        counts = count_if(~col("refused")).alias("processed"), count_if(
            "refused"
        ).alias("errors")
        self._tallies.append(
            validation_results.groupBy(_KEY_COLUMNS).agg(*counts), batch_id
        )
        # Also recompute the previous latest day, whose windows may now extend to midnight.
        affected_windows = self._tallies.read_batch(batch_id).select("window_start")
        affected_windows = affected_windows.union(
            self._tallies.read(before=batch_id).agg(F.max("window_start"))
        )
        if start_date := affected_windows.agg(utc_date(F.min("window_start"))).first()[
            0
        ]:
            existing = self.windows.read(before=batch_id).where(
                utc_date("window_start") >= start_date
            )
            self.windows.upsert(
                health_by_window(
                    self._tallies.read(), self.seconds, start_date
                ).subtract(existing),
                batch_id,
            )

    def _start_pulse(self, schedule: Schedule) -> StreamingQuery:
        def write_heartbeat(_ticks: DataFrame, _batch_id: int) -> None:
            window_index = (
                int(datetime.datetime.now(datetime.UTC).timestamp()) // self.seconds
            )
            jobs = self.spark.range(1, numPartitions=1).select(
                explode(lit([spec.job for spec in INPUT_SPECS]))
            )
            counts = self._tallies.read().unionByName(
                jobs.toDF("job"), allowMissingColumns=True
            )
            totals = counts.groupBy("job").agg(
                timestamp_seconds(lit(window_index * self.seconds)).alias(
                    "window_start"
                ),
                *[lit(0).cast("bigint").alias(name) for name in _METRICS],
                *[total(name).alias(f"total_{name}") for name in _METRICS],
            )
            self.pulses.append(
                totals.withColumn("healthy", col("total_errors") == 0), window_index
            )

        ticks = self.spark.readStream.format("rate").option("numPartitions", 1).load()
        return schedule.start_uncached(
            ticks,
            write_heartbeat,
            checkpoint_path(self.root, "monitor_pulse"),
            self.seconds,
        )


def health_by_window(
    tallies: DataFrame, seconds: int, start_date: datetime.date
) -> DataFrame:
    """Return metrics and running totals for every window from ``start_date`` on, skipping days without records.

    Totals are carried forward between days, so a window partition holds at most one day for one job.
    """
    epoch_seconds = unix_seconds("window_start")
    job_window = Window.partitionBy("job")
    day_start = unix_date("day").cast("bigint") * DAY
    daily_counts = tallies.groupBy("job", utc_date("window_start").alias("day")).agg(
        F.min(epoch_seconds).alias("first"),
        F.max(epoch_seconds).alias("last"),
        *[F.sum(name).alias(name) for name in _METRICS],
    )
    daily_ranges = daily_counts.select(
        "job",
        "day",
        greatest(day_start, F.min("first").over(job_window)).alias("first"),
        least(day_start + DAY - seconds, F.max("last").over(job_window)).alias("last"),
        *[
            (F.sum(name).over(job_window.orderBy("day")) - col(name)).alias(
                f"earlier_{name}"
            )
            for name in _METRICS
        ],
    )
    window_starts = transform(
        sequence("first", "last", lit(seconds)), lambda start: timestamp_seconds(start)
    )
    time_spine = daily_ranges.where(col("day") >= start_date).withColumn(
        "window_start", explode(window_starts)
    )
    running_window = Window.partitionBy("job", "day").orderBy("window_start")
    totals = [
        (col(f"earlier_{name}") + F.sum(name).over(running_window)).alias(
            f"total_{name}"
        )
        for name in _METRICS
    ]
    filled = time_spine.join(
        _sum_metrics(tallies.where(utc_date("window_start") >= start_date)),
        _KEY_COLUMNS,
        "left",
    ).fillna(0)
    return filled.select(*_KEY_COLUMNS, *_METRICS, *totals).withColumn(
        "healthy", col("total_errors") == 0
    )


def _sum_metrics(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(_KEY_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in _METRICS]
    )
