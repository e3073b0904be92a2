"""Triggers, micro-batch handlers and lifecycle management for streaming queries."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyard.session import cached, setting

log = logging.getLogger(__name__)

_AQE_SETTING = "spark.sql.adaptive.enabled"
_POLL_SECONDS = 0.05
_GRACE_SECONDS = 30


@dataclass(frozen=True)
class Schedule:
    """Trigger and shutdown settings for a streaming job.

    By default the job processes all available input and exits, which suits cron. A ``live`` job
    runs for ``duration`` seconds or until interrupted. ``every`` overrides the job's default
    trigger interval, in seconds. On shutdown the job processes any input that arrived since its
    last batch, unless ``drain`` is false. Both modes share checkpoints.
    """

    live: bool = False
    every: float | None = None
    duration: float | None = None
    drain: bool = True

    def __post_init__(self) -> None:
        if not self.live and (self.every is not None or self.duration is not None):
            raise ValueError("only a live job has an interval or a duration")

    def writer(
        self, stream_df: DataFrame, checkpoint: str, usual_interval: float
    ) -> DataStreamWriter:
        """Build a writer with this schedule's trigger, using ``checkpoint`` as checkpoint location and query name."""
        writer = stream_df.writeStream.queryName(checkpoint).option(
            "checkpointLocation", checkpoint
        )
        if not self.live:
            return writer.trigger(availableNow=True)
        interval_seconds = usual_interval if self.every is None else self.every
        return writer.trigger(
            processingTime=f"{int(interval_seconds * 1000)} milliseconds"
        )

    def start(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        checkpoint: str,
        usual_interval: float = 10,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler(batch_df, batch_id)`` for every non-empty micro-batch.

        Each batch is cached so it is computed once for all outputs. After a failure the same rows are
        replayed with the same batch ID, which the handler passes to its tables for idempotent writes.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark disables AQE for stateful streams. Restore it so the handler's batch queries
            # can split skewed partitions and avoid writing one file per shuffle partition.
            with setting(
                batch_df.sparkSession,
                _AQE_SETTING,
                stream_df.sparkSession.conf.get(_AQE_SETTING),
            ), cached(batch_df):
                # count() evaluates every partition, which stateful operators need in order to commit.
                if batch_df.count():
                    handler(batch_df, batch_id)

        writer = self.writer(stream_df, checkpoint, usual_interval)
        return writer.outputMode(output_mode).foreachBatch(process_batch).start()

    def start_uncached(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        checkpoint: str,
        usual_interval: float = 10,
    ) -> StreamingQuery:
        """Start a stateless query with a single output. Batches are not cached and may be empty."""
        return (
            self.writer(stream_df, checkpoint, usual_interval)
            .foreachBatch(handler)
            .start()
        )

    def run(self, *starters: QueryStarter) -> None:
        """Run queries on this schedule, blocking until the input is exhausted or the duration elapses."""
        self.run_stages(starters)

    def run_stages(self, *stages: Sequence[QueryStarter]) -> None:
        """Run dependent stages of queries: concurrently when live, otherwise sequentially."""
        if self.live:
            self._run_until_done(list(chain(*stages)))
        if self.drain or not self.live:
            for starters in stages:
                ONCE._run_until_done(starters)

    def _run_until_done(self, starters: Sequence[QueryStarter]) -> None:
        """Start and await queries. If one fails, even during startup, stop the others and raise its error."""
        queries: list[StreamingQuery] = []
        try:
            for start_query in starters:
                queries.append(start_query(self))
            if self.live:
                with suppress(KeyboardInterrupt):
                    _await_queries(
                        queries, math.inf if self.duration is None else self.duration
                    )
                log.info("stopping %d streams", len(queries))
                for query in queries:
                    _stop_between_batches(query)
            else:
                _await_queries(queries, math.inf)
        finally:
            for query in queries:
                query.stop()


QueryStarter = Callable[[Schedule], StreamingQuery]

ONCE = Schedule()


def checkpoint_path(root: str, job_name: str) -> str:
    """Return a job's checkpoint location. Jobs that share an output folder must use separate checkpoints."""
    return f"{root}/checkpoints/{job_name}"


def _await_queries(queries: Sequence[StreamingQuery], timeout_seconds: float) -> None:
    deadline = time.monotonic() + timeout_seconds
    while queries and time.monotonic() < deadline:
        time.sleep(_POLL_SECONDS)
        terminated = [query for query in queries if not query.isActive]
        for query in terminated:
            query.awaitTermination()
        queries = [query for query in queries if query not in terminated]


def _stop_between_batches(query: StreamingQuery) -> None:
    """Stop a query, giving its active micro-batch a grace period. An interrupted batch is replayed on restart."""
    deadline = time.monotonic() + _GRACE_SECONDS
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        time.sleep(_POLL_SECONDS)
    query.stop()
