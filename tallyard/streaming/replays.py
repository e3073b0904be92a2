"""Streaming deduplication of redelivered records.

Spark's ``dropDuplicates`` keeps an arbitrary row within a micro-batch and shuffles every duplicate
to the task that owns its key. These operators use aggregations instead, which combine duplicates
before the shuffle and control which row is kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyard.operators.joins import skew_aware_join
from tallyard.operators.parsing import with_json_fields
from tallyard.sources.datasets import LOG_COLUMNS
from tallyard.sources.log import LOG_ORDER
from tallyard.sources.tables import Table, evenly_sized
from tallyard.streaming.schedule import Schedule, checkpoint_path


def start_deduplicated_stream(
    events_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    root: str,
    job_name: str,
    schedule: Schedule,
    forget_after: str | None = None,
    usual_interval: float = 10,
) -> StreamingQuery:
    """Pass each distinct row to ``handler`` once, in the first micro-batch that contains it.

    By default state never expires, so rows and their duplicates may arrive arbitrarily late. To bound
    the state, set ``forget_after`` to a watermark delay (such as ``"30 days"``). Rows whose ``event_time``
    is behind the watermark can no longer be deduplicated, and go to the table ``root/JOB_too_late``.
    """
    checkpoint = checkpoint_path(root, job_name)
    stream_df = (
        events_df.withWatermark("event_time", forget_after)
        if forget_after
        else events_df
    )
    # In a stream, current_timestamp() is the micro-batch timestamp and is stable across retries.
    flagged_df = (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*events_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
    )
    if not forget_after:
        return schedule.start(
            flagged_df.where("_is_new").drop("_is_new"),
            handler,
            checkpoint,
            usual_interval,
            "update",
        )
    late_table = Table(
        events_df.sparkSession, f"{root}/{job_name}_too_late", events_df.schema
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        input_df, on_time_df = (
            batch_df.where(predicate("_is_new")).drop("_is_new")
            for predicate in (isnull, isnotnull)
        )
        late_table.append(
            evenly_sized(
                skew_aware_join(
                    input_df,
                    on_time_df,
                    events_df.columns,
                    "left_anti",
                    nulls_match=True,
                )
            ),
            batch_id,
        )
        handler(batch_df.where("_is_new").drop("_is_new"), batch_id)

    combined_df = flagged_df.unionByName(events_df, allowMissingColumns=True)
    return schedule.start(
        combined_df, route_batch, checkpoint, usual_interval, "update"
    )


def start_first_deliveries(
    records: DataFrame,
    id_field: str,
    output: Table,
    checkpoint: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Copy a log to a table, keeping only the first record in log order per topic and ID.

    Malformed records are dropped, and records without an ID are all kept. The state stores only the
    first log position of each ID. Each micro-batch contains its records plus the first positions of
    their IDs, and only the records at those positions are written.

    Micro-batch order takes precedence over log order, so an original that arrives from a lagging
    partition is dropped if its duplicate has already been written.
    """
    position = struct(*LOG_ORDER)
    first_positions_df = (
        with_json_fields(records, "msg_value", {"id": (id_field, "string")})
        .where("readable")
        .withColumn("batch_time", current_timestamp())
        .groupBy("topic", "id", when(col("id").isNull(), position).alias("anonymous"))
        .agg(F.min(struct("batch_time", position.alias("position"))).alias("first"))
        .select("topic", "first.position.*", lit(True).alias("is_position"))
    )
    combined_df = records.withColumn("is_position", lit(False)).unionByName(
        first_positions_df, allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = batch_df.where(~col("is_position")).join(
            batch_df.where("is_position"), ["topic", *LOG_ORDER], "semi"
        )
        output.append(deduplicated_df.select(*LOG_COLUMNS), batch_id)

    return schedule.start(combined_df, write_batch, checkpoint, output_mode="update")
