"""Table-backed event history for streams that need exact results with arbitrarily late events.

Spark's stream joins and session windows require a watermark and drop events that fall behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyard.functions.times import add_seconds
from tallyard.operators.joins import skew_aware_join
from tallyard.sources.tables import Table, evenly_sized


def store_batch_with_lookback(
    spark: SparkSession,
    folder: str,
    events_df: DataFrame,
    batch_id: int,
    key: str,
    margin_seconds: int,
) -> tuple[DataFrame, DataFrame]:
    """Store a micro-batch and return it along with the previously stored events it may affect.

    Those events share a key with the batch and fall within ``margin_seconds`` of its ``event_time``
    range. The range filter is pushed down to the scan, so files outside it are skipped.
    """
    table = Table(
        spark,
        folder,
        events_df.schema,
        merge=lambda df: df.repartitionByRange("event_time", "event_id"),
    )
    table.append(evenly_sized(events_df), batch_id)
    batch_df = table.read_batch(batch_id)
    lower_bound = batch_df.agg(
        add_seconds(F.min("event_time"), -margin_seconds)
    ).scalar()
    upper_bound = batch_df.agg(
        add_seconds(F.max("event_time"), margin_seconds)
    ).scalar()
    history_df = table.read(before=batch_id).where(
        col("event_time").between(lower_bound, upper_bound)
    )
    return batch_df, skew_aware_join(
        history_df, batch_df.select(key).distinct(), [key], "semi"
    )
