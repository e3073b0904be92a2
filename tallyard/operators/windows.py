"""Counting, ranking and gap filling over tumbling time windows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    explode,
    lead,
    lit,
    negative,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    window,
)

from tallyard.functions.numbers import total
from tallyard.functions.rows import unpivot_values
from tallyard.functions.times import utc_date
from tallyard.operators.ranking import get_top_n_per_key


def count_items(
    events: DataFrame,
    time: str,
    window_seconds: int,
    sections: Mapping[str, Column | str],
    sums: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Count events per window across several dimensions at once, in batch or streaming mode.

    Each section maps to a column whose values are its items. Null values are excluded from that
    section's counts. The result has ``window_start``, ``section``, ``item``, ``events``,
    ``first_seen`` (in microseconds, to break ties) and one column per entry in ``sums``.
    """
    temp_cols = {name: f"_summand_{name}" for name in sums or {}}
    sum_inputs = {
        temp_cols[name]: F.col(col) if isinstance(col, str) else col
        for name, col in (sums or {}).items()
    }
    return (
        events.withColumns(sum_inputs)
        .select(time, *temp_cols.values(), unpivot_values(sections, "section", "item"))
        .where(F.col("item").isNotNull())
        .groupBy(window(time, f"{window_seconds} seconds"), "section", "item")
        .agg(
            count("*").alias("events"),
            F.min(unix_micros(time)).alias("first_seen"),
            *[total(temp_col).alias(name) for name, temp_col in temp_cols.items()],
        )
        .select(
            F.col("window.start").alias("window_start"),
            "section",
            "item",
            "events",
            "first_seen",
            *temp_cols,
        )
    )


def merge_counts(counts: DataFrame) -> DataFrame:
    """Merge partial ``count_items`` results from multiple batches into overall aggregates."""
    keys = ["window_start", "section", "item"]
    agg_exprs = [
        (F.min if name == "first_seen" else F.sum)(name).alias(name)
        for name in counts.drop(*keys).columns
    ]
    return counts.groupBy(*keys).agg(*agg_exprs)


def rank_items(
    counts: DataFrame,
    score: Column | str = "events",
    keep: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add a ``ranking`` per window and section, ordered by descending score, then ``first_seen``, then item.

    ``keep`` sets a top-N limit for high-cardinality sections, such as products. These are
    pruned before the shuffle. All other sections are returned in full.
    """
    keys = ["window_start", "section"]
    order_by = [desc(score), "first_seen", "item"]
    ranking = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    if not keep:
        return counts.withColumn("ranking", ranking)
    # In sections without a limit, each item forms its own group, so one top-N pass handles all sections.
    item_group = when(~F.col("section").isin(*keep), F.col("item"))
    top_df = get_top_n_per_key(
        counts.withColumn("_own", item_group),
        [*keys, "_own"],
        order_by,
        max(keep.values()),
    ).drop("_own")
    limit = coalesce(
        *[when(F.col("section") == section, top_n) for section, top_n in keep.items()],
        "ranking",
    )
    return top_df.withColumn("ranking", ranking).where(F.col("ranking") <= limit)


def top_item(score: Column | str = "events", section: str | None = None) -> Column:
    """Return an aggregate over item counts that selects the top-ranked item, optionally within one section."""
    sort_key = struct(negative(score), "first_seen", "item")
    return F.min(
        sort_key if section is None else when(F.col("section") == section, sort_key)
    )["item"]


def fill_empty_windows(
    summary: DataFrame,
    window_seconds: int,
    fill_values: Mapping[str, object] | None = None,
) -> DataFrame:
    """Add a row for each missing window between a UTC day's first and last ``window_start``.

    Added rows default to 0 unless overridden in ``fill_values``. Each row generates the missing
    windows after it, so the summary is computed once and each window partition spans at most a day.
    """
    start = unix_seconds("window_start")
    next_start = lead(start).over(
        Window.partitionBy(utc_date("window_start")).orderBy("window_start")
    )
    window_starts = sequence(
        start,
        coalesce(F.col("_following") - window_seconds, start),
        lit(window_seconds),
    )
    filled_cols = [
        when(F.col("_second") == start, F.col(name))
        .otherwise((fill_values or {}).get(name, 0))
        .alias(name)
        for name in summary.columns
        if name != "window_start"
    ]
    return (
        summary.withColumn("_following", next_start)
        .withColumn("_second", explode(window_starts))
        .select(timestamp_seconds("_second").alias("window_start"), *filled_cols)
    )
