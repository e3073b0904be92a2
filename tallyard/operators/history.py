"""Slowly changing dimension (SCD) Type 2 history: one row per key and validity interval."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when


def apply_scd2_snapshot(
    current_versions: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    as_of: Column,
) -> DataFrame:
    """Apply a full snapshot to the open SCD2 versions and return the closed, unchanged and new versions.

    A new key opens a version, a deleted key closes one, and a change in the tracked columns does
    both. A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null
    while the version is open. The snapshot must have one row per key and no null keys.
    """
    values = struct(*tracked_columns)
    existing_df = current_versions.select(*keys, "valid_from", values.alias("_old"))
    joined_df = existing_df.join(
        snapshot.select(*keys, values.alias("_new")), list(keys), "full"
    )

    def build_version(
        attributes: Column, valid_from: Column, valid_to: Column
    ) -> Column:
        return struct(
            attributes.alias("_values"),
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
        )

    has_changed = ~col("_old").eqNullSafe(col("_new"))
    existing_version = build_version(
        col("_old"), col("valid_from"), when(has_changed, as_of)
    )
    new_version = build_version(when(has_changed, col("_new")), as_of, lit(None))
    return (
        joined_df.select(*keys, inline(array(existing_version, new_version)))
        .where(col("_values").isNotNull())
        .select(*keys, "_values.*", "valid_from", "valid_to")
    )
