"""Change detection: find the rows that change a key's tracked values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, struct, when

from tallyard.operators.joins import skew_aware_join
from tallyard.operators.ranking import get_latest_records
from tallyard.operators.timeline import Timeline


@dataclass(frozen=True)
class ChangeRule:
    """Rule for detecting changes per key.

    Rows are ordered by ``order``. A row is a change if its ``tracked`` columns differ from the
    previous row's, so A, A, B, A yields three changes. If ``version`` columns are given, a row with a
    lower version than an earlier row is stale. So is a late-arriving row older than its key's stored state.
    """

    keys: Sequence[str]
    order: Sequence[str]
    tracked: Sequence[str]
    version: Sequence[str] = ()

    @property
    def state_columns(self) -> list[str]:
        """The columns persisted as per-key state between batches."""
        return [*self.keys, *self.version, *self.order, *self.tracked]

    def mark(self, df: DataFrame, prior_state: DataFrame | None = None) -> DataFrame:
        """Add a ``changed`` flag to every row, set to null for stale rows.

        ``prior_state`` holds each key's latest state from earlier batches. The last non-stale row is
        also the maximum so far, so one running maximum detects both staleness and changes.
        """
        marked_df = (
            Timeline.of(df, self.keys, self.order)
            .with_earlier_max(self._state(), "_last")
            .rows
        )
        if prior_state is not None:
            marked_df = skew_aware_join(
                marked_df,
                prior_state.select(*self.keys, self._state().alias("_known")),
                self.keys,
            )
            marked_df = marked_df.withColumn("_last", greatest("_last", "_known")).drop(
                "_known"
            )
        current, previous = self._state(), col("_last")
        is_fresh = previous.isNull() | (current["age"] >= previous["age"])
        return marked_df.withColumn(
            "changed", when(is_fresh, ~current["values"].eqNullSafe(previous["values"]))
        ).drop("_last")

    def changes(self, df: DataFrame) -> DataFrame:
        """Return only the changed rows."""
        return self.mark(df).where("changed").drop("changed")

    def last_states(self, marked_df: DataFrame) -> DataFrame:
        """Return each key's latest non-stale state, to pass to ``mark`` as ``prior_state`` for the next batch."""
        fresh_df = marked_df.where(col("changed").isNotNull())
        return get_latest_records(
            fresh_df.select(*self.state_columns),
            self.keys,
            [*self.version, *self.order],
        )

    def _state(self) -> Column:
        sort_key = struct(*self.version, *self.order)
        return struct(sort_key.alias("age"), struct(*self.tracked).alias("values"))
