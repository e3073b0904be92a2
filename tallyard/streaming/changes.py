"""Change detection across micro-batches and restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyard.functions.rows import to_ddl
from tallyard.operators.changes import ChangeRule
from tallyard.session import cached, run_concurrently
from tallyard.sources.tables import KeyedTable, evenly_sized


def forward_changes(
    batch_df: DataFrame,
    batch_id: int,
    rule: ChangeRule,
    state_folder: str,
    publish_changes: Callable[[DataFrame], None],
    reject_stale: Callable[[DataFrame], None],
) -> None:
    """Publish a micro-batch's state changes, reject stale rows, and upsert the latest state per key.

    State is kept in a table because a per-key Python function would have to collect and sort
    all of a hot key's rows in one task. A retried batch reads the state snapshot that preceded
    it, so it detects the same changes.
    """
    spark = batch_df.sparkSession
    state_table = KeyedTable(
        spark,
        state_folder,
        to_ddl(dict(batch_df.select(*rule.state_columns).dtypes)),
        rule.keys,
    )
    previous_state_df = state_table.read(
        before=batch_id, among=batch_df.select(*rule.keys)
    )
    with cached(rule.mark(batch_df, previous_state_df)) as flagged_df:
        run_concurrently(
            spark,
            lambda: publish_changes(
                evenly_sized(flagged_df.where("changed").drop("changed"))
            ),
            lambda: reject_stale(flagged_df.where("changed is null").drop("changed")),
            lambda: state_table.upsert(rule.last_states(flagged_df), batch_id),
        )
