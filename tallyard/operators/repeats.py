"""Replicate rows according to a count column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, explode, least, lit, sequence


def repeat_rows(
    df: DataFrame, count_column: str, run_length: int = 65_536
) -> DataFrame:
    """Repeat each row ``count_column`` times and drop that column. Counts must be positive.

    Copies are generated in chunks of at most ``run_length`` to avoid materializing one large array.
    """
    remaining = explode(sequence(count_column, lit(1), lit(-run_length)))
    copies = explode(
        array_repeat(lit(True), least(count_column, lit(run_length)).cast("int"))
    )
    return (
        df.withColumn(count_column, remaining)
        .withColumn(count_column, copies)
        .drop(count_column)
    )
