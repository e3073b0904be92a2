"""Row-level helper expressions over multiple columns."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    inline,
    isnotnull,
    lit,
    named_struct,
    when,
)


def all_not_null(*columns: str) -> Column:
    """Check whether all of the given columns are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    labels = [when(condition, lit(label)) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise))


def unpivot_values(
    values: Mapping[str, Column | str], label_col: str, value_col: str
) -> Column:
    """Return a generator expression that unpivots a row into one (label, value) row per entry."""
    entries = [
        named_struct(lit(label_col), lit(name), lit(value_col), column)
        for name, column in values.items()
    ]
    return inline(array(*entries))


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column name to SQL type."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
