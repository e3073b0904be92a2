"""Expressions for string cleaning and hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_number,
    initcap,
    lit,
    md5,
    regexp_replace,
    sha2,
    to_json,
    trim,
)

NULL_MARKER = "_null_"


def surrogate_key(*columns: str) -> Column:
    """Build a deterministic surrogate key: the MD5 of the columns cast to strings and joined by ``-``."""
    key_parts = [
        coalesce(col(column).cast("string"), lit(NULL_MARKER)) for column in columns
    ]
    return md5(concat_ws("-", *key_parts))


def fingerprint(value: Column | str) -> Column:
    """Hash a nested value's JSON representation with SHA-256 for equality comparisons."""
    return sha2(to_json(value), 256)


def title_case(text: Column | str) -> Column:
    """Trim surrounding spaces and convert each space-separated word to title case."""
    return initcap(trim(text))


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def format_rupees(amount: Column | str) -> Column:
    """Format an amount like ``Rs.61,234``, rounding half to even to whole rupees."""
    return concat(lit("Rs."), format_number(amount, 0))
