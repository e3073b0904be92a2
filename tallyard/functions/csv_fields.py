"""Expressions for splitting a column of CSV records and casting the fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

# Matches a comma and the following field. Possessive quantifiers avoid a stack overflow on very long fields.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'

# Accepted formats for types where Spark's casts are too lenient.
_TYPE_PATTERNS = {
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "double": r"\s*[+-]?[\d.]+([eE][+-]?\d+)?\s*",
}


def split_record(record: Column | str) -> Column:
    """Split a CSV record into an array of fields, preserving their quotes.

    ``from_csv`` is unsuitable because it truncates a record at U+FFFF and drops the text before a NUL.
    """
    return regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_field(
    text: Column, sql_type: str, allow_fractional_seconds: bool = False
) -> Column:
    """Cast a field to ``sql_type``, returning null if it is empty or malformed.

    Timestamps are parsed as UTC and must have whole seconds unless ``allow_fractional_seconds`` is set.
    """
    if sql_type == "string":
        return nullif(text, lit(""))
    if sql_type in _TYPE_PATTERNS:
        fraction_pattern = (
            r"(\.\d+)?" if allow_fractional_seconds and sql_type == "timestamp" else ""
        )
        text = regexp_extract(
            text, rf"\A{_TYPE_PATTERNS[sql_type]}{fraction_pattern}\z", 0
        )
    if sql_type == "timestamp":
        text = concat(text, lit("Z"))
    return text.try_cast(sql_type)
