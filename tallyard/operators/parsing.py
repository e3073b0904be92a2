"""Parse untrusted JSON once per row.

The optimizer inlines a column's expression into every filter that references it, so filtering on
five JSON fields would parse each document six times. It never pushes a filter below the generator
that produces the filtered column, so these operators use a single-element ``explode`` as a
predicate pushdown barrier. All of them support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    is_valid_utf8,
    length,
    lit,
    substring,
    try_parse_json,
    when,
)

from tallyard.functions.documents import JsonPath, parse_iso_timestamp
from tallyard.functions.rows import to_ddl

_END_SENTINEL = "_end_of_parsed_text"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}

# Matches the text that ``from_json`` produces when it coerces a non-string JSON value to a string.
_JSON_VALUE_PATTERN = r'\A(?:[{\["]|(?:true|false|-?\d[\d.eE+-]*+)\z)'


def with_parsed_json(df: DataFrame, input_column: str, output_column: str) -> DataFrame:
    """Parse a string or binary column into a variant column, which is null unless the input is one UTF-8 JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed as
    the first element of an array and accepted only if the second element is the end sentinel.
    """
    text = col(input_column).cast("string")
    wrapped_text = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":0}}]'))
    value = when(
        JsonPath(output_column)[1][_END_SENTINEL].is_present(),
        JsonPath(output_column)[0].coerced("variant"),
    )
    parsed_df = df.withColumn(
        output_column, when(is_valid_utf8(text), try_parse_json(wrapped_text))
    )
    return parsed_df.withColumn(output_column, explode(array(value)))


def with_json_fields(
    df: DataFrame, input_column: str, field_specs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Extract top-level JSON fields as typed columns, and add the ``is_json`` and ``readable`` flags.

    ``field_specs`` maps each output column to ``(JSON field, SQL type)``. A value is readable if it is a
    single JSON object. Equivalent to ``with_parsed_json`` followed by ``JsonPath.typed``, but about twice
    as fast: nearly every record is a well-typed object, which ``from_json`` reads in a single pass. Only
    the remaining records fall back to variant parsing.
    """
    strict = col("_plain")
    fallback = JsonPath("_other")
    columns = {
        "is_json": strict.isNotNull() | fallback.is_present(),
        "readable": strict.isNotNull() | fallback.is_object(),
    }
    for name, (field, sql_type) in field_specs.items():
        value = (
            parse_iso_timestamp(strict[field])
            if sql_type == "timestamp"
            else strict[field]
        )
        columns[name] = when(strict.isNotNull(), value).otherwise(
            fallback[field].typed(sql_type)
        )
    parsed_df = _with_strict_json_struct(df, input_column, dict(field_specs.values()))
    parsed_df = parsed_df.withColumn("_other", when(strict.isNull(), col(input_column)))
    return (
        with_parsed_json(parsed_df, "_other", "_other")
        .withColumns(columns)
        .drop("_plain", "_other")
    )


def filter_without_reparsing(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns that are expensive to extract, without re-evaluating their expressions."""
    return (
        df.withColumn("_passes", explode(array(condition)))
        .where("_passes")
        .drop("_passes")
    )


def _with_strict_json_struct(
    df: DataFrame, input_column: str, schema: Mapping[str, str]
) -> DataFrame:
    """Parse JSON fields into the ``_plain`` struct, which is null wherever ``from_json`` might be too lenient.

    A sentinel field is inserted before the final brace. It is parsed only if that brace closes the
    first object, which rules out trailing content.
    """
    raw = col(input_column).cast("binary")
    text = col(input_column).cast("string")
    struct = col("_plain")
    text_with_sentinel = concat(
        substring(raw, 1, length(raw) - 1).cast("string"),
        lit(f',"{_END_SENTINEL}":0}}'),
    )
    read_schema = {
        field: "string" if sql_type == "timestamp" else sql_type
        for field, sql_type in schema.items()
    }
    parsed = from_json(
        text_with_sentinel,
        to_ddl({**read_schema, _END_SENTINEL: "int", "_fault": "string"}),
        _STRICT_JSON_OPTIONS,
    )
    needs_fallback = struct["_fault"].isNotNull() | struct[_END_SENTINEL].isNull()
    for field in (field for field, sql_type in schema.items() if sql_type == "string"):
        needs_fallback |= struct[field].rlike(_JSON_VALUE_PATTERN)
    looks_like_object = text.startswith("{") & text.endswith("}") & is_valid_utf8(text)
    parsed_df = df.withColumn("_plain", when(looks_like_object, parsed))
    return parsed_df.withColumn(
        "_plain", explode(array(when(needs_fallback, None).otherwise(struct)))
    )
