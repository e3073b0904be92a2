"""Strictly typed access to JSON documents in variant columns, and JSON serialization."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    try_variant_get,
    when,
)

# Variant types accepted when reading a JSON value as each SQL type.
_ACCEPTED_VARIANT_TYPES = {
    "string": ["STRING"],
    "int": ["BIGINT"],
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
}

# Components of an ISO-8601 timestamp.
_DATE_HOUR_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

_OUTPUT_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True, eq=False)
class JsonPath:
    """A path into a JSON document, e.g. ``JsonPath("raw_data")["score.fullTime"]["home"]``.

    Spark's built-in readers coerce types, so ``7`` can become a string and ``"12.5"`` a number.
    That would hide upstream type errors, so ``typed`` returns null on a mismatch instead.
    """

    variant: Column | str
    path: str = "$"

    def __getitem__(self, key: str | int) -> JsonPath:
        return JsonPath(
            self.variant,
            self.path + (f"[{key}]" if isinstance(key, int) else f".{key}"),
        )

    def coerced(self, sql_type: str) -> Column:
        """Cast the value to ``sql_type`` using Spark's coercion rules, returning null on failure."""
        return try_variant_get(self.variant, self.path, sql_type)

    def typed(self, sql_type: str) -> Column:
        """Return the value if its JSON type matches ``sql_type``, otherwise null."""
        if sql_type == "timestamp":
            return parse_iso_timestamp(self.coerced("string"))
        variant_type = schema_of_variant(self.coerced("variant"))
        if sql_type == "double":
            variant_type = substring_index(variant_type, "(", 1)
        return when(
            variant_type.isin(_ACCEPTED_VARIANT_TYPES[sql_type]), self.coerced(sql_type)
        )

    def fields(self, field_specs: Mapping[str, tuple[str, str]]) -> list[Column]:
        """Extract typed columns given a mapping of column name to ``(path, SQL type)``."""
        return [
            self[path].typed(sql_type).alias(name)
            for name, (path, sql_type) in field_specs.items()
        ]

    def elements(self) -> Column:
        """Return the array elements as variants, or null if the value is not an array."""
        return self.coerced("array<variant>")

    def length(self) -> Column:
        """Return the array length, or null if the value is not an array."""
        return array_size(self.coerced("array<struct<>>"))

    def is_object(self) -> Column:
        """Check whether the value is a JSON object."""
        return self.coerced("struct<>").isNotNull()

    def is_present(self) -> Column:
        """Check whether the path exists in the document. JSON null counts as present."""
        return self.coerced("variant").isNotNull()

    def is_filled(self) -> Column:
        """Check whether the value is present and not JSON null."""
        return self.coerced("string").isNotNull()


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with an explicit time zone, returning null for any other input."""
    with_seconds = regexp_extract(
        text,
        rf"\A{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_TIMEZONE_PATTERN}\z",
        0,
    )
    without_seconds = regexp_extract(
        text, rf"\A{_DATE_HOUR_MINUTE_PATTERN}{_TIMEZONE_PATTERN}\z", 0
    )
    padded = regexp_replace(without_seconds, _DATE_HOUR_MINUTE_PATTERN, "$0:00")
    return coalesce(with_seconds.try_cast("timestamp"), padded.try_cast("timestamp"))


def to_json_object(*columns: Column | str) -> Column:
    """Serialize columns as a JSON object with explicit nulls and microsecond-precision UTC timestamps."""
    return to_json(struct(*columns), _OUTPUT_OPTIONS)
