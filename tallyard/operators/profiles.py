"""Profile the paths in a collection of JSON documents by type and frequency."""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline

from tallyard.functions.documents import JsonPath
from tallyard.operators.joins import skew_aware_join
from tallyard.operators.parsing import with_parsed_json
from tallyard.sources.storage import stash

# Maximum nesting depth supported by Spark's JSON parser.
_MAX_DEPTH = 1000


def profile_json_paths(
    df: DataFrame, group_keys: Sequence[str], json_column: str, time: str
) -> DataFrame:
    """Compute occurrence counts and first and last seen times per group, ``path`` and ``json_type``.

    Only JSON objects are profiled. The root path is ``$``; object fields append ``.name`` and array elements
    append ``[]``. ``document_share`` is the fraction of the group's documents that contain the path and type.
    """
    documents = with_parsed_json(df, json_column, "_document").where(
        JsonPath("_document").is_object()
    )
    profile = stash(
        documents.select(*group_keys, time, inline(_value_counts(col(json_column))))
        .groupBy(*group_keys, "path", "json_type")
        .agg(
            F.sum("_count").alias("occurrences"),
            F.count("*").alias("documents"),
            F.min(time).alias("first_seen"),
            F.max(time).alias("last_seen"),
        )
    )
    group_sizes = profile.where(col("path") == "$").select(
        *group_keys, col("documents").alias("_size")
    )
    document_share = (col("documents") / col("_size")).alias("document_share")
    return skew_aware_join(profile, group_sizes, group_keys, nulls_match=True).select(
        *group_keys,
        "path",
        "json_type",
        "occurrences",
        "documents",
        document_share,
        "first_seen",
        "last_seen",
    )


def _value_counts(json_text: Column) -> Column:
    """Count the values in a valid JSON object by path and type, in a single traversal.

    Column expressions cannot recurse, so this runs as a Python UDF. It is defined as a closure so
    executors do not need this package installed.
    """
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        float: "number",
        bool: "boolean",
        type(None): "null",
    }
    result_type = pa.list_(
        pa.struct({"path": pa.string(), "json_type": pa.string(), "_count": pa.int64()})
    )

    def count_paths(document: dict) -> list[tuple[bytes, str, int]]:
        counts = defaultdict(int)
        stack = [(b"$", [document])]
        while stack:
            path, values = stack.pop()
            fields, elements = defaultdict(list), []
            for value in values:
                value_type = type(value)
                counts[path, value_type] += 1
                if value_type is dict:
                    for name, field_value in value.items():
                        fields[name].append(field_value)
                elif value_type is list:
                    elements += value
            for name, field_values in fields.items():
                # An escaped lone surrogate cannot be encoded as UTF-8. Replace it with "?" to match Spark's parser.
                stack.append(
                    (path + b"." + name.encode("utf-8", "replace"), field_values)
                )
            if elements:
                stack.append((path + b"[]", elements))
        return [
            (path, json_types[value_type], count)
            for (path, value_type), count in counts.items()
        ]

    def count_paths_in_batch(batch: pa.Array) -> pa.Array:
        # Python 3.11 counts JSON nesting depth against the recursion limit.
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * _MAX_DEPTH))
        parse = json.JSONDecoder(parse_int=float).raw_decode
        return pa.array(
            (count_paths(parse(text.as_py().lstrip())[0]) for text in batch),
            result_type,
            size=len(batch),
        )

    count_paths_udf = arrow_udf(
        count_paths_in_batch,
        "array<struct<path string, json_type string, _count bigint>>",
    )
    return count_paths_udf(json_text.cast("string"))
