"""Read folders of JSON files as a stream of documents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    from_json,
    isnull,
    lit,
    size,
    split,
    transform,
    when,
)

from tallyard.functions.documents import JsonPath
from tallyard.operators.parsing import with_parsed_json
from tallyard.operators.unions import union_all
from tallyard.sources.files import stream_files

# In a folder with this name, files with a JSON Lines extension are read whole, like ``.json`` files.
ARRAY_FOLDER = "layout=array"

_WRAPPER_SCHEMA = "documents array<variant>, end_of_file int, fault string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def stream_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every JSON object in the files under a folder, as one ``raw_data`` variant per row.

    Files ending in ``.txt``, ``.jsonl`` or ``.ndjson`` are read as JSON Lines and split across
    tasks, so they can be any size. A ``.json`` file is read whole, since it may hold a multiline
    array; if it is not exactly one JSON value, it falls back to line-by-line parsing, regardless
    of file size. Anything that is not a JSON object is skipped, so a malformed line or file
    never fails a load.

    If a streaming query writes the folder, JSON Lines files are read only once that query has
    committed them, and files from other writers must end in ``.json``.
    """
    stream_text = partial(stream_files, spark, folder, "text", "value string")
    in_array_folder = col("_metadata.file_path").contains(f"/{ARRAY_FOLDER}/")
    lines = stream_text(pathGlobFilter="*.{txt,jsonl,ndjson}").where(~in_array_folder)
    whole_files = stream_text(
        unlogged=True, pathGlobFilter="*.{json,txt,jsonl,ndjson}", wholetext="true"
    )
    text = col("value")
    whole_file_records = (
        whole_files.where(
            in_array_folder | col("_metadata.file_name").endswith(".json")
        )
        .withColumn("parsed", explode(array(_parse_single_json_value(text))))
        .select("parsed", when(isnull("parsed"), split(text, "\n")).alias("value"))
        .withColumn("parsed", explode_outer("parsed"))
        .withColumn("value", explode_outer("value"))
    )
    return (
        with_parsed_json(union_all([whole_file_records, lines]), "value", "line")
        .select(coalesce("parsed", "line").alias("raw_data"))
        .where(JsonPath("raw_data").is_object())
    )


def _parse_single_json_value(text: Column) -> Column:
    """Parse one JSON value into an array, wrapping non-array values. Return null on invalid or trailing content.

    Each element is a separate variant, since a whole array can exceed the variant size limit. Spark's parser
    ignores trailing content, so the text is wrapped in an object with a final sentinel field to detect it.
    """
    is_array = text.rlike(r"\A\s*+\[")
    array_text = when(is_array, text).otherwise(concat(lit("["), text, lit("]")))
    wrapped = from_json(
        concat(lit('{"documents":'), array_text, lit(',"end_of_file":0}')),
        _WRAPPER_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )

    def extract_documents(parsed: Column) -> Column:
        is_complete = parsed["fault"].isNull() & parsed["end_of_file"].isNotNull()
        return when(
            is_complete & (is_array | (size(parsed["documents"]) == 1)),
            parsed["documents"],
        )

    return transform(array(wrapped), extract_documents)[0]
