"""Read CSV files with a header row and an explicit schema."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    explode,
    get,
    lit,
    lower,
    make_valid_utf8,
    raise_error,
    size,
    substring_index,
    translate,
    when,
)

from tallyard.functions.csv_fields import parse_field, split_record, unquote
from tallyard.sources.storage import escape_glob

# Quotes are escaped by doubling, backslashes are literal, fields may span lines and whitespace is preserved.
# A header that does not match the declared columns, in order, is an error.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}

# Patterns for quoted field content and for a whole field. A quote that does not start a field is literal.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")[^,]*+)'

_NO_SPLIT_SETTINGS = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], str(2**40)
)
_RECORDS_PER_BATCH = 4096


def read_csv_records(
    spark: SparkSession,
    folder: str,
    columns: Mapping[str, str],
    line_sep: str = "\n",
    precise_timestamps: bool = False,
    most_lines: int = 100_000,
) -> DataFrame:
    """Read a folder of CSV files into typed rows, adding ``file_name`` and ``broken_text`` columns.

    ``broken_text`` holds the raw text of a malformed record (wrong field count or invalid quoting)
    and is null otherwise. Fields are read as strings first, so an unparseable value just becomes null.

    A quoted field may span lines. If it is not properly closed within ``most_lines`` lines, only its
    opening line is marked malformed and parsing resumes on the next. Spark's CSV reader would absorb the
    following records instead. As with that reader, each file streams through one task regardless of size.
    """
    text, fields = col("text"), col("fields")
    is_well_formed = text.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z") & (
        size(fields) == len(columns)
    )
    return (
        _read_lines_in_order(spark, folder, line_sep)
        .mapInArrow(
            _make_line_joiner(line_sep.encode(), most_lines),
            "file_path string, is_header boolean, text binary",
        )
        .withColumn("text", make_valid_utf8(text.cast("string")))
        .where(
            when(
                col("is_header"), _assert_header(text, list(columns)).isNotNull()
            ).otherwise(True)
        )
        .withColumn("fields", explode(array(split_record(text))))
        .select(
            *[
                parse_field(
                    unquote(get(fields, index)), sql_type, precise_timestamps
                ).alias(name)
                for index, (name, sql_type) in enumerate(columns.items())
            ],
            substring_index("file_path", "/", -1).alias("file_name"),
            when(~is_well_formed, text).alias("broken_text"),
        )
    )


def _read_lines_in_order(spark: SparkSession, folder: str, line_sep: str) -> DataFrame:
    """Read lines in a separate session configured not to split files. The job fails if a file is split anyway."""
    no_split_session = spark.newSession()
    for key, value in _NO_SPLIT_SETTINGS.items():
        no_split_session.conf.set(key, value)
    is_first_split = col("_metadata.file_block_start") == 0
    path = when(is_first_split, col("_metadata.file_path")).otherwise(
        raise_error("a CSV file must not be split")
    )
    lines = no_split_session.read.text(escape_glob(folder), lineSep=line_sep)
    return lines.select(path.alias("file_path"), col("value").cast("binary"))


def _make_line_joiner(
    line_sep: bytes, most_lines: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the function that joins lines into records, as a closure so executors do not need this package."""
    opens_quote = re.compile(
        rf'(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}'.encode()
    ).fullmatch
    leaves_quote_open = re.compile(
        rf'{_QUOTED_CONTENT_PATTERN}(?:",(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN})?'.encode()
    ).fullmatch
    closes_quote = re.compile(
        rf'{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+'.encode()
    ).fullmatch

    def iter_records(lines: Iterator[bytes]) -> Iterator[bytes]:
        lookahead: deque[bytes] = deque()

        def read_line() -> bytes | None:
            return lookahead.popleft() if lookahead else next(lines, None)

        for line in iter(read_line, None):
            record_lines = [line]
            if b'"' in line and opens_quote(line):
                for next_line in iter(read_line, None):
                    record_lines.append(next_line)
                    if len(record_lines) >= most_lines or not leaves_quote_open(
                        next_line
                    ):
                        break
                if not closes_quote(record_lines[-1]):
                    lookahead.extendleft(reversed(record_lines[1:]))
                    record_lines = [line]
            yield line_sep.join(record_lines)

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, lines in groupby(rows, key=lambda row: row[0]):
            records = filter(None, iter_records(line for _, line in lines))
            is_header = True
            while chunk := list(
                islice(records, 1 if is_header else _RECORDS_PER_BATCH)
            ):
                metadata = {
                    "file_path": pa.repeat(path, len(chunk)),
                    "is_header": pa.repeat(is_header, len(chunk)),
                }
                yield pa.record_batch(
                    {**metadata, "text": pa.array(chunk, pa.binary())}
                )
                is_header = False

    return join_lines


def _assert_header(header: Column, column_names: Sequence[str]) -> Column:
    """Return an expression that is null if the header matches the columns in order, and fails the job otherwise."""
    matches_schema = (
        lower(translate(header, '"\ufeff', "")) == ",".join(column_names).lower()
    )
    return assert_true(
        matches_schema,
        concat(lit("CSV header does not conform to the schema: "), "file_path"),
    )
