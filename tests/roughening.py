"""Generate a fuzzed copy of the sample tables as synthetic test data.

Keys and timestamps are sampled from small value pools, so ties and duplicates are common. Columns
and JSON fields are nulled, dropped or given a different type far more often than in real data.
"""

from __future__ import annotations

import csv
import datetime
import io
import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tallyard.sources.datasets import COLUMNS
from tests.building import DataFolder

# Columns that identify a row, and non-nullable columns.
_CSV_POSITION = ("file_name", "record_no", "dataset")
_PRESERVED_COLUMNS = {
    "event_id",
    "topic",
    "partition_no",
    "msg_offset",
    "poll_id",
    "endpoint",
    "mend_id",
    *_CSV_POSITION,
}
_NON_NULL_COLUMNS = set(
    "arrived_at mended_at load_date extract_date fetched_at competition_code season_year".split()
)
_JSON_EDGE_CASES = [None, "", " ", "7", 7, 0, -3, 2.5, 2.0, True, [], {}, "né 😀"]
_CSV_EDGE_CASES = [
    "",
    " ",
    "0",
    "-3",
    "2.5",
    "n/a",
    "2024-02-30",
    "2024-03-01",
    'a,"b"\\',
    "x\r\ny\r",
    "#né 😀",
]
_TIME_OFFSETS = [
    datetime.timedelta(seconds=seconds)
    for seconds in (0, 0, 0.000001, 3, 10, 1800, 3600)
]


def write_fuzzed_copy(source: Path, target: DataFolder, seed: int) -> None:
    """Write a fuzzed copy of every source table to the target data folder."""
    rng = random.Random(seed)
    value_pools: dict[str, list] = {}
    for name in COLUMNS:
        rows = pq.read_table(source / f"{name}.parquet").to_pylist()
        if "event_id" in COLUMNS[name]:
            # Rows sharing an event_id must stay identical, so deduplicate, fuzz, then add duplicates.
            rows = list({row["event_id"]: row for row in rows}.values())
        for row in rows:
            for column in sorted(row.keys() - _PRESERVED_COLUMNS):
                row[column] = _fuzz_column(column, row[column], rng, value_pools)
        if (
            name.endswith("_events")
            or name.startswith("market_")
            and name != "market_csv_records"
        ):
            rows += rng.choices(rows, k=len(rows) // 4)
        rng.shuffle(rows)
        target.land(name, rows[::2])
        target.land(name, rows[1::2])


def _fuzz_column(
    column: str, value: object, rng: random.Random, value_pools: dict[str, list]
) -> object:
    if column == "record_text":
        return _fuzz_csv(value, rng, value_pools)
    if column in ("msg_value", "payload"):
        try:
            document = json.loads(value)
        except (TypeError, ValueError):
            return value
        rate = rng.choice([0, 0.001, 0.08])
        text = json.dumps(
            _fuzz_json("", document, rate, rng, value_pools),
            indent=rng.choice([None, None, 1]),
        )
        return text.encode() if column == "msg_value" else text
    if column not in _NON_NULL_COLUMNS and rng.random() < 0.08:
        return None
    value = _maybe_reuse_value(f"{column} {type(value)}", value, rng, value_pools)
    return (
        value + rng.choice(_TIME_OFFSETS)
        if isinstance(value, datetime.datetime)
        else value
    )


def _fuzz_csv(record: str, rng: random.Random, value_pools: dict[str, list]) -> str:
    fields = next(csv.reader(io.StringIO(record, newline="")))
    fuzzed_fields = [
        (
            rng.choice(_CSV_EDGE_CASES)
            if rng.random() < 0.08
            else _maybe_reuse_value(
                f"field {index} of {len(fields)}", field, rng, value_pools
            )
        )
        for index, field in enumerate(fields)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fuzzed_fields)
    return buffer.getvalue().removesuffix("\r\n")


def _fuzz_json(
    path: str,
    value: object,
    rate: float,
    rng: random.Random,
    value_pools: dict[str, list],
) -> object:
    if rng.random() < rate:
        return rng.choice(_JSON_EDGE_CASES)
    if isinstance(value, dict):
        retained_keys = [key for key in value if rng.random() >= rate / 2]
        return {
            key: _fuzz_json(f"{path}.{key}", value[key], rate, rng, value_pools)
            for key in retained_keys
        }
    if isinstance(value, list):
        return [_fuzz_json(path, element, rate, rng, value_pools) for element in value]
    return _maybe_reuse_value(path, value, rng, value_pools) if rate else value


def _maybe_reuse_value(
    pool_key: str, value: object, rng: random.Random, value_pools: dict[str, list]
) -> object:
    pool = value_pools.setdefault(pool_key, [])
    if len(pool) < 3 and value not in pool:
        pool.append(value)
    return rng.choice(pool) if rng.random() < 0.4 else value
