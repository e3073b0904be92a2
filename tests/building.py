"""Builders for small test inputs. All users, orders, clubs and payloads are synthetic."""

from __future__ import annotations

import datetime
import itertools
import json
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyard.sources.datasets import COLUMNS

START = datetime.datetime(2025, 3, 10, tzinfo=datetime.UTC)
DAY = 86_400

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_event_id_counter = itertools.count(1)


def at(seconds: float) -> datetime.datetime:
    """Return the timestamp ``seconds`` after ``START``, the midnight at which test events begin."""
    return START + datetime.timedelta(seconds=seconds)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Omitted columns are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[sql_type]
            for column, sql_type in COLUMNS[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with an input table's schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


class DataFolder:
    """A folder of input tables that tests append to one file at a time."""

    def __init__(self, root: Path):
        self.root = root
        self.path = str(root)

    def land(self, table_name: str, rows: Iterable[Mapping] | pa.Table) -> None:
        """Append rows to a table as a new Parquet file."""
        folder = self.root / f"{table_name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        table = (
            rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
        )
        pq.write_table(table, folder / f"_{table_name}")
        (folder / f"_{table_name}").rename(
            folder / f"{next(_event_id_counter):08d}.parquet"
        )


def delete_last_commits(out_dir: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(out_dir).rglob("commits"):
        if batch_ids := [
            int(entry.name)
            for entry in commits_dir.glob("[0-9]*")
            if entry.name.isdigit()
        ]:
            (commits_dir / str(max(batch_ids))).unlink()
            (commits_dir / f".{max(batch_ids)}.crc").unlink(missing_ok=True)


def _make_event(seconds: float | None, defaults: Mapping, overrides: Mapping) -> dict:
    time = None if seconds is None else at(seconds)
    return {
        "event_id": f"e{next(_event_id_counter):08d}",
        "event_time": time,
        "user_id": "ann",
        **defaults,
        **overrides,
    }


def behavior(seconds: float | None = 0, **overrides) -> dict:
    """Build a behavior event, using defaults for unspecified fields."""
    defaults = {
        "action": "view",
        "product_id": "lamp",
        "category": "home",
        "device": "web",
        "country": "IN",
    }
    return _make_event(seconds, defaults, overrides)


def order(seconds: float | None = 0, **overrides) -> dict:
    """Build an order event, using defaults for unspecified fields."""
    line_item = {
        "product_id": "lamp",
        "category": "home",
        "quantity": 1,
        "order_total": 10.0,
    }
    return _make_event(
        seconds,
        {"order_id": "o1", "status": "placed", "warehouse_id": "north", **line_item},
        overrides,
    )


def payment(seconds: float | None = 0, **overrides) -> dict:
    """Build a payment event, using defaults for unspecified fields."""
    defaults = {
        "payment_id": "p1",
        "order_id": "o1",
        "amount": 10.0,
        "payment_method": "upi",
        "account_age_days": 100,
    }
    return _make_event(seconds, {**defaults, "status": "success"}, overrides)


def record(
    topic: str, seconds: float, value: Mapping | bytes | None, **overrides
) -> dict:
    """Build a log record arriving at ``seconds``. ``value`` is raw bytes, or an event or document to encode as JSON."""
    if isinstance(value, Mapping):
        fields = {
            "timestamp" if name == "event_time" else name: item
            for name, item in value.items()
        }
        value = json.dumps(fields, default=datetime.datetime.isoformat).encode()
    log_position = {
        "topic": topic,
        "partition_no": 0,
        "msg_offset": next(_event_id_counter),
    }
    return {**log_position, "arrived_at": at(seconds), "msg_value": value, **overrides}


def make_poll(
    endpoint: str, seconds: float, body: Mapping | str | None, **overrides
) -> dict:
    """Build a raw response record from the football API."""
    payload = json.dumps(body) if isinstance(body, Mapping) else body
    request = {"endpoint": endpoint, "competition_code": "PL", "season_year": 2024}
    return {
        "poll_id": next(_event_id_counter),
        **request,
        "fetched_at": at(seconds),
        "payload": payload,
        **overrides,
    }
