"""Tests for marketplace loads and customer history on handwritten exports. The malformed records are synthetic."""

import datetime
import hashlib
import random
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyard.market import jobs, queries
from tallyard.market.customers import CustomerHistory
from tallyard.market.raw_load import RawTables
from tallyard.market.staging import DATASETS
from tallyard.plans.market_flow import MarketFlow
from tallyard.sources.csv_files import read_csv_records
from tallyard.sources.ledger import LateLoadError
from tallyard.specs import load_spec
from tests.building import make_df
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

QUARTERS = [datetime.date(2024, month, 1) for month in (1, 4, 7, 10)]


@pytest.fixture(params=["small files", "large files"])
def either_file_size(request, configure):
    """Run the test twice, the second time with maxPartitionBytes lowered so that files exceed one input split."""
    if request.param == "large files":
        configure({"spark.sql.files.maxPartitionBytes": "97"})


def write_export(root, dataset, *records, header=None, line_end="\n"):
    (root / dataset).mkdir(parents=True)
    lines = [header or ",".join(DATASETS[dataset]), *records]
    (root / dataset / "export.csv").write_bytes(
        "".join(line + line_end for line in lines).encode()
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_raw_load_preserves_text_and_quarantines_malformed_records(
    spark, data, out, line_end, either_file_size
):
    sellers = ['s1,00123," a,""b""\r\n\\ ",', "s2,1", "s3,1,x,y,z"]
    write_export(data.root, "sellers", *sellers, line_end=line_end)
    write_export(
        data.root,
        "order_payments",
        "o1,n/a,card,2,1.50",
        "o1,n/a,card,2,1.50",
        line_end=line_end,
    )
    write_export(data.root, "categories", line_end=line_end)
    for _ in range(2):
        summary_df = jobs.raw_load(spark, data.path, out, crlf=line_end != "\n")
    assert_same_rows(
        collect_rows(summary_df), [("sellers", 1, 2, 1), ("order_payments", 2, 0, 2)]
    )
    raw = RawTables(spark, out)
    assert collect_rows(raw.loaded["sellers"].read()) == [
        ("s1", "00123", ' a,"b"\r\n\\ ', None)
    ]
    assert (
        collect_rows(raw.loaded["order_payments"].read())
        == [("o1", None, "card", 2, Decimal("1.50"))] * 2
    )
    assert sorted(collect_rows(raw.rejected["sellers"].read())) == [
        ("export.csv", text) for text in sellers[1:]
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_records_parse_across_split_boundaries(
    spark, tmp_path, line_end, either_file_size
):
    rng = random.Random(3)
    edge_cases = [
        "".join(rng.choices(['"', ",", "\n", "\r\n", "é", "x"], k=8)) for _ in range(20)
    ]
    files = {
        "a.csv": [*edge_cases, "long\r\n\r\nid,note" * 20, *["plain"] * 30],
        "b.csv": edge_cases[:3],
    }
    for name, notes in files.items():
        records = [
            '{},"{}"'.format(row_id, note.replace('"', '""'))
            for row_id, note in enumerate(notes)
        ]
        (tmp_path / name).write_bytes(line_end.join(["id,note", "", *records]).encode())

    loaded_df = read_csv_records(
        spark, str(tmp_path), {"id": "int", "note": "string"}, line_end
    )
    expected = [
        (row_id, note, name, None)
        for name, notes in files.items()
        for row_id, note in enumerate(notes)
    ]
    assert_same_rows(collect_rows(loaded_df), expected)


def test_raw_load_rejects_reordered_columns(spark, data, out, either_file_size):
    write_export(
        data.root, "delivery_dates", "2024-01-01,o1", header="delivery_date,order_id"
    )
    with pytest.raises(Exception, match="header does not conform"):
        jobs.raw_load(spark, data.path, out)


def test_malformed_quote_rejects_only_affected_record(
    spark, data, out, either_file_size
):
    valid = {
        'a,5" nails': '5" nails',
        'b,"two\nlines"': "two\nlines",
        'c,7" nails': '7" nails',
        'd,"x"': "x",
    }
    malformed = [
        'e,"never closed',
        'f,"closed"early',
        'g,"',
        'h,"still open at the end',
    ]
    write_export(
        data.root,
        "categories",
        *[text for pair in zip(valid, malformed) for text in pair],
        "i,last",
    )
    assert collect_rows(
        jobs.raw_load(spark, data.path, out), "loaded_rows", "rejected_rows"
    ) == [(5, 4)]
    raw = RawTables(spark, out)
    assert collect_rows(raw.loaded["categories"].read()) == [
        *zip("abcdi", [*valid.values(), "last"])
    ]
    assert collect_rows(raw.rejected["categories"].read(), "record_text") == [
        (text,) for text in malformed
    ]


def test_quote_unclosed_within_line_limit_rejects_only_opening_line(spark, tmp_path):
    lines = ["\ufeffid,note", '0,"open', *(f"{n},x" for n in range(1, 20_000)), 'y"']
    (tmp_path / "a.csv").write_bytes("\n".join(lines).encode())
    loaded_df = read_csv_records(
        spark, str(tmp_path), {"id": "int", "note": "string"}, most_lines=15_000
    )
    assert collect_rows(loaded_df.where("broken_text is null"), "id") == [
        (n,) for n in range(1, 20_000)
    ]


def test_builds_only_selected_mart_and_dependencies_from_raw_load(
    spark, data, tmp_path, out
):
    write_export(
        data.root,
        "order_items",
        *[f"{order},1,p,s,,5.00,1.00,2024-01-01" for order in ("o1", "o2", "")],
    )
    write_export(
        data.root,
        "delivery_dates",
        "o1,2024-02-01",
        "o1,2024-02-02",
        "o2,202",
        ",2024-02-01",
    )
    jobs.raw_load(spark, data.path, str(tmp_path / "raw"))
    row_counts_df = jobs.warehouse_build(
        spark, str(tmp_path / "raw"), out, ["mat_order_placed"], from_raw_load=True
    )
    expected_models = ["fct_order_items", "mat_order_placed", "src_order_items"]
    assert sorted(collect_rows(row_counts_df)) == [
        (name, 3, 3) for name in expected_models
    ]
    assert (
        sorted(model_dir.name for model_dir in Path(out).iterdir()) == expected_models
    )
    statuses = dict(
        collect_rows(spark.table("mat_order_placed"), "order_id", "delivery_status")
    )
    assert statuses == {"o1": "KNOWN", "o2": "UNKNOWN", None: "UNKNOWN"}


def test_incremental_load_skips_completed_and_rejects_late_batches(spark, data, out):
    def land_items(*items):
        data.land(
            "market_order_items",
            [
                {"order_id": o, "price": Decimal(p), "load_date": day}
                for o, p, day in items
            ],
        )

    land_items(("o1", 2, QUARTERS[1]), ("o2", 3, QUARTERS[1]))
    initial_df, rerun_df = (
        jobs.order_items_incremental(spark, data.path, out) for _ in range(2)
    )
    assert initial_df.inputFiles() == rerun_df.inputFiles()
    land_items(("o1", 1, QUARTERS[0]))
    with pytest.raises(LateLoadError, match="2024-01-01"):
        jobs.order_items_incremental(spark, data.path, out)
    rebuilt_df = jobs.order_items_incremental(spark, data.path, out, full_refresh=True)
    assert_same_rows(
        collect_rows(rebuilt_df, "order_id", "price"), [("o1", 1), ("o2", 3)]
    )


def test_late_extract_or_late_rows_require_full_history_refresh(spark, data, out):
    def land_customer(customer_id, city, day):
        customer = {
            "customer_id": customer_id,
            "customer_unique_id": "p",
            "customer_city": city,
            "extract_date": day,
        }
        data.land("market_customers", [customer])

    land_customer("ann", "Oak", QUARTERS[0])
    land_customer("ann", "Oak", QUARTERS[2])
    assert jobs.customer_history(spark, data.path, out).count() == 1
    land_customer("ann", "Yew", QUARTERS[1])
    land_customer("bob", "Elm", QUARTERS[2])
    with pytest.raises(LateLoadError, match="2024-04-01, 2024-07-01"):
        jobs.customer_history(spark, data.path, out)
    assert jobs.customer_history(spark, data.path, out, full_refresh=True).count() == 4


def test_pipeline_resumes_interrupted_batch_and_rejects_late_batch(
    spark, data, out, monkeypatch
):
    january_dir, april_dir = (data.root / day.isoformat() for day in QUARTERS[:2])
    write_export(january_dir, "order_items", "o1,1,p,s,,5.00,1.00,2024-01-01", "broken")
    write_export(january_dir, "delivery_dates", "o2,2024-02-01")
    write_export(january_dir, "orders", "o1,c1,,,,,,", "o2,c2,,,,,,")
    write_export(
        january_dir, "customers", "c1,p1,,Oak,,2024-01-01", "c2,p2,,Oak,,2024-01-01"
    )
    write_export(
        april_dir,
        "order_items",
        "o1,1,p,s,,9.00,1.00,2024-04-01",
        "o2,1,p,s,,2.50,1.00,2024-04-01",
    )
    write_export(april_dir, "customers", "c1,p1,,Yew,,2024-04-01")
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(MarketFlow, "_test", Mock(side_effect=OSError("stopped")))
        jobs.end_to_end(spark, data.path, out)
    expected = [
        (QUARTERS[0], 1, Decimal("5.00"), 0, 2, 2, 0),
        (QUARTERS[1], 2, Decimal("7.50"), 1, 1, 1, 2),
    ]
    assert collect_rows(jobs.end_to_end(spark, data.path, out)) == expected
    results_df = MarketFlow(spark, out).warehouse.table("test_results").read()
    assert dict(collect_rows(results_df, "check_name", "failures")) == {
        "keys": 1,
        "relationships": 3,
    }
    write_export(data.root / "2024-02-01", "categories", "casa,home")
    with pytest.raises(LateLoadError, match="2024-02-01"):
        jobs.end_to_end(spark, data.path, out)


def test_scd2_history_tracks_updates_deletes_and_null_cities(spark, out):
    def make_extract(*customers):
        rows = [
            {"customer_id": key, "customer_unique_id": "p", "customer_city": city}
            for key, city in customers
        ]
        return make_df(spark, "market_customers", rows)

    extracts = [
        make_extract(
            ("stays", "Oak"), ("moves", "Oak"), ("leaves", "Oak"), (None, "Oak")
        ),
        make_extract(("stays", "Oak"), ("stays", "Yew"), ("moves", None)),
        make_extract(("stays", "Oak"), ("moves", None), ("leaves", "Oak")),
        make_extract(("stays", "Oak"), ("moves", "oak"), ("leaves", "Oak")),
    ]
    history = CustomerHistory(spark, out)
    for extract_df, extract_date in zip(
        [*extracts, extracts[1]], [*QUARTERS, QUARTERS[1]]
    ):
        history.merge(extract_df, extract_date)
    january, april, july, october = QUARTERS
    expected = [
        ("stays", "Oak", january, None),
        ("moves", "Oak", january, april),
        ("moves", None, april, october),
        ("moves", "oak", october, None),
        ("leaves", "Oak", january, april),
        ("leaves", "Oak", july, None),
    ]
    versions_df = history.read()
    assert_same_rows(
        collect_rows(
            versions_df, "customer_id", "customer_city", "valid_from", "valid_to"
        ),
        expected,
    )
    assert (hashlib.md5(b"stays-p").hexdigest(),) in collect_rows(
        versions_df, "row_key"
    )
    expected_violations = [
        (january, "null_key", None, "p", 1),
        (april, "repeated_key", "stays", "p", 2),
    ]
    assert_same_rows(collect_rows(history.key_problems.read()), expected_violations)
    with pytest.raises(ValueError, match="comes before"):
        history.merge(extracts[0], datetime.date(2024, 2, 1))


def test_order_items_fan_out_on_duplicate_product_and_seller_keys(spark, data):
    ids = ["often", "once", "unlisted", None]
    data.land(
        "market_order_items",
        [{"order_id": "o1", "product_id": p, "seller_id": s} for p in ids for s in ids],
    )
    data.land(
        "market_products",
        [{"product_id": key} for key in [*["often"] * 70, "once", None, None]],
    )
    data.land(
        "market_sellers", [{"seller_id": key} for key in [*["often"] * 3, "once", None]]
    )
    assert_matches_sql(
        queries.seller_products(spark, data.path),
        load_spec("market", "seller_products"),
        data.path,
    )
