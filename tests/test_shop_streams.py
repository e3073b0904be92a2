"""Tests for the shop streaming jobs, using handcrafted logs. All corrupt records are synthetic."""

import csv
import datetime
import json
import threading
import time
from collections import defaultdict
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, current_timestamp

from tallyard.shop import jobs, queries
from tallyard.shop.consumers import (
    AnalyticsConsumer,
    ConsumerSettings,
    FraudConsumer,
    PaymentAlertConsumer,
)
from tallyard.shop.daily import DailySummary
from tallyard.shop.export import ExportTables
from tallyard.shop.fraud import FraudThresholds
from tallyard.shop.intake import FRAUD, INVENTORY
from tallyard.shop.monitor import Monitor
from tallyard.shop.monitoring import ReadAudit
from tallyard.shop.replay import replay
from tallyard.shop.unique_alerts import AlertDeduplicator
from tallyard.sources.datasets import COLUMNS, read_table, table_path
from tallyard.sources.files import BATCH_BYTES_SETTING
from tallyard.sources.log import (
    FileLog,
    KafkaLog,
    Topic,
    from_kafka_rows,
    open_log,
    to_kafka_rows,
)
from tallyard.sources.tables import Table
from tallyard.specs import load_spec
from tallyard.streaming.replays import start_first_deliveries
from tallyard.streaming.schedule import ONCE, Schedule
from tests.building import (
    DAY,
    at,
    behavior,
    delete_last_commits,
    order,
    payment,
    record,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


def test_open_window_is_reported_on_stop_and_completed_after_restart(spark, data, out):
    def run_and_collect_revenue():
        report = jobs.analytics_stream(
            spark, data.path, out, settings=ConsumerSettings(window_seconds=30)
        )
        return collect_rows(
            report.where("section = 'orders'"),
            "window_start",
            "events",
            "total_revenue",
        )

    data.land(
        "shop_log",
        [record("orders", 1, order(order_total=0.1)), record("orders", 2, b"{")],
    )
    assert run_and_collect_revenue() == [(at(0), 1, 0.1)]
    new_orders = [
        (29.999999, order(order_total=0.2, status="cancelled")),
        (30, order()),
        (600, order()),
    ]
    data.land(
        "shop_log", [record("orders", seconds, event) for seconds, event in new_orders]
    )
    assert_same_rows(
        run_and_collect_revenue(),
        [(at(0), 2, 0.3), (at(30), 1, 10.0), (at(600), 1, 10.0)],
    )
    job = AnalyticsConsumer(spark, out)
    assert collect_rows(job.health()) == [("analytics", 4, 1, False)]
    assert collect_rows(job.dead_letters(), "failed_at", "original_message") == [
        (at(2), "{")
    ]


def test_late_records_recompute_only_affected_windows(spark, data, out):
    batches = [
        [
            ("orders", 1, order()),
            ("orders", 2, b"{"),
            ("orders", 15, order()),
            ("orders", 600, order()),
        ],
        [
            ("orders", 3, order(order_total=0.1)),
            ("behavior", 539.999999, behavior()),
            ("orders", 540, order()),
        ],
        [
            ("behavior", 4, behavior()),
            ("orders", 16, b"{"),
            ("orders", 541, order()),
            ("orders", 900, order()),
        ],
    ]
    for batch in batches:
        data.land("shop_log", [record(*entry) for entry in batch])
        assert_matches_sql(
            jobs.analytics_stream(spark, data.path, out),
            load_spec("shop", "analytics_report"),
            data.path,
        )

    job = AnalyticsConsumer(spark, out)
    assert collect_rows(job.health()) == [("analytics", 9, 2, False)]
    assert set(collect_rows(job.reports.editions.read_batch(1), "window_start")) == {
        (at(0),),
        (at(530),),
        (at(540),),
    }


def test_reports_are_correct_after_small_batch_compaction(
    spark, data, out, configure, monkeypatch
):
    configure({BATCH_BYTES_SETTING: "1"})
    monkeypatch.setattr(Table, "most_folders", 3)
    for n, product in enumerate("abcdefgg"):
        data.land(
            "shop_log",
            [
                record("behavior", n, behavior(product_id=product)),
                record("orders", 10 * n, order()),
            ],
        )
    assert_matches_sql(
        jobs.analytics_stream(spark, data.path, out),
        load_spec("shop", "analytics_report"),
        data.path,
    )


def test_reports_and_monitor_are_correct_while_jobs_run(spark, data, out):
    def assert_rows_eventually(read_df, expected):
        deadline = time.monotonic() + 120
        while (
            actual := sorted(collect_rows(read_df()))
        ) != expected and time.monotonic() < deadline:
            time.sleep(0.5)
        assert actual == expected

    def read_order_counts():
        return (
            job.reports.read()
            .where("section = 'orders'")
            .select("window_start", "events")
        )

    data.land(
        "shop_log", [record("orders", 1, order()), record("orders", 3600, order())]
    )
    log = FileLog(spark, table_path(data.path, "shop_log"))
    live_schedule = Schedule(live=True, every=1)
    job = AnalyticsConsumer(spark, out)
    monitor = Monitor(spark, out)
    active_queries = [
        job.start(log, live_schedule),
        *(start(live_schedule) for start in monitor.starts(log, live_schedule)),
    ]
    try:
        assert_rows_eventually(read_order_counts, [(at(0), 1), (at(3600), 1)])
        data.land(
            "shop_log", [record("orders", 2, order()), record("orders", 11, b"{")]
        )
        assert_rows_eventually(read_order_counts, [(at(0), 2), (at(3600), 1)])
        window_filter = (col("job") == "analytics") & col("window_start").isin(
            at(0), at(20), at(3600)
        )
        expected = [
            (at(0), 2, 0, 2, 0, True),
            (at(20), 0, 0, 2, 1, False),
            (at(3600), 1, 0, 3, 1, False),
        ]
        assert_rows_eventually(
            lambda: monitor.read().where(window_filter).drop("job"), expected
        )
        is_heartbeat = (col("window_start") > at(3600)) & (col("total_errors") == 1)
        expected = [(name, 0, 3) for name in ("analytics", "fraud", "inventory")]
        assert_rows_eventually(
            lambda: monitor.read()
            .where(is_heartbeat)["job", "processed", "total_processed"]
            .distinct(),
            expected,
        )
    finally:
        for query in active_queries:
            query.stop()


def test_crash_recovery_counts_late_records_but_skips_preexisting_records(
    spark, data, out
):
    settings = ConsumerSettings(from_beginning=False)
    for seconds, partition in [(1, 0), (600, 0), (2, 1)]:
        data.land(
            "shop_log", [record("payments", seconds, payment(), partition_no=partition)]
        )
        log = open_log(spark, data.path, "shop_log", ONCE)
        ONCE.run(partial(FraudConsumer(spark, out, settings).start, log))
    delete_last_commits(out)

    report = jobs.fraud_report_stream(spark, data.path, out, settings=settings)
    assert_same_rows(
        collect_rows(report.where("item = 'payments'"), "window_start", "events"),
        [(at(0), 1), (at(600), 1)],
    )


def test_out_of_range_amount_is_reported_without_failing_job(spark, data, out, caplog):
    data.land(
        "shop_log",
        [record("orders", 1, order(order_total=1e300)), record("orders", 2, order())],
    )
    assert collect_rows(
        jobs.export_stream(spark, data.path), "order_events", "total_revenue"
    ) == [(2, 10.0)]
    assert "too large to be money" in caplog.text
    jobs.analytics_stream(spark, data.path, out)
    assert collect_rows(AnalyticsConsumer(spark, out).health()) == [
        ("analytics", 1, 1, False)
    ]


def test_jobs_sharing_output_dir_agree_on_large_totals_and_use_separate_checkpoints(
    spark, data, out
):
    data.land(
        "shop_log",
        [
            *(record("orders", n, order(order_total=5e16)) for n in (1, 2)),
            record("orders", 3, b""),
        ],
    )
    report = jobs.analytics_stream(spark, data.path, out).where("section = 'orders'")
    for result in (report, jobs.export_stream(spark, data.path, out)):
        assert collect_rows(result, "total_revenue") == [(1e17,)]
    assert collect_rows(
        jobs.daily_summary_upsert(spark, data.path, out), "gross_revenue"
    ) == [(1e17,)]
    counts = [
        job(spark, data.path, out).count()
        for job in (jobs.decode_events, jobs.dead_letters, jobs.dedup_replays)
    ]
    assert counts == [2, 3, 2]


def test_interrupted_replay_alerts_and_counts_exactly_once(
    spark, data, out, monkeypatch
):
    def make_correction(correction_id, offset, value):
        source = {
            "source_topic": "payments",
            "source_partition": 0,
            "source_offset": offset,
        }
        return {
            "mend_id": correction_id,
            "mended_at": at(99),
            **source,
            "msg_value": record("", 0, value)["msg_value"],
        }

    malformed_records = [record("payments", n, b"{", msg_offset=n) for n in (1, 2)]
    data.land(
        "shop_log",
        [*malformed_records, record("payments", 3, payment(amount=1e6), msg_offset=3)],
    )
    corrections = [
        make_correction(1, 1, b"{}"),
        make_correction(2, 1, payment(amount=2e6)),
        make_correction(3, 1, payment()),
        make_correction(4, 3, payment()),
    ]
    data.land("shop_mends", corrections)
    jobs.fraud_report_stream(spark, data.path, out)
    job = FraudConsumer(spark, out)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(
            FraudConsumer, "_report_windows", Mock(side_effect=OSError("stopped"))
        )
        replay(job, read_table(spark, data.path, "shop_mends"))
    data.land("shop_log", [record("payments", 4, payment(amount=3e6), msg_offset=4)])
    assert collect_rows(jobs.dead_letter_replay(spark, data.path, out)) == [
        ("fraud", at(0), 2, 1, 1, 0.0, 0, 3)
    ]
    assert sorted(collect_rows(job.alerts(), "raised_at", "amount")) == [
        (at(1), 2e6),
        (at(3), 1e6),
        (at(4), 3e6),
    ]
    assert sorted(collect_rows(job.alert_topic.table.read(), "msg_offset")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_rows(job.dead_letters(), "source_offset") == [(2,)]


def test_published_alerts_can_be_deduplicated_and_relayed(spark, data, out):
    for seconds, payment_id in [(50, "p1"), (60, "p2"), (5, "p1")]:
        data.land(
            "shop_log",
            [record("payments", seconds, payment(payment_id=payment_id, amount=1e6))],
        )
        if seconds != 50:
            unique_alerts = jobs.unique_alerts_stream(spark, data.path, out)
    assert sorted(collect_rows(unique_alerts, "raised_at", "repeats")) == [
        (at(5), 1),
        (at(60), 0),
    ]
    deduplicator = AlertDeduplicator(spark, f"{out}/unique_alerts")
    assert sorted(collect_rows(deduplicator.exported.read(), "TIMESTAMP")) == [
        (at(5),),
        (at(60),),
    ]
    assert (
        collect_rows(Table(spark, f"{deduplicator.root}/test_results").read(), "passed")
        == [(True,)] * 2
    )

    topic = PaymentAlertConsumer(spark, out).alert_topic
    sink = Table(spark, f"{out}/firsts")
    ONCE.run(
        partial(
            start_first_deliveries,
            topic.as_log().stream(),
            "alert_id",
            sink,
            f"{out}/first_positions",
        )
    )
    assert sink.read().count() == 2
    assert (
        jobs.topic_relay(spark, topic.table.path, out, from_log_folder=True).count()
        == 3
    )


def test_latest_dashboard_export_is_written_to_fixed_path(spark, data, out):
    for name in ("behavior_events", "payment_events"):
        data.land(name, [])
    for day in (0, 1):
        data.land("order_events", [order(day * DAY, order_total=day + 0.5)])
        jobs.dashboard_refresh(spark, data.path, out)
    with open(f"{out}/analytics_summary.csv", newline="") as csv_file:
        assert sorted(row["total_revenue"] for row in csv.DictReader(csv_file)) == [
            "0.5",
            "1.5",
        ]
    assert Path(out, "fraud_alerts.csv").read_text().count("\n") == 1


def test_dead_letters_record_consumer_group_and_error_reason(spark, data, out):
    messages = {
        1: ("behavior", None),
        2: ("behavior", b""),
        3: ("behavior", b'{"action": "vi\xffew"}'),
        4: ("behavior", b"[1]"),
        5: ("orders", b'{"status": "placed", "order_total": "9"}'),
        6: ("payments", b'{"status": "success"}'),
        7: ("payments", b'{"status": "failed"}'),
        8: ("elsewhere", b"?"),
    }
    data.land(
        "shop_log",
        [
            record(topic, n, value, msg_offset=n)
            for n, (topic, value) in messages.items()
        ],
    )
    dead_letters = jobs.dead_letters(spark, data.path, out)
    expected = [
        ("analytics", 1, at(1), "Processing error", "empty"),
        ("analytics", 2, at(2), "Deserialization error", "empty"),
        ("analytics", 3, at(3), "Deserialization error", '{"action": "vi�ew"}'),
        ("analytics", 4, at(4), "Processing error", "[1]"),
        ("analytics", 5, at(5), "Processing error", messages[5][1].decode()),
        ("inventory", 5, at(5), "Processing error", messages[5][1].decode()),
        ("fraud", 6, at(6), "Processing error", messages[6][1].decode()),
    ]
    columns = (
        "consumer_group",
        "source_offset",
        "failed_at",
        "error_kind",
        "original_message",
    )
    assert_same_rows(collect_rows(dead_letters, *columns), expected)
    error_counts = dict(
        collect_rows(queries.dead_letter_reasons(spark, data.path), "error", "records")
    )
    assert error_counts["Processing error: missing or mistyped order_total"] == 1
    assert error_counts["Deserialization error: the value is not UTF-8 JSON"] == 2
    assert sum(error_counts.values()) == len(expected)


def test_fraud_job_can_start_from_latest_offset_with_custom_thresholds(
    spark, data, out
):
    settings = ConsumerSettings(
        limits=FraudThresholds(very_large=5), from_beginning=False
    )
    data.land("shop_log", [record("payments", 1, payment(payment_id="old"))])
    assert jobs.fraud_alert_stream(spark, data.path, out, settings=settings).isEmpty()
    data.land(
        "shop_log",
        [
            record("payments", 2, payment(payment_id=f"new{n}"), partition_no=n)
            for n in (0, 1)
        ],
    )
    alerts = jobs.fraud_alert_stream(spark, data.path, out, settings=settings)
    assert sorted(collect_rows(alerts, "alert_id")) == [
        ("alert-new0",),
        ("alert-new1",),
    ]
    assert (
        collect_rows(
            PaymentAlertConsumer(spark, out).alert_topic.table.read(), "msg_key"
        )
        == [(b"ann",)] * 2
    )


def test_consumers_track_offsets_independently(spark, data, out):
    audits = [
        ReadAudit(spark, out, intake.job, intake.topics, intake.start)
        for intake in (INVENTORY, FRAUD)
    ]
    for run_no in (1, 2):
        data.land(
            "shop_log",
            [
                record(topic, run_no, None, msg_offset=run_no)
                for topic in ("orders", "behavior")
            ],
        )
        ONCE.run(
            *[
                partial(
                    audit.start, open_log(spark, data.path, "shop_log", ONCE), run_no
                )
                for audit in audits
            ]
        )
    reads = [
        sorted(collect_rows(audit.read(), "run_no", "topic", "first_offset"))
        for audit in audits
    ]
    assert reads == [[(1, "orders", 1), (2, "orders", 2)], [(2, "orders", 2)]]


def test_deduplication_keeps_first_delivery_across_micro_batches(
    spark, data, out, configure
):
    configure({BATCH_BYTES_SETTING: "1"})
    event = order(event_id="same")
    invalid_id_event = order(event_id=7)
    first_delivery = record("orders", 1, event, partition_no=2)
    other_records = [
        record("payments", 3, event),
        record("orders", 4, invalid_id_event),
        record("orders", 5, invalid_id_event),
    ]
    data.land(
        "shop_log",
        [record("orders", 2, event), first_delivery, record("orders", 2, b"{")],
    )
    data.land(
        "shop_log",
        [*other_records, record("orders", 400 * DAY, event | {"quantity": 2})],
    )
    deduplicated = jobs.dedup_replays(spark, data.path, out)
    assert_same_rows(
        collect_rows(deduplicated, "msg_offset"),
        [(row["msg_offset"],) for row in (first_delivery, *other_records)],
    )


def test_deduplication_drops_original_read_after_its_duplicate(spark, data, out):
    event = order()
    for seconds, partition in [(2, 0), (1, 1)]:
        data.land(
            "shop_log", [record("orders", seconds, event, partition_no=partition)]
        )
        assert collect_rows(
            jobs.dedup_replays(spark, data.path, out), "arrived_at"
        ) == [(at(2),)]


def test_published_events_round_trip_in_event_time_order(spark, data, out):
    duplicate_event = behavior(3.000001, device='tab\t"é"😀', price=0.1)
    tables = {
        "behavior_events": [
            behavior(9),
            duplicate_event,
            duplicate_event,
            behavior(None, user_id=None),
            behavior(1),
        ],
        "order_events": [order(n, order_id=f"o{n % 7}") for n in range(20, 0, -1)],
        "payment_events": [
            payment(n, order_id=f"o{n}", amount=1e7 + 0.01) for n in range(7)
        ],
    }
    for name, rows in tables.items():
        data.land(name, rows)
    for _ in range(2):
        published = jobs.publish_events(spark, data.path, out)
    partitions_by_key = defaultdict(set)
    expected = {
        row["event_id"]: dict.fromkeys(COLUMNS[name]) | row
        for name, rows in tables.items()
        for row in rows
    }
    for _, event_id, key, partition, value in collect_rows(published):
        fields = json.loads(value)
        timestamp = fields.pop("timestamp")
        assert timestamp is None or timestamp.endswith("Z")
        assert (
            fields
            | {"event_time": timestamp and datetime.datetime.fromisoformat(timestamp)}
            == expected[event_id]
        )
        partitions_by_key[key].add(partition)
    assert published.count() == sum(map(len, tables.values()))
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())
    sorted_records = sorted(
        collect_rows(
            Topic(spark, f"{out}/log", "orders").table.read(), "msg_offset", "msg_value"
        )
    )
    timestamps = [json.loads(value)["timestamp"] for _, value in sorted_records]
    assert timestamps == sorted(timestamps)


def test_offsets_increase_monotonically_across_published_batches(spark, out):
    topic = Topic(spark, out, "numbers", partitions=2)
    for batch_id, start, end in [(0, 0, 5), (1, 5, 5), (2, 5, 9), (2, 5, 9)]:
        topic.publish_in_order(
            spark.range(start, end), "id", current_timestamp(), ["id"], batch_id
        )
    records = sorted(collect_rows(topic.table.read(), "msg_offset", "msg_key"))
    assert [int(key) for _, key in records] == list(range(9))
    assert len(dict(records)) == 9


def test_export_applies_defaults_and_skips_empty_writes(spark, data, out):
    data.land("shop_log", [record("orders", 1, b"not json")])
    assert jobs.export_stream(spark, data.path, out).isEmpty()
    assert [folder.name for folder in Path(out).iterdir()] == ["checkpoints"]
    for seconds in (2, 3):
        data.land("shop_log", [record("orders", seconds, b"{}")])
        windows = jobs.export_stream(spark, data.path, out)
    assert collect_rows(windows) == [(at(0), 0, 2, 0.0, 2)]
    inventory = spark.read.parquet(*ExportTables(spark, out).inventory.folders())
    assert inventory.columns == ["TIMESTAMP", "ORDERS", "UNITS"]
    assert ExportTables(spark, out).fraud.folders() == []


def test_alerts_from_other_sources_are_exported_with_defaults(spark, data, out):
    data.land(
        "shop_log",
        [
            record("alerts", 5, {"rule": "by hand", "amount": "much"}),
            record("alerts", 6, b"?"),
        ],
    )
    export = ExportTables(spark, out)
    ONCE.run(
        partial(export.start_from_alerts, open_log(spark, data.path, "shop_log", ONCE))
    )
    assert collect_rows(export.fraud.read()) == [(at(5), "", "by hand", "", 0.0)]


def test_quality_check_violations_are_counted_and_listed(spark, data, out):
    large_payment = payment(amount=200_000.01)
    records = [
        record("orders", 1, order(quantity=-3)),
        record("behavior", 2, behavior()),
    ]
    data.land(
        "shop_log",
        [
            *records,
            record("payments", 3, large_payment),
            record("payments", DAY, large_payment),
        ],
    )
    failed_checks = jobs.quality_checks(spark, data.path, out).where("not passed")
    assert dict(collect_rows(failed_checks, "check_name", "failures")) == {
        "alert_id_unique": 1,
        "stock_ratio_not_negative": 1,
    }
    assert collect_rows(spark.table("violations_of_alert_id_unique")) == [
        ("alert-p1", 2)
    ]
    assert collect_rows(
        spark.table("mart_business_health"), "event_date", "net_revenue"
    ) == [(at(0).date(), -199_990.01)]
    assert sorted(collect_rows(spark.table("dim_event_types"), "event_type")) == [
        ("BEHAVIOR",),
        ("ORDER",),
    ]


def test_daily_upsert_is_idempotent_and_updates_only_affected_dates(spark, data, out):
    data.land(
        "shop_log", [record("orders", day * DAY, order(day * DAY)) for day in (0, 1)]
    )
    jobs.daily_summary_upsert(spark, data.path, out)
    data.land(
        "shop_log",
        [
            record("behavior", 2 * DAY, behavior(5)),
            record("orders", 2 * DAY, order(None)),
        ],
    )
    day0, day1, day2 = (at(day * DAY).date() for day in range(3))
    for _ in range(2):
        summary = jobs.daily_summary_upsert(spark, data.path, out)
        assert_same_rows(
            collect_rows(summary),
            [(day0, 1, 1, 10.0, 1, 1, day2), (day1, 0, 1, 10.0, 1, 0, day1)],
        )
    changes = DailySummary(spark, out).table.changes
    assert collect_rows(changes.read_batch(changes.next_batch() - 1), "event_date") == [
        (day0,)
    ]


def test_daily_upsert_includes_file_arriving_weeks_late(spark, data, out):
    for seconds in (30 * DAY, DAY - 1):
        data.land("shop_log", [record("orders", seconds, order(5))])
        summary = jobs.daily_summary_upsert(spark, data.path, out)
    assert collect_rows(summary, "order_events", "late_events") == [(2, 1)]


def test_late_event_merges_two_sessions(spark, data, out):
    first_event = behavior(0)
    data.land(
        "behavior_events",
        [first_event, behavior(120), behavior(180.000001), behavior(300 * DAY)],
    )
    assert jobs.visit_stream(spark, data.path, out, gap_seconds=60).count() == 4
    data.land(
        "behavior_events",
        [first_event, behavior(60, action="add_to_cart"), behavior(None)],
    )
    jobs.visit_stream(spark, data.path, out, gap_seconds=60)
    delete_last_commits(out)
    visits = jobs.visit_stream(spark, data.path, out, gap_seconds=60)
    expected = [
        (at(0), 120.0, 3, 1),
        (at(180.000001), 0.0, 1, 0),
        (at(300 * DAY), 0.0, 1, 0),
    ]
    assert_same_rows(
        collect_rows(visits, "visit_start", "duration_seconds", "events", "cart_adds"),
        expected,
    )


def test_card_testing_detection_counts_late_failures_and_ignores_duplicates(
    spark, data, out
):
    failures = [payment(seconds, status="failed") for seconds in (5, 6, 9, 12, 15)]
    data.land("payment_events", [*failures, failures[-1]])
    assert jobs.card_testing_stream(spark, data.path, out).isEmpty()
    for failure_count, seconds in [(5, 15), (6, 15)]:
        data.land("payment_events", [failures[1], payment(seconds, status="failed")])
        findings = jobs.card_testing_stream(spark, data.path, out)
        assert collect_rows(findings, "event_time", "failures", "run_start") == [
            (at(15), failure_count, at(6))
        ] * (failure_count - 3)


def test_unmatched_payment_is_matched_when_order_arrives(spark, data, out):
    def run_and_collect_outcomes():
        return sorted(
            outcome
            for (outcome,) in collect_rows(
                jobs.payment_order_stream(spark, data.path, out), "outcome"
            )
        )

    data.land("payment_events", [payment(7200)])
    data.land(
        "order_events",
        [order(3599.999999), order(7200, status="packed"), order(90 * DAY)],
    )
    assert run_and_collect_outcomes() == ["no_order"]
    data.land(
        "order_events",
        [
            order(3600),
            order(10_800, user_id="bob"),
            order(7000, order_total=10.01, user_id=None),
        ],
    )
    assert run_and_collect_outcomes() == ["amount_differs", "matched", "other_payer"]


def test_state_retention_can_be_bounded(spark, data, out):
    data.land("order_events", [order(10 * DAY, status="shipped")])
    jobs.order_state_upsert(spark, data.path, out, forget_after="2 days")
    data.land("order_events", [order(0), order(9 * DAY, status="packed")])
    states = jobs.order_state_upsert(spark, data.path, out, forget_after="2 days")
    assert collect_rows(states, "status", "first_seen", "events") == [
        ("shipped", at(9 * DAY), 2)
    ]
    assert collect_rows(
        Table(spark, f"{out}/order_states_too_late").read(), "event_time"
    ) == [(at(0),)]


def test_live_jobs_process_records_arriving_mid_run(spark, data, out):
    data.land("shop_log", [record("orders", 1, order())])
    delayed_write = threading.Timer(
        3,
        data.land,
        ["shop_log", [record("orders", 2, order()), record("payments", 3, b"")]],
    )
    delayed_write.start()
    health = jobs.run_consumers(
        spark, data.path, out, Schedule(live=True, every=1, duration=4)
    )
    delayed_write.join()
    assert_same_rows(
        collect_rows(health),
        [("analytics", 2, 0, True), ("fraud", 2, 1, False), ("inventory", 2, 0, True)],
    )


def test_live_monitor_stops_cleanly_and_returns_only_windows_in_log_time_range(
    spark, data, out
):
    data.land("shop_log", [record("orders", 1, order()), record("elsewhere", 25, b"")])
    metrics = jobs.monitor_stream(
        spark, data.path, out, Schedule(live=True, every=5, duration=2)
    )
    fraud_metrics = metrics.where("job = 'fraud'").select(
        "window_start", "processed", "total_processed"
    )
    assert_same_rows(
        collect_rows(fraud_metrics), [(at(0), 1, 1), (at(10), 0, 1), (at(20), 0, 1)]
    )


@pytest.mark.parametrize(
    "job", [jobs.monitor_stream, jobs.dead_letter_replay, jobs.end_to_end]
)
def test_chained_jobs_handle_empty_tables(spark, data, job):
    for name in COLUMNS:
        data.land(name, [])
    assert job(spark, data.path).isEmpty()


def test_stream_failure_stops_other_streams(spark, data, out):
    data.land("shop_log", [record("orders", 1, order())])
    records = open_log(spark, data.path, "shop_log", ONCE).stream()

    def fail_batch(df, batch_id):
        raise OSError("the disk is full")

    with pytest.raises(StreamingQueryException, match="the disk is full"):
        Schedule(live=True, duration=60).run(
            lambda schedule: schedule.start(
                records, lambda df, batch_id: None, f"{out}/fine"
            ),
            lambda schedule: schedule.start(records, fail_batch, f"{out}/failing"),
        )
    assert spark.streams.active == []


def test_kafka_row_conversion_and_reader_options(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = from_kafka_rows(
        spark.createDataFrame([(b"k", b"v", "orders", 2, 7, at(1))], schema)
    )
    assert collect_rows(records, *COLUMNS["shop_log"]) == [
        ("orders", 2, 7, at(1), b"k", b"v")
    ]
    assert collect_rows(
        to_kafka_rows(records), "topic", "partition", "key", "value"
    ) == [("orders", 2, b"k", b"v")]
    options = KafkaLog(spark, "broker.invalid:9092").reader_options(
        FRAUD.topics, FRAUD.start
    )
    assert (options["subscribe"], options["startingOffsets"]) == (
        "payments,orders",
        "latest",
    )
