"""Verify that every job with exact results matches its SQL spec across crashes, restarts and reruns."""

import random

import pyarrow.parquet as pq
import pytest

from tallyard.league import jobs as league
from tallyard.market import jobs as market
from tallyard.shop import jobs as shop
from tallyard.specs import load_spec
from tests.building import delete_last_commits
from tests.comparing import assert_matches_sql, get_domain

STREAM_JOBS = {
    shop.decode_events: ("decoded_events", "shop_log"),
    shop.dedup_replays: ("first_deliveries", "shop_log"),
    shop.analytics_stream: ("analytics_report", "shop_log"),
    shop.fraud_alert_stream: ("log_alerts", "shop_log"),
    shop.fraud_report_stream: ("fraud_report", "shop_log"),
    shop.inventory_stream: ("inventory_report", "shop_log"),
    shop.run_consumers: ("job_health", "shop_log"),
    shop.monitor_stream: ("health_by_window", "shop_log"),
    shop.dead_letter_replay: ("recovery_by_window", "shop_log", "shop_mends"),
    shop.unique_alerts_stream: ("first_alerts", "shop_log"),
    shop.topic_relay: ("record_digests", "shop_log"),
    shop.end_to_end: (
        "stages_by_day",
        "behavior_events",
        "order_events",
        "payment_events",
    ),
    shop.export_stream: ("exported_windows", "shop_log"),
    shop.business_health: ("business_health", "shop_log"),
    shop.quality_checks: ("test_results", "shop_log"),
    shop.daily_summary_upsert: ("daily_summary", "shop_log"),
    shop.fraud_export: ("staged_alerts", "payment_events"),
    shop.order_state_upsert: ("order_states", "order_events"),
    shop.payment_order_stream: (
        "payment_order_pairs",
        "payment_events",
        "order_events",
    ),
    shop.card_testing_stream: ("failure_runs", "payment_events"),
    shop.visit_stream: ("visits", "behavior_events"),
    league.match_ingest: ("cleaned_matches", "league_payloads"),
    league.standings_ingest: ("changed_standings", "league_payloads"),
    league.end_to_end: ("season_totals", "league_payloads"),
    league.archive_stream: ("archive_folders", "league_log"),
    league.warehouse_build: ("home_performance", "league_log"),
    league.match_changes_stream: ("match_changes", "league_log"),
    league.match_upsert: ("current_matches", "league_log"),
}
BATCH_JOBS = {
    shop.dashboard_refresh: "headline_figures",
    league.scheduled_refresh: "refresh_runs",
    market.warehouse_build: "model_sizes",
    market.order_items_incremental: "order_item_fact",
    market.customer_history: "customer_history",
    market.delivery_status_mart: "delivery_status",
}


def sort_by_arrival(table):
    """Sort logs, polls and corrections by arrival. Shuffle events, which can arrive in any order."""
    for sort_keys in (
        ["arrived_at", "partition_no", "msg_offset"],
        ["fetched_at", "poll_id"],
        ["mended_at", "mend_id"],
    ):
        if sort_keys[0] in table.column_names:
            return table.sort_by([(column, "ascending") for column in sort_keys])
    return table.take(random.Random(1).sample(range(len(table)), len(table)))


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_job_resumes_after_crash(spark, sample_data, data, out, job):
    spec_name, *inputs = STREAM_JOBS[job]
    tables = {
        name: sort_by_arrival(pq.read_table(sample_data / "sf0.01" / f"{name}.parquet"))
        for name in inputs
    }
    for name, table in tables.items():
        data.land(name, table[: len(table) // 2])
    job(spark, data.path, out)
    delete_last_commits(out)
    for name, table in tables.items():
        data.land(name, table[len(table) // 2 :])
    assert_matches_sql(
        job(spark, data.path, out), load_spec(get_domain(job), spec_name), data.path
    )


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_job_is_idempotent(spark, sample_data, out, job):
    data_dir = str(sample_data / "sf0.01")
    for _ in range(2):
        assert_matches_sql(
            job(spark, data_dir, out),
            load_spec(get_domain(job), BATCH_JOBS[job]),
            data_dir,
        )


@pytest.mark.parametrize("job", [*STREAM_JOBS, *BATCH_JOBS])
def test_job_matches_sql_on_fuzzed_tables(spark, rough_tables, job):
    spec_name = BATCH_JOBS.get(job) or STREAM_JOBS[job][0]
    assert_matches_sql(
        job(spark, rough_tables), load_spec(get_domain(job), spec_name), rough_tables
    )
