"""Tests for the physical plan properties that determine whether a report scales on a large cluster."""

import re

import pytest

from tallyard.cli import DOMAINS, get_commands
from tallyard.league import queries as league
from tallyard.league import teams
from tallyard.market import queries as market
from tallyard.shop import jobs as shop_jobs
from tallyard.shop import orders
from tallyard.shop import queries as shop
from tallyard.sources.datasets import read_table, table_path
from tallyard.specs import load_spec
from tests.comparing import assert_matches_sql

COMMANDS = [command for domain in DOMAINS for command in get_commands(domain).values()]
REPORTS = [command for command in COMMANDS if command.__module__.endswith("queries")]


@pytest.fixture
def plan_of(spark, sample_data, configure, monkeypatch):
    # Stub out stash(), which truncates lineage and would hide upstream operators from the plan.
    for module in (teams, orders):
        monkeypatch.setattr(module, "stash", lambda df: df)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return (
        lambda report: report(spark, str(sample_data / "sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize("report", REPORTS)
def test_plan_has_no_single_node_bottlenecks(plan_of, report):
    plan = plan_of(report)
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "report",
    [shop.dead_letter_reasons, league.weekly_performance, league.position_moves],
)
def test_json_is_parsed_once(plan_of, report):
    plan = plan_of(report)
    assert plan.count("parseJson") == 1 and plan.count("from_json") <= 1


@pytest.mark.parametrize(
    "report",
    [
        shop.top_behavior,
        shop.top_units,
        shop.analytics_backfill,
        shop.metric_series,
        shop.topic_stats,
    ],
)
def test_no_table_is_scanned_twice(plan_of, report):
    scanned_tables = re.findall(r"FileScan .*/(\w+)\.parquet", plan_of(report))
    assert scanned_tables and len(scanned_tables) == len(set(scanned_tables))


@pytest.mark.parametrize(
    "report, exchanges",
    [
        (shop.topic_stats, 2),
        (shop.order_status_share, 1),
        (shop.inventory_reconciliation, 1),
    ],
)
def test_aggregations_avoid_unnecessary_shuffles(plan_of, report, exchanges):
    assert plan_of(report).count("Exchange") == exchanges


@pytest.mark.parametrize(
    "report", [league.team_form, league.position_moves, shop.order_sequence_check]
)
def test_lookback_windows_add_one_shuffle_after_deduplication(plan_of, report):
    assert plan_of(report).count("Exchange") == 2


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(topic,STANDINGS)" in plan_of(league.dim_teams)
    assert "EqualTo(season_year,2024)" in plan_of(league.filter_matches)
    assert "EqualTo(dataset,order_reviews)" in plan_of(market.review_load)
    assert "msg_value" not in plan_of(shop.topic_stats)
    assert plan_of(shop.latest_windows).count("GreaterThanOrEqual(event_time,20") == 2


@pytest.mark.parametrize(
    "report", [shop.recent_alerts, shop.top_behavior, league.standings_mart]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, report):
    assert re.search("WindowGroupLimit .*Partial", plan_of(report))


def test_partition_pruning_applies_and_preserves_results(spark, sample_data, data):
    unpartitioned_path = str(sample_data / "sf0.001")
    for name in ("league_log", "shop_log"):
        df = read_table(spark, unpartitioned_path, name).selectExpr(
            "*", "year(arrived_at) as year"
        )
        df.write.partitionBy("topic", "year").parquet(table_path(data.path, name))
    teams_df = league.dim_teams(spark, data.path)
    assert re.search(
        r"PartitionFilters: \[.*= STANDINGS",
        teams_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert_matches_sql(teams_df, load_spec("league", "dim_teams"), unpartitioned_path)
    assert_matches_sql(
        shop_jobs.export_stream(spark, data.path),
        load_spec("shop", "exported_windows"),
        unpartitioned_path,
    )
