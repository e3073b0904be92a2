"""Tests for the shop batch reports using synthetic events."""

import bisect
import random
from collections import Counter, defaultdict

import pytest

from tallyard.shop import (
    audience,
    dashboard,
    fraud,
    matching,
    payments,
    rings,
    summaries,
)
from tallyard.sources.datasets import read_table
from tallyard.specs import load_spec
from tests.building import DAY, at, behavior, make_df, order, payment
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


def test_fraud_rules_at_threshold_boundaries(spark):
    cases = {
        ("success", 50_000.00, 0): None,
        ("initiated", 50_000.01, 6): ("HIGH", "account age=6 days, amount=Rs.50,000"),
        ("success", 200_000.00, 7): None,
        ("success", 200_000.01, 7): ("MEDIUM", "amount=Rs.200,000 exceeds threshold"),
        ("success", 300_000.00, 1): ("HIGH", "account age=1 days, amount=Rs.300,000"),
        ("success", 300_000.00, None): None,
        ("Success", 300_000.00, 1): None,
        ("refunded", 300_000.00, 1): None,
        ("failed", 300_000.00, 1): None,
    }
    rows = [
        payment(status=status, amount=amount, account_age_days=age)
        for status, amount, age in cases
    ]
    events_df = make_df(spark, "payment_events", rows)
    assert_same_rows(
        collect_rows(fraud.fraud_alerts(events_df), "severity", "detail"),
        filter(None, cases.values()),
    )
    assert collect_rows(
        fraud.build_failed_payment_alerts(events_df), "severity", "detail"
    ) == [("LOW", "payment failed via upi")]


def test_alert_feed_labels_every_severity_and_sorts_newest_first(spark):
    rows = [
        (at(n + 0.9), severity, "r", "u", 1.0)
        for n, severity in enumerate(["HIGH", "MEDIUM", "LOW", "ODD"])
    ]
    alerts_df = spark.createDataFrame(
        rows, ["raised_at", "severity", "rule", "user_id", "amount"]
    )
    expected = [
        ("00:00:03", "⚪ ODD"),
        ("00:00:02", "🟡 LOW"),
        ("00:00:01", "🟠 MEDIUM"),
        ("00:00:00", "🔴 HIGH"),
    ]
    assert (
        collect_rows(fraud.format_alert_feed(alerts_df), "time_text", "severity_text")
        == expected
    )


@pytest.mark.parametrize(("count", "seconds"), [(2, [3, 4]), (None, [0, 1, 2, 3, 4])])
def test_recent_alerts_returns_latest_n_or_all(spark, many_partitions, count, seconds):
    events_df = make_df(
        spark, "payment_events", [payment(n, amount=1e6) for n in range(5)]
    )
    recent_df = fraud.recent_alerts(
        fraud.fraud_alerts(events_df, keep=["event_id"]), count
    )
    assert_same_rows(
        collect_rows(recent_df, "slot", "raised_at"),
        enumerate(map(at, seconds), start=1),
    )


def test_top_items_handle_ties_and_empty_windows(spark):
    views = [
        behavior(1, product_id="zither"),
        behavior(2, product_id="anvil"),
        behavior(30, product_id=None),
    ]
    behavior_df = make_df(spark, "behavior_events", views)
    orders_df = make_df(spark, "order_events", [order(10)])
    analytics_df = summaries.analytics_summary(behavior_df, orders_df)
    inventory_df = summaries.inventory_summary(orders_df)
    expected = [
        (at(0), "zither"),
        (at(10), "none"),
        (at(20), "none"),
        (at(30), "unknown"),
    ]
    assert_same_rows(
        collect_rows(analytics_df, "window_start", "top_product"), expected
    )
    ranked_df = dashboard.rank_most_frequent_top_items(
        analytics_df, inventory_df, with_idle=False
    )
    assert_same_rows(
        collect_rows(ranked_df, "ranking", "leader"),
        [(1, "zither"), (2, "unknown"), (1, "north")],
    )


def test_empty_windows_lower_mean_fulfillment_rate_unless_excluded(spark):
    orders_df = make_df(
        spark,
        "order_events",
        [order(0, quantity=3), order(1, status="delivered"), order(30)],
    )
    analytics_df = summaries.analytics_summary(
        make_df(spark, "behavior_events", []), orders_df
    )
    inputs = (
        analytics_df,
        summaries.inventory_summary(orders_df),
        fraud.fraud_alerts(make_df(spark, "payment_events", [])),
    )
    means = [
        dashboard.headline_figures(*inputs, with_idle).first().avg_fulfillment_rate
        for with_idle in (True, False)
    ]
    assert means == [33.3 / 4, 33.3 / 2]


def test_csv_exports_preserve_microseconds_and_are_empty_until_written(spark, out):
    export_dfs = [
        dashboard.get_summary_csv_table(spark, out, name).read()
        for name in dashboard.SUMMARY_SCHEMAS
    ]
    assert collect_rows(dashboard.headline_figures(*export_dfs)) == [
        (0, 0, 0.0, 0, 0, None)
    ]
    alerts_df = fraud.fraud_alerts(
        make_df(
            spark,
            "payment_events",
            [payment(1.000001, amount=1e6, user_id=' a,"b"\r\n\\')],
        )
    )
    for _ in range(2):
        dashboard.write_summaries(spark, out, {"fraud_alerts": alerts_df})
    assert collect_rows(
        dashboard.get_summary_csv_table(spark, out, "fraud_alerts").read()
    ) == collect_rows(alerts_df)


@pytest.mark.parametrize("crowd", [3, 1000])
def test_payer_rings_with_skewed_order_ids(spark, data, crowd):
    rng = random.Random(5)

    def sample_ids():
        if rng.random() < 0.4:
            return {
                "order_id": rng.choice(["sale", "gift", "typo"]),
                "user_id": f"u{rng.randrange(40)}",
            }
        return {
            "order_id": f"o{rng.randrange(150)}",
            "user_id": f"u{rng.randrange(300)}",
        }

    data.land(
        "order_events",
        [
            *[order(**sample_ids()) for _ in range(200)],
            order(order_id="sale", user_id=None),
        ],
    )
    data.land(
        "payment_events",
        [*[payment(**sample_ids()) for _ in range(200)], payment(order_id=None)],
    )
    event_dfs = [
        read_table(spark, data.path, name)
        for name in ("order_events", "payment_events")
    ]
    assert_matches_sql(
        rings.payer_rings(*event_dfs, crowd),
        load_spec("shop", "payer_rings"),
        data.path,
    )


def test_audience_estimate_is_exact_for_small_groups(spark):
    rng = random.Random(6)
    active_days = [0, 1, 6, 7, 20] * 9
    visits = [
        (day, rng.choice(["home", "toys", None]), f"u{rng.randrange(30)}")
        for day in active_days
    ]
    rows = [
        behavior(day * DAY, category=category, user_id=user)
        for day, category, user in visits
    ]

    def get_users(end_day, window_days, group_key):
        return [
            user
            for day, category, user in visits
            if 0 <= end_day - day < window_days and group_key in (None, category)
        ]

    expected = {
        (
            at(day * DAY).date(),
            group_key,
            len(get_users(day, 1, group_key)),
            len(set(get_users(day, 1, group_key))),
            len(set(get_users(day, 7, group_key))),
        )
        for day, category, _ in visits
        for group_key in (category, None)
    }
    events_df = make_df(
        spark, "behavior_events", [*rows, behavior(None), behavior(user_id=None)]
    )
    assert_same_rows(collect_rows(audience.estimate_audience(events_df)), expected)


def test_audience_estimate_is_within_tolerance_for_large_groups_and_ignores_duplicates(
    spark,
):
    events_df = spark.range(200_000).selectExpr(
        "string(id) user_id", "timestamp_seconds(1) event_time", "'a' category"
    )
    duplicated_df = events_df.union(events_df).repartition(5)
    baseline, with_duplicates = (
        collect_rows(audience.estimate_audience(df), "users_7d")
        for df in (events_df, duplicated_df)
    )
    assert baseline == with_duplicates
    assert baseline[0][0] == pytest.approx(200_000, rel=0.04)


def test_each_payment_is_matched_to_orders_or_reported_unmatched(spark):
    rng = random.Random(3)
    order_ids = rng.choices(["hot", *"abcdefgh"], [8, *[1] * 8], k=400)
    events = [
        (f"e{n}", order_id, rng.randrange(600), n % 2 == 0)
        for n, order_id in enumerate(order_ids)
    ]
    expected = []
    for event_id, order_id, paid_at, _ in events[::2]:
        matches = [
            order_event_id
            for order_event_id, join_key, placed_at, _ in events[1::2]
            if join_key == order_id and abs(placed_at - paid_at) <= 7
        ]
        expected += [
            (event_id, order_event_id, "matched") for order_event_id in matches
        ] or [(event_id, None, "no_order")]
    df = spark.createDataFrame(
        [
            (event_id, order_id, at(seconds), "u", 1.0, is_payment)
            for event_id, order_id, seconds, is_payment in events
        ],
        "event_id string, order_id string, event_time timestamp, user_id string, amount double, is_payment boolean",
    )
    result_df = matching.match_payments_to_orders(df, df, 7).unionByName(
        matching.find_unmatched_payments(df, df, 7)
    )
    assert_same_rows(
        collect_rows(result_df, "payment_event_id", "order_event_id", "outcome"),
        expected,
    )


def test_heavy_hitters_among_many_rare_values(spark):
    users = (
        ["guest"] * 20_000
        + ["just_in"] * 300
        + ["just_out"] * 239
        + [f"u{n}" for n in range(39_461)]
    )
    random.Random(7).shuffle(users)
    events_df = make_df(
        spark,
        "behavior_events",
        [{"user_id": user} for user in [*users, *[None] * 9_000]],
    )
    actual = collect_rows(audience.find_heavy_hitters(events_df))
    expected = [("user", "guest", 60_000), ("user", "just_in", 60_000)]
    assert sorted((kind, item, total) for kind, item, _, total in actual) == expected
    counts = Counter(users)
    assert all(abs(estimate - counts[item]) <= 30 for _, item, estimate, _ in actual)


def test_payment_quantiles_are_within_rank_error_bound(spark):
    rng = random.Random(8)
    amounts = defaultdict(list)
    rows = []
    for method, age, count in [("upi", 7, 30_000), (None, 6, 3)]:
        amounts[method] = sorted(
            round(rng.lognormvariate(8, 2), 2) for _ in range(count)
        )
        rows += [
            payment(amount=amount, payment_method=method, account_age_days=age)
            for amount in amounts[method]
        ]
    ignored = [*[rows[0]] * 5_000, payment(status="failed"), payment(amount=None)]
    actual = collect_rows(
        payments.estimate_payment_quantiles(
            make_df(spark, "payment_events", rows + ignored)
        )
    )
    assert_same_rows(
        [row[:3] for row in actual], [("upi", False, 30_000), (None, True, 3)]
    )
    for method, _, count, *estimates in actual:
        for quantile, estimate in zip(payments.PERCENTILES.values(), estimates):
            assert (
                abs(bisect.bisect(amounts[method], estimate) - quantile * count)
                <= 0.001 * count + 1
            )
