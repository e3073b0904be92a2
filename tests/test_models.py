"""Tests for the ML models: holdout accuracy, temporal leakage, and edge-case inputs."""

import datetime
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, lit

from tallyard.league import jobs as league
from tallyard.league import result_model
from tallyard.market import delivery_model
from tallyard.market import jobs as market
from tallyard.shop import failure_model, segments
from tallyard.shop import jobs as shop
from tallyard.shop.recommendations import Recommender
from tallyard.sources.datasets import COLUMNS, read_table
from tallyard.sources.models import ModelStore
from tallyard.sources.tables import Table
from tests.building import DAY, at, behavior, make_df, payment, record
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def larger_sample(sample_data):
    return str(sample_data / "sf0.1")


def test_failure_model_beats_baseline_and_scores_unseen_rows(spark, larger_sample, out):
    scored = collect_rows(shop.payment_failure_model(spark, larger_sample, out))
    store = ModelStore(spark, out)
    metrics = store.metrics.read().first()
    log_loss = statistics.fmean(
        -math.log(prob if failed else 1 - prob) for _, failed, prob in scored
    )
    assert log_loss == pytest.approx(metrics.log_loss)
    assert log_loss < 0.9 * metrics.baseline_log_loss
    unseen_df = make_df(
        spark,
        "payment_events",
        [{"event_id": "blank"}, payment(payment_method="barter", amount=-1.0)],
    )
    assert all(
        0 < prob < 1
        for (prob,) in collect_rows(
            failure_model.score(store.load(), unseen_df), "failure_probability"
        )
    )


def test_failure_model_scores_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), count("*")).collect()
    attempts_df = (
        make_df(spark, "payment_events", [payment()])
        .withColumn("failed", lit(True))
        .repartition(2)
    )
    assert (
        failure_model.score(failure_model.fit(attempts_df), attempts_df)
        .first()
        .failure_probability
        > 0.5
    )


def test_split_attempts_holds_out_last_three_days(spark):
    events = [payment(seconds) for seconds in (DAY - 0.000001, DAY, 3 * DAY + 5)]
    ignored = [events[0], payment(9 * DAY, status="refunded"), payment(None)]
    train_df, holdout_df = failure_model.split_attempts(
        make_df(spark, "payment_events", events + ignored)
    )
    assert (train_df.count(), holdout_df.count()) == (1, 2)


def test_delivery_model_beats_median_baseline_and_scores_unseen_rows(
    spark, larger_sample, out
):
    scored = collect_rows(market.delivery_time_model(spark, larger_sample, out))
    store = ModelStore(spark, out)
    metrics = store.metrics.read().first()
    mae = statistics.fmean(
        abs(actual - predicted) for _, actual, predicted in scored if actual is not None
    )
    assert mae == pytest.approx(metrics.mean_absolute_error)
    assert mae < 0.8 * metrics.baseline_mean_absolute_error
    assert all(predicted >= 0 for *_, predicted in scored)
    empty_dfs = [
        make_df(spark, f"market_{name}", [])
        for name in ("customers", "order_items", "sellers")
    ]
    facts_df = delivery_model.build_order_facts(
        make_df(spark, "market_orders", [{"order_id": "blank"}]), *empty_dfs
    )
    assert delivery_model.score(store.load(), facts_df).first().predicted_days >= 0


def test_orders_undelivered_at_cutoff_are_excluded_from_training(spark):
    order_days = {
        "arrived": (0, 9),
        "under way": (5, 10),
        "backwards": (5, 1),
        "held out": (10, 12),
        "last": (70, 80),
    }
    rows = [
        {
            "order_id": order_id,
            "order_purchase_timestamp": at(purchased * DAY),
            "order_delivered_customer_date": at(delivered * DAY),
        }
        for order_id, (purchased, delivered) in order_days.items()
    ]
    empty_dfs = [
        make_df(spark, f"market_{name}", [])
        for name in ("customers", "order_items", "sellers")
    ]
    splits = delivery_model.split_orders(
        delivery_model.build_order_facts(
            make_df(spark, "market_orders", rows), *empty_dfs
        )
    )
    assert [sorted(collect_rows(df, "order_id")) for df in splits] == [
        [("arrived",)],
        [("held out",), ("last",)],
    ]


def test_result_model_beats_baseline_and_scores_unseen_teams(spark, larger_sample, out):
    scored = collect_rows(league.match_result_model(spark, larger_sample, out))
    store = ModelStore(spark, out)
    metrics = store.metrics.read().first()
    outcomes = list(result_model.OUTCOMES.values())
    log_loss = statistics.fmean(
        -math.log(probs[outcomes.index(outcome)]) for _, outcome, *probs in scored
    )
    assert log_loss == pytest.approx(metrics.log_loss)
    assert log_loss < 0.95 * metrics.baseline_log_loss
    match_df = spark.createDataFrame(
        [("PL", "New", "Newer")],
        "league_code string, home_team string, away_team string",
    )
    for *_, p_home, p_draw, p_away in scored + collect_rows(
        result_model.score(store.load(), match_df)
    ):
        assert min(
            p_home, p_draw, p_away
        ) > 0 and p_home + p_draw + p_away == pytest.approx(1, abs=1e-9)


def test_models_handle_cold_start(spark, data):
    match_fields = {
        "competition_code": "PL",
        "home_team": "Ash",
        "away_team": "Elm",
        "home_score": 1,
        "away_score": 1,
    }
    rows_by_table = {
        "payment_events": [payment()],
        "behavior_events": [behavior()],
        "market_orders": [{"order_id": "o1", "order_purchase_timestamp": at(0)}],
        "market_customers": [{"extract_date": datetime.date(2024, 1, 1)}],
        "league_log": [
            record(
                "matches",
                0,
                {"id": 1, "status": "FINISHED", "utcDate": at(0), **match_fields},
            )
        ],
    }
    for name in COLUMNS:
        data.land(name, rows_by_table.get(name, []))
    assert shop.payment_failure_model(
        spark, data.path
    ).first().failure_probability == pytest.approx(0.5)
    assert market.delivery_time_model(spark, data.path).first().predicted_days >= 0
    assert league.match_result_model(spark, data.path).first().p_draw == pytest.approx(
        1 / 3
    )
    assert shop.product_recommendations(spark, data.path).isEmpty()
    assert collect_rows(shop.user_segments(spark, data.path)) == [("ann", 1, 0)]


def test_recommendation_hit_rate_beats_popularity_baseline(spark, larger_sample, out):
    behavior_df = read_table(spark, larger_sample, "behavior_events")
    events = collect_rows(
        behavior_df.select("user_id", "product_id", "event_time").dropna()
    )
    holdout_start = max(
        event_time for *_, event_time in events
    ).date() - datetime.timedelta(days=2)
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for user, product, event_time in events:
        (train if event_time.date() < holdout_start else holdout)[user].add(product)
    for user, product in collect_rows(
        shop.product_recommendations(spark, larger_sample, out), "user_id", "product_id"
    ):
        recommended[user].add(product)
    user_counts = Counter(
        product for products in train.values() for product in products
    )
    ranked_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    eval_users = [user for user in train if holdout[user] - train[user]]
    hit_rate = statistics.mean(
        bool(holdout[user] & recommended[user]) for user in eval_users
    )
    baseline = statistics.mean(
        bool(
            holdout[user] & {*[p for p in ranked_products if p not in train[user]][:10]}
        )
        for user in eval_users
    )
    assert len(eval_users) > 500 and hit_rate > 1.5 * baseline
    metrics = Table(spark, f"{out}/metrics").read().first()
    assert (
        metrics.users,
        metrics.hit_rate,
        metrics.baseline_hit_rate,
    ) == pytest.approx((len(eval_users), hit_rate, baseline))


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(10)
    categories = {f"p{n:04d}": ["home", "toys", None][n % 3] for n in range(1500)}
    catalog = list(categories)
    seen = {
        f"u{n}": set(rng.sample(catalog[:40], rng.randint(1, 25))) for n in range(30)
    }
    seen |= {"has seen all": set(catalog), "has seen most": set(catalog[:-4])}
    rows = [
        behavior(user_id=user, product_id=item, category=categories[item])
        for user in seen
        for item in seen[user]
    ]
    user_counts = {
        item: sum(item in items for items in seen.values()) for item in catalog
    }
    category_totals = {
        name: sum(user_counts[item] for item in catalog if categories[item] == name)
        for name in set(categories.values())
    }

    def get_top_unseen(seen_items):
        weights = {
            name: sum(categories[item] == name for item in seen_items)
            / category_totals[name]
            + 2 / len(rows)
            for name in category_totals
        }
        return sorted(
            set(catalog) - seen_items,
            key=lambda item: (-weights[categories[item]] * user_counts[item], item),
        )[:10]

    expected = [
        (user, rank, item)
        for user in seen
        for rank, item in enumerate(get_top_unseen(seen[user]), start=1)
    ]
    assert_same_rows(
        collect_rows(
            Recommender(make_df(spark, "behavior_events", rows + rows[:9])).suggest()
        ),
        expected,
    )


def test_segments_explain_most_of_the_variance(spark, sample_data):
    profiles_df = segments.build_action_profiles(
        read_table(spark, str(sample_data / "sf0.01"), "behavior_events")
    )
    clusters = defaultdict(list)
    for segment, *profile in collect_rows(
        segments.segment_users(profiles_df), "segment", *segments.ACTIONS
    ):
        clusters[segment].append(profile)

    def sum_of_squares(points):
        return np.var(points, axis=0).sum() * len(points)

    assert sorted(clusters) == [0, 1, 2, 3]
    assert (
        sum(map(sum_of_squares, clusters.values()))
        < sum_of_squares(np.concatenate(list(clusters.values()))) / 2
    )


@pytest.mark.parametrize("kinds", [2, 4])
def test_few_distinct_profiles_get_separate_segments(spark, kinds):
    rows = [behavior(user_id=f"many{n}") for n in range(200)]
    rows += [
        behavior(user_id=action, action=action)
        for action in [*segments.ACTIONS[1:kinds], "View", None]
    ]
    segmented_df = segments.segment_users(
        segments.build_action_profiles(make_df(spark, "behavior_events", rows + rows))
    )
    assert sorted(collect_rows(segments.describe_segments(segmented_df), "users")) == [
        *[(1,)] * (kinds - 1),
        (200,),
    ]
    assert segmented_df.where(col("events") != 1).isEmpty()
