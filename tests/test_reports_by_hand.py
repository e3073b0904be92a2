"""Tests for report output against hand-computed results on small synthetic datasets, and for report sort order."""

import datetime
from decimal import Decimal

import pytest

from tallyard.league import jobs as league_jobs
from tallyard.league import queries as league
from tallyard.market import queries as market
from tallyard.shop import queries as shop
from tests.building import DAY, DataFolder, at, behavior, order, payment, record
from tests.comparing import assert_same_rows, collect_rows

HOUR = 3600
MARCH = datetime.date(2025, 3, 1)
MAY = datetime.date(2025, 5, 1)


def land_shop(data):
    """Write shop events: Ann completes the funnel, Bob orders before add-to-cart, Cy adds to cart before viewing."""
    cart_times = {"ann": 10, "bob": 20, "cy": 9}
    behavior_events = [behavior(10, user_id=user) for user in cart_times]
    behavior_events += [
        behavior(seconds, user_id=user, action="add_to_cart")
        for user, seconds in cart_times.items()
    ]
    data.land("behavior_events", [*behavior_events, behavior_events[0]])
    order_histories = [
        ("o1", "ann", {"placed": 10, "shipped": 10 + HOUR, "delivered": 10 + 2 * HOUR}),
        ("o2", "bob", {"placed": 15, "shipped": 14, "delivered": 15 + 5 * HOUR}),
        ("o3", "ann", {"placed": 30, "cancelled": 30}),
        ("o4", "ann", {"shipped": 40}),
    ]
    orders = [
        order(seconds, order_id=o, user_id=user, status=s)
        for o, user, times in order_histories
        for s, seconds in times.items()
    ]
    data.land("order_events", orders)
    unretried_failure = payment(5, status="failed", order_id="o2", user_id="bob")
    attempts = [
        payment(n, status="success" if n % 2 else "failed", amount=3e5 + n)
        for n in (2, 3, 4, 5)
    ]
    data.land("payment_events", [*attempts, unretried_failure, unretried_failure])


def land_market(data):
    """Write market tables: one customer with two accounts orders in March and May, another only in March."""
    orders = [
        ("o1", "c1", 0, 2),
        ("o2", "c2", 1, 5),
        ("o3", "c3", 60, None),
        ("o1", "c1", 0, 2),
    ]
    data.land(
        "market_orders",
        [
            {
                "order_id": order_id,
                "customer_id": customer_id,
                "order_purchase_timestamp": at(purchased * DAY),
                "order_delivered_carrier_date": at((purchased + 1) * DAY),
                "order_delivered_customer_date": delivered
                and at(delivered * DAY + 12 * HOUR),
                "order_estimated_delivery_date": at(2 * DAY),
            }
            for order_id, customer_id, purchased, delivered in orders
        ],
    )
    unique_ids = {"c1": "ann", "c2": "bob", "c3": "ann"}
    customer_fields = {"customer_state": "SP", "extract_date": MAY}
    data.land(
        "market_customers",
        [
            {"customer_id": c, "customer_unique_id": uid, **customer_fields}
            for c, uid in unique_ids.items()
        ],
    )
    columns = (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "load_date",
    )
    order_items = [
        ("o1", 1, "lamp", "s1", Decimal(10), MARCH),
        ("o1", 1, "lamp", "s1", Decimal(10), MARCH),
        ("o1", 1, "lamp", "s1", Decimal(99), MAY),
        ("o1", 2, "lamp", "s1", Decimal(20), MARCH),
        ("o2", 1, "kite", "s1", Decimal(5), MARCH),
        ("o3", 1, "lost", "s2", None, MAY),
    ]
    shipping_fields = {"freight_value": Decimal(1), "shipping_limit_date": at(DAY)}
    data.land(
        "market_order_items",
        [dict(zip(columns, item), **shipping_fields) for item in order_items],
    )
    catalog = [("lamp", "casa"), ("lamp", "luz"), ("kite", "vento")]
    data.land(
        "market_products",
        [
            {"product_id": p, "product_category_name": category}
            for p, category in catalog
        ],
    )
    csv_exports = {
        "categories": ["header", "casa,house", "casa,home"],
        "order_payments": [
            "header",
            "o1,1,card,1,30.00",
            "o1,1,card,1,30.00",
            "o1,2,card,1,2.00",
            "o2,1,card,1,5.99",
        ],
        "order_reviews": [
            "header",
            "r1,o1,5,,,,",
            "r1,o1,5,again,,,",
            "r2,o2,2,,,,",
            "r3,o2,9,,,,",
        ],
    }
    records = [
        {
            "file_name": name,
            "dataset": name,
            "record_no": record_no,
            "record_text": line,
        }
        for name, lines in csv_exports.items()
        for record_no, line in enumerate(lines, start=1)
    ]
    data.land("market_csv_records", records)


def land_league(data):
    """Write the league log: Ash beats Elm, then they draw. The standings move Ash up and deduct Elm's point."""
    season = {"competition_code": "PL", "season_year": 2025}

    def make_match(match_id, home_team, away_team, home_score):
        match_fields = {
            "home_team": home_team,
            "away_team": away_team,
            "home_score": home_score,
            "away_score": 1,
        }
        return record(
            "matches",
            match_id,
            {
                "id": match_id,
                "utcDate": at(match_id),
                "status": "FINISHED",
                **season,
                **match_fields,
            },
        )

    def make_snapshot(seconds, *teams):
        fields = ("team_id", "team_name", "position", "playedGames", "points")
        standings = [dict(zip(fields, team)) for team in teams]
        return record(
            "STANDINGS",
            seconds,
            {"table": standings, "ingestion_timestamp": at(seconds), **season},
        )

    earlier = make_snapshot(
        10,
        (1, "Ash", 5, 0, 0),
        (2, "Elm", 4, 0, 0),
        (3, "Oak", 12, 0, 0),
        (4, "Yew", 8, 0, 0),
    )
    later = make_snapshot(
        20, (1, "Ash", 1, 2, 4), (2, "Elm", 4, 2, 0), (3, "Oak", 9, 0, 0)
    )
    data.land(
        "league_log",
        [
            make_match(1, "Ash", "Elm", 2),
            make_match(2, "Elm", "Ash", 1),
            later,
            earlier,
        ],
    )


EXPECTED = {
    shop.conversion_funnel: [("lamp", 3, 2, 1, 1 / 3)],
    shop.fulfillment_times: [("north", 3, 1, 2, 1, 1.0, 3.5)],
    shop.payment_retries: [("o1", 2, at(2), at(4), at(5))],
    shop.user_risk_profile: [
        ("ann", 2, 2, 1, 0.5, 2, 1, 300_005.0),
        ("bob", 2, 1, 0, 0.0, 1, 0, 0.0),
        ("cy", 2, 0, 0, None, 0, 0, 0.0),
    ],
    market.monthly_category_sales: [
        (MARCH, "home", 1, 2, 30, 2),
        (MARCH, "vento", 1, 1, 5, 1),
        (MAY, "unknown", 1, 1, 0, 1),
    ],
    market.seller_scorecard: [("s1", 2, 3, 35, 1, 2, 3.5), ("s2", 1, 1, 0, 1, 0, None)],
    market.payment_reconciliation: [
        ("o1", 32, 32, 0, "settled"),
        ("o2", 6, Decimal("5.99"), Decimal("-0.01"), "underpaid"),
        ("o3", 1, 0, -1, "no_payments"),
    ],
    market.repeat_cohorts: [(MARCH, 0, 2, 2, 1.0), (MARCH, 2, 1, 1, 0.5)],
    market.delivery_performance: [("SP", MARCH, 2, 3.5, 4.5, 1, 0.5)],
    league.team_form: [
        (1, "HOME", "PL", 2025, "Ash", at(1), "W", 3, "W"),
        (1, "AWAY", "PL", 2025, "Elm", at(1), "L", 0, "L"),
        (2, "HOME", "PL", 2025, "Elm", at(2), "D", 1, "LD"),
        (2, "AWAY", "PL", 2025, "Ash", at(2), "D", 4, "WD"),
    ],
    league.position_moves: [
        ("PL", 2025, 1, 1, at(20), 5, 1, 4),
        ("PL", 2025, 3, 1, at(20), 12, 9, 3),
    ],
    league.standings_reconciliation: [
        ("PL", 2025, "Ash", 2, 4, 2, 4, "agree"),
        ("PL", 2025, "Elm", 2, 1, 2, 0, "differ"),
        ("PL", 2025, "Oak", None, None, 0, 0, "table_only"),
    ],
}


@pytest.fixture(scope="module")
def small_tables(tmp_path_factory):
    folder = DataFolder(tmp_path_factory.mktemp("by_hand"))
    for write_tables in (land_shop, land_market, land_league):
        write_tables(folder)
    return folder.path


@pytest.mark.parametrize("report", EXPECTED)
def test_report_matches_hand_computed_rows(spark, small_tables, report):
    assert_same_rows(collect_rows(report(spark, small_tables)), EXPECTED[report])


def test_bottom_four_positions_are_in_relegation_zone(spark, small_tables):
    assert dict(
        collect_rows(
            league.qualification(spark, small_tables),
            "position",
            "qualification_status",
        )
    ) == {
        1: "League Leader",
        4: "Champions League Spot",
        5: "Europa League Spot",
        8: "Mid-Table",
        9: "Relegation Zone",
        12: "Relegation Zone",
    }


def test_fulfillment_rate_is_null_for_window_without_placed_orders(spark, small_tables):
    rates = dict(
        collect_rows(
            shop.order_totals(spark, small_tables), "window_start", "fulfillment_rate"
        )
    )
    assert (rates[at(10)], rates[at(10 + 2 * HOUR)]) == (0, None)


@pytest.mark.parametrize(
    "report, columns, descending",
    [
        (shop.metric_series, ["window_start"], False),
        (shop.latest_windows, ["event_at"], True),
        (league.standings_mart, ["league_code", "position"], False),
        (league.qualification, ["league_code", "season_year", "position"], False),
        (league.weekly_performance, ["week_start", "points"], True),
        (league_jobs.warehouse_build, ["avg_goals_per_game"], True),
    ],
)
def test_sorted_reports_return_rows_in_order(
    spark, sample_data, many_partitions, report, columns, descending
):
    rows = collect_rows(report(spark, str(sample_data / "sf0.01")), *columns)
    sort_keys = [[(value is not None, value) for value in row] for row in rows]
    assert len(set(rows)) > 5 and sort_keys == sorted(sort_keys, reverse=descending)
