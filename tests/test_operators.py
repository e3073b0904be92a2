"""Tests for the generic operators against plain Python reference results, using skewed data with one hot key."""

import json
import math
import random
from collections import defaultdict
from fractions import Fraction
from time import perf_counter

import pytest
from pyspark.sql.functions import col, desc, lit, nullifzero

from tallyard.operators import quality
from tallyard.operators.changes import ChangeRule
from tallyard.operators.components import connected_components
from tallyard.operators.joins import skew_aware_join, bloom_filter_by_keys
from tallyard.operators.profiles import profile_json_paths
from tallyard.operators.quantiles import exact_quantile
from tallyard.operators.repeats import repeat_rows
from tallyard.operators.timeline import Timeline
from tallyard.operators.windows import fill_empty_windows
from tests.building import DAY, at
from tests.comparing import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_rows(count):
    rng = random.Random(count)
    keys = rng.choices(["hot", "warm", None, *"abcdef"], [20, 5, 3, *[1] * 6], k=count)
    return [(key, step, rng.randint(-50, 50)) for step, key in enumerate(keys)]


@pytest.mark.parametrize("count, task_rows", [(25, 0), (600, 0), (600, 1000)])
def test_timeline_computes_lags_and_running_aggregates_across_partitions(
    spark, count, task_rows
):
    rows = make_skewed_rows(count)
    expected = []
    history_by_key = defaultdict(list)
    for key, step, value in rows:
        history = history_by_key[key]
        lags = (history[::-1] + [None] * 3)[:3]
        expected.append(
            (key, step, value, *lags, sum(history) + value, max(history, default=None))
        )
        history.append(value)
    timeline = (
        Timeline.of(
            spark.createDataFrame(rows[::-1], "key string, step int, value int"),
            ["key"],
            ["step"],
            task_rows,
        )
        .with_previous("value", "one", "two", "three")
        .with_running_sum(col("value"), "total")
        .with_earlier_max(col("value"), "record")
    )
    plan = timeline.rows._jdf.queryExecution().executedPlan().toString()
    assert (
        "rangepartitioning" in plan
        if task_rows < count
        else plan.count("Exchange") == 1
    )
    assert_same_rows(collect_rows(timeline.rows), expected)


def test_filtered_timeline_assigns_row_numbers_for_hot_and_regular_keys(spark):
    rows = make_skewed_rows(200)
    filtered = [(key, step) for key, step, value in rows if value > 0]
    expected = [
        (
            step,
            sum(
                other_key == key and other_step >= step
                for other_key, other_step in filtered
            ),
        )
        for key, step in filtered
    ]
    timeline = Timeline.of(
        spark.createDataFrame(rows, "key string, step int, value int"),
        ["key"],
        [desc("step")],
        0,
    )
    numbered = timeline.where("value > 0").with_running_sum(lit(1), "place")
    assert_same_rows(collect_rows(numbered.rows, "step", "place"), expected)


@pytest.mark.parametrize("share", [Fraction(1, 2), Fraction(9, 10)])
def test_exact_quantile(spark, share):
    rows = [*make_skewed_rows(300), ("single", 0, 4), ("pair", 0, -40), ("pair", 0, 40)]
    values_by_key = defaultdict(list)
    for key, _, value in rows:
        values_by_key[key].append(value)
    expected = [
        (
            key,
            sorted(values)[math.ceil(share * len(values)) - 1],
            sorted(values)[math.floor(share * len(values))],
        )
        for key, values in values_by_key.items()
    ]
    df = spark.createDataFrame(
        [*rows, ("hot", 0, None)], "key string, step int, value bigint"
    )
    assert_same_rows(
        collect_rows(exact_quantile(df, ["key"], "value", share, bin_width=7)), expected
    )


@pytest.mark.parametrize("edges_per_task", [25, 1000])
def test_connected_components_on_chain_star_and_small_subgraphs(spark, edges_per_task):
    chain = [f"c{n}" for n in range(120)]
    spokes = [f"s{n}" for n in range(60)]
    edges = [
        *zip(chain, chain[1:]),
        *[("hub", spoke) for spoke in spokes],
        ("x", "y"),
        ("y", "x"),
        ("z", "z"),
    ]
    edges_df = spark.createDataFrame(edges, "a string, b string")
    components = defaultdict(set)
    for node, label in collect_rows(connected_components(edges_df, edges_per_task)):
        components[label].add(node)
    assert sorted(components.values(), key=len) == [
        {"x", "y"},
        {"hub", *spokes},
        set(chain),
    ]


def test_change_detection_skips_unchanged_and_stale_rows(spark):
    rows = [
        (1, 1, "A"),
        (2, 2, "A"),
        (3, 4, "B"),
        (4, 3, "C"),
        (5, 4, "A"),
        (6, 5, None),
        (7, 6, None),
    ]
    df = spark.createDataFrame(rows, "step int, version int, state string").withColumn(
        "key", lit("k")
    )
    rule = ChangeRule(["key"], ["step"], ["state"], ["version"])
    assert sorted(collect_rows(rule.changes(df), "step")) == [(1,), (3,), (5,), (6,)]
    state_df = rule.last_states(rule.mark(df.where("step <= 4")))
    assert collect_rows(state_df, "step", "state") == [(3, "B")]
    next_batch_df = rule.mark(df.where("step in (4, 6, 7)"), state_df)
    assert_same_rows(
        collect_rows(next_batch_df, "step", "changed"),
        [(4, None), (6, True), (7, False)],
    )


def test_bloom_filter_keeps_all_matching_keys_with_few_false_positives(spark):
    df, keys_df = (
        spark.range(0, 20_000, step).select(nullifzero("id").alias("key"))
        for step in (1, 100)
    )
    candidates = set(collect_rows(bloom_filter_by_keys(df, keys_df, ["key"], words=64)))
    assert set(collect_rows(keys_df)) <= candidates and len(candidates) < 2000


def test_skew_aware_join_is_null_safe_only_when_requested(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, found int")
    assert_same_rows(
        collect_rows(skew_aware_join(df, lookup_df, ["key"])),
        [("a", 1), (None, None), ("b", None)],
    )
    assert_same_rows(
        collect_rows(skew_aware_join(df, lookup_df, ["key"], nulls_match=True)),
        [("a", 1), (None, 2), ("b", None)],
    )


def test_skew_aware_join_enables_aqe_skew_split_unlike_plain_join(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "md5(string(id)) as text"
    )
    counts_df = (
        spark.range(120_000).selectExpr("id div 2 as key").groupBy("key").count()
    )

    def uses_skew_join(joined_df):
        joined_df.toArrow()
        return "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(skew_aware_join(facts_df, counts_df, ["key"]))
    assert not uses_skew_join(facts_df.join(counts_df, "key", "left"))


def test_empty_windows_are_filled_only_within_a_day(spark):
    active_windows = [
        (at(DAY - 40), 1, "x"),
        (at(DAY - 20), 2, "y"),
        (at(DAY + 10), 3, "z"),
    ]
    summary_df = spark.createDataFrame(
        active_windows, "window_start timestamp, events int, top string"
    )
    assert_same_rows(
        collect_rows(fill_empty_windows(summary_df, 10, {"top": "none"})),
        [*active_windows, (at(DAY - 30), 0, "none")],
    )


def test_quality_checks_list_and_count_violations(spark):
    df = spark.createDataFrame(
        [("a",), ("a",), ("b",), (None,), (None,)], "code string"
    )
    parent_df = spark.createDataFrame([("b",), ("b",), (None,)], "id string")
    violations = {
        "filled": quality.find_rows_with_nulls(df, "code"),
        "unique": quality.find_duplicate_keys(df, "code"),
        "known": quality.find_orphan_keys(df, "code", parent_df, "id"),
        "listed": quality.find_invalid_values(df, "code", ["a", "b"]),
    }
    assert (
        collect_rows(violations["unique"])
        == collect_rows(violations["known"])
        == [("a", 2)]
    )
    expected = [
        ("filled", 2, False),
        ("unique", 1, False),
        ("known", 1, False),
        ("listed", 0, True),
    ]
    assert_same_rows(collect_rows(quality.count_failures(violations)), expected)


def test_repeat_rows_handles_counts_above_run_length(spark):
    repeated_df = repeat_rows(
        spark.range(1, 10).selectExpr("id", "id as times"), "times", run_length=4
    )
    assert_same_rows(
        collect_rows(repeated_df), [(n,) for n in range(1, 10) for _ in range(n)]
    )


def collect_json_profile(spark, payloads):
    df = spark.createDataFrame(
        [(None, payload, at(0)) for payload in payloads],
        "feed string, text binary, time timestamp",
    )
    profile_df = profile_json_paths(df, ["feed"], "text", "time")
    return collect_rows(
        profile_df, "path", "json_type", "occurrences", "documents", "document_share"
    )


def test_json_profile_runtime_is_similar_for_one_large_and_many_small_documents(spark):
    def time_profiling(num_docs, num_items):
        payload = json.dumps({"items": [{"id": n} for n in range(num_items)]}).encode()
        start = perf_counter()
        actual = collect_json_profile(spark, [payload] * num_docs)
        elapsed = perf_counter() - start
        counts = [("$", "object", 1), ("$.items", "array", 1)]
        counts += [
            ("$.items[]", "object", num_items),
            ("$.items[].id", "number", num_items),
        ]
        assert_same_rows(
            actual,
            [
                (path, json_type, count * num_docs, num_docs, 1.0)
                for path, json_type, count in counts
            ],
        )
        return elapsed

    time_profiling(1, 1)  # Warm-up run to start the workers and compile the plan.
    baseline_seconds = time_profiling(10_000, 10)
    assert time_profiling(1, 100_000) < 3 * baseline_seconds + 3


def test_json_profile_includes_valid_payloads_and_skips_invalid_ones(spark):
    # These edge-case and invalid payloads are synthetic.
    valid_payloads = [
        b' \r\n\t{"a": {"b": 1}, "a.b": 1e999, "c": [true], "c[]": false}\n',
        rb'{"e": [{"\ud800": null}, {"\udfff": null}], "\ud83d\ude00": "7"}',
        b'{"a.b": ' + b"9" * 900 + b"}",
        b'{"deep": ' + b"[" * 998 + b"]" * 998 + b"}",
    ]
    invalid_payloads = [
        None,
        b"",
        b"[{}]",
        b"7",
        b'{"a": 1',
        b'{"a": 1} {}',
        b'{"a": NaN}',
        b'{"a": 1, "a": 2}',
        b'{"\xff": 1}',
    ]
    expected = [
        ("$", "object", 4, 4, 1.0),
        ("$.a", "object", 1, 1, 0.25),
        ("$.a.b", "number", 3, 2, 0.5),
        ("$.c", "array", 1, 1, 0.25),
        ("$.c[]", "boolean", 2, 1, 0.25),
        ("$.e", "array", 1, 1, 0.25),
        ("$.e[]", "object", 2, 1, 0.25),
        ("$.e[].?", "null", 2, 1, 0.25),
        ("$.\U0001f600", "string", 1, 1, 0.25),
        *(("$.deep" + "[]" * depth, "array", 1, 1, 0.25) for depth in range(998)),
    ]
    assert_same_rows(
        collect_json_profile(spark, valid_payloads + invalid_payloads), expected
    )
    assert collect_json_profile(spark, invalid_payloads) == []
