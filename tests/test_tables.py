"""Tests for table storage under retries, write failures and long-running workloads."""

from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit

from tallyard.plans.warehouse import Model, Warehouse, append_new_rows
from tallyard.sources.storage import new_scratch_path
from tallyard.sources.tables import KeyedTable, Table
from tests.comparing import assert_same_rows, collect_rows


def numbers(spark, *values):
    return spark.range(1, numPartitions=1).select(explode(lit(list(values))).alias("n"))


def content(df):
    return sorted(n for (n,) in collect_rows(df))


def test_append_is_idempotent_and_earlier_versions_remain_readable(spark, out):
    table = Table(spark, out, "n int")
    assert content(table.read()) == []
    for batch_id, value in [(0, 1), (2, 2), (2, 2), (0, 1)]:
        table.append(numbers(spark, value), batch_id)
    assert content(table.read()) == [1, 2]
    assert content(table.read(before=2)) == [1]
    with pytest.raises(ValueError, match="comes before"):
        table.append(numbers(spark, 3), 1)


def test_failed_write_leaves_table_unchanged(spark, out):
    table = Table(spark, out, "n int")
    table.replace(numbers(spark, 1))
    failing_df = numbers(spark, 1, 0).select((1 / col("n")).cast("int").alias("n"))
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert content(table.read()) == [1]
    table.append(numbers(spark, 2))
    assert content(table.read()) == [1, 2]


def test_files_without_success_marker_are_ignored(spark, out):
    table = Table(spark, out, "n int")
    table.append(numbers(spark, 1), 0)
    next(Path(out).rglob("_SUCCESS")).unlink()
    assert content(table.read()) == []
    table.append(numbers(spark, 1), 0)
    assert content(table.read()) == [1]


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path / "odd [name], {really}"))
    old_snapshot = table.replace(numbers(spark, 1))
    old_folders = table.folders()
    table.replace(numbers(spark, 2))
    assert (content(old_snapshot), content(table.read())) == ([1], [2])
    assert table.superseded() == old_folders


def test_key_lookup_uses_broadcast_join_despite_key_type_mismatch(
    spark, out, many_partitions
):
    table = KeyedTable(spark, out, "key bigint, value bigint", ["key"])
    for factor in (1, 2):
        table.upsert(
            spark.range(1000).selectExpr("id as key", f"id * {factor} as value")
        )
    matched_df = table.read(
        among=spark.createDataFrame([(3,), (3,), (None,), (5000,)], "key int")
    )
    assert (
        "BroadcastHashJoin"
        in matched_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_rows(matched_df) == [(3, 6)]


def test_upsert_compaction_preserves_rows(spark, out):
    table = KeyedTable(spark, out, "key int, value int", ["key"])
    expected = {}
    table.changes.most_folders = 4
    for batch_id in range(14):
        upsert_key = batch_id * 5 % 7
        delete_key = batch_id * 3 % 7
        updates_df = (
            numbers(spark, upsert_key).toDF("key").withColumn("value", lit(batch_id))
        )
        previous_rows = sorted(expected.items())
        table.upsert(
            updates_df, batch_id, remove=numbers(spark, delete_key).toDF("key")
        )
        expected.pop(delete_key, None)
        expected[upsert_key] = batch_id
        assert len(table.changes.folders()) <= 4
    assert sorted(collect_rows(table.read())) == sorted(expected.items())
    assert sorted(collect_rows(table.read(before=13))) == previous_rows


def test_listing_skips_directories_with_only_superseded_batches(spark, out):
    table = Table(spark, out, "n int")
    table.shelf_size = 2
    for value in range(7):
        table.replace(numbers(spark, value))
    with patch.object(table, "_attempts", wraps=table._attempts) as listing_spy:
        table.append(numbers(spark, 7))
        assert content(table.read()) == [6, 7]
    assert {Path(call.args[0]).name for call in listing_spy.call_args_list} == {
        "shelf-00000006"
    }
    assert len(table.superseded()) == 6


def test_incremental_load_appends_only_new_keys(spark, out):
    def load(*rows, **options):
        df = spark.createDataFrame(rows, "key string, price int")
        return collect_rows(append_new_rows(Table(spark, out), df, ["key"], **options))

    initial_rows = [("a", 1), ("a", 2), (None, 3)]
    assert_same_rows(load(*initial_rows), initial_rows)
    for _ in range(2):
        assert_same_rows(
            load(("a", 9), (None, 9), ("b", 4), ("b", 4)),
            [*initial_rows, ("b", 4), ("b", 4)],
        )
    with pytest.raises(ValueError, match="has the columns"):
        append_new_rows(
            Table(spark, out),
            spark.createDataFrame([("c", 1.5)], "key string, price double"),
            ["key"],
        )
    assert load(("a", 9), full_refresh=True) == [("a", 9)]


def test_build_rejects_unknown_models_and_circular_dependencies(spark, out):
    models = {
        "egg": Model("view", lambda df: df, ["hen"]),
        "hen": Model("view", lambda df: df, ["egg"]),
    }
    with pytest.raises(ValueError, match="unknown models"):
        Warehouse(spark, out).build(models, {}, ["duck"])
    with pytest.raises(ValueError, match="depend on each other"):
        Warehouse(spark, out).build(models, {})


def test_built_tables_can_be_queried_by_name_from_another_session(spark, out):
    models = {"seen": Model("incremental", lambda df: df, ["load"], ["n"])}
    for values, expected in [([1], [1]), ([1, 2], [1, 2])]:
        Warehouse(spark, out, "marts").build(models, {"load": numbers(spark, *values)})
        assert content(spark.newSession().sql("SELECT * FROM marts.seen")) == expected


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "x")
