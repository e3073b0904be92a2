"""Shop warehouse models and data tests, from the export tables to the business health mart."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyard.operators.quality import find_rows_with_nulls, find_duplicate_keys
from tallyard.plans.warehouse import Model, Warehouse
from tallyard.shop import marts
from tallyard.shop.export import ExportTables


def build_shop_warehouse(
    warehouse: Warehouse, export: ExportTables
) -> dict[str, DataFrame]:
    """Register the staging views and overwrite the dimension, daily fact and mart tables."""
    models = {
        "stg_analytics": Model("view", marts.stg_analytics, ["analytics"]),
        "stg_fraud": Model("view", marts.stg_fraud, ["fraud"]),
        "stg_inventory": Model("view", marts.stg_inventory, ["inventory"]),
        "dim_event_types": Model(
            "table", partial(marts.dim_event_types, warehouse.spark), []
        ),
        "fct_daily_summary": Model(
            "table",
            marts.fct_daily_summary,
            ["stg_analytics", "stg_fraud", "stg_inventory"],
        ),
        "mart_business_health": Model(
            "table", marts.mart_business_health, ["fct_daily_summary"]
        ),
    }
    sources = {
        "analytics": export.analytics,
        "fraud": export.fraud,
        "inventory": export.inventory,
    }
    return warehouse.build(
        models, {name: table.read() for name, table in sources.items()}
    )


def build_shop_tests(model_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the failing rows for each data test on the built models."""
    return {
        "event_at_not_null": find_rows_with_nulls(
            model_dfs["stg_analytics"], "event_at"
        ),
        "alert_id_not_null": find_rows_with_nulls(model_dfs["stg_fraud"], "alert_id"),
        "alert_id_unique": find_duplicate_keys(model_dfs["stg_fraud"], "alert_id"),
        "event_date_not_null": find_rows_with_nulls(
            model_dfs["fct_daily_summary"], "event_date"
        ),
        "event_date_unique": find_duplicate_keys(
            model_dfs["fct_daily_summary"], "event_date"
        ),
        "stock_ratio_not_negative": model_dfs["mart_business_health"].where(
            col("stock_to_behavior_ratio") < 0
        ),
    }
