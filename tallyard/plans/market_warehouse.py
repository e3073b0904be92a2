"""Marketplace warehouse models: staging, dimensions, facts and a mart built from ten raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyard.functions.numbers import total
from tallyard.market import models
from tallyard.market.staging import DATASETS, ITEM_KEY, latest_extract
from tallyard.operators.unions import union_all
from tallyard.plans.warehouse import Model


def _staging_view(dataset: str) -> Model:
    return Model("view", lambda df: df.select(*DATASETS[dataset]), [dataset])


MARKET_MODELS = {
    "src_categories": _staging_view("categories"),
    "src_geolocation": _staging_view("geolocation"),
    "src_order_payments": _staging_view("order_payments"),
    "src_order_reviews": _staging_view("order_reviews"),
    "src_orders": _staging_view("orders"),
    "src_products": _staging_view("products"),
    "src_sellers": _staging_view("sellers"),
    "src_customers": Model("table", latest_extract, ["customers"]),
    "src_order_items": Model("table", lambda df: df.drop("load_date"), ["order_items"]),
    "dim_orders": Model("table", models.dim_orders, ["src_orders"]),
    "dim_seller_products": Model(
        "inline",
        models.dim_seller_products,
        ["src_order_items", "src_products", "src_sellers"],
    ),
    "fct_cust_orders": Model(
        "table", models.fct_cust_orders, ["src_orders", "src_customers"]
    ),
    "fct_order_items": Model(
        "incremental", models.fct_order_items, ["src_order_items"], ITEM_KEY
    ),
    "mat_order_placed": Model(
        "table", models.mat_order_placed, ["fct_order_items", "delivery_dates"]
    ),
}


def model_sizes(model_dfs: dict[str, DataFrame]) -> DataFrame:
    """Return total and distinct row counts per model. A difference indicates duplicate rows."""
    return union_all(
        df.groupBy(*df.columns)
        .count()
        .agg(
            lit(name).alias("model"),
            total("count").alias("row_count"),
            count("*").alias("distinct_rows"),
        )
        for name, df in model_dfs.items()
    )
