"""Primary key and foreign key checks for the marketplace tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit, when

from tallyard.functions.rows import all_not_null
from tallyard.market.staging import ITEM_KEY
from tallyard.operators.quality import find_orphan_keys
from tallyard.operators.unions import union_all

PRIMARY_KEYS = {
    "orders": ("order_id",),
    "order_items": ITEM_KEY,
    "customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
}

# Relation name -> (child table, parent table, join key).
FOREIGN_KEYS = {
    "orders_customers": ("orders", "customers", "customer_id"),
    "items_orders": ("order_items", "orders", "order_id"),
    "payments_orders": ("order_payments", "orders", "order_id"),
    "reviews_orders": ("order_reviews", "orders", "order_id"),
    "items_products": ("order_items", "products", "product_id"),
    "items_sellers": ("order_items", "sellers", "seller_id"),
    "products_categories": ("products", "categories", "product_category_name"),
}


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts for null and duplicate primary keys in each table.

    Keys with any null column are grouped under one null key, so a single scan serves both checks.
    """
    is_null_key = col("key_value").isNull()
    key_counts = union_all(
        tables[name]
        .groupBy(
            when(all_not_null(*key_cols), concat_ws("#", *key_cols)).alias("key_value")
        )
        .agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, key_cols in PRIMARY_KEYS.items()
    )
    check = when(is_null_key, "not_null").otherwise("unique").alias("check_name")
    return key_counts.where(is_null_key | (col("row_count") > 1)).select(
        "table_name", check, "key_value", "row_count"
    )


def find_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the orphaned foreign keys in each relation, with the number of child rows referencing each."""
    return union_all(
        find_orphan_keys(tables[child], join_key, tables[parent])
        .select(lit(name), join_key, "row_count")
        .toDF("relation", "missing_key", "child_rows")
        for name, (child, parent, join_key) in FOREIGN_KEYS.items()
    )
