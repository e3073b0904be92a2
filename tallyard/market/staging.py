"""Staging layer: typed tables for the marketplace exports, and cleaned views shared by the marts.

The exports are not validated. Any column can be null, rows can be duplicated and keys are not
enforced, so lookup tables are deduplicated to one row per key before use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, size

from tallyard.functions.csv_fields import parse_field, split_record, unquote
from tallyard.functions.rows import all_not_null
from tallyard.operators.joins import skew_aware_join
from tallyard.sources.datasets import COLUMNS

ITEM_KEY = ("order_id", "order_item_id")

# Schemas of the exports delivered as CSV text, in field order.
TEXT_DATASETS = {
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "decimal(18,2)",
    },
    "order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "timestamp",
        "review_answer_timestamp": "timestamp",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "categories": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "delivery_dates": {"order_id": "string", "delivery_date": "date"},
}

# Schemas of the exports delivered as typed tables.
TYPED_DATASETS = {
    name: COLUMNS[f"market_{name}"]
    for name in ("orders", "order_items", "customers", "products", "sellers")
}

DATASETS = {**TYPED_DATASETS, **TEXT_DATASETS}


def parse_csv_records(
    records: DataFrame, dataset: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Parse a dataset's CSV records into typed columns, preceded by the pass-through columns in ``keep``.

    Header rows and records with the wrong field count are dropped. Empty or unparseable fields
    become null.
    """
    schema = DATASETS[dataset]
    fields = col("fields")
    return (
        records.where((col("dataset") == dataset) & (col("record_no") != 1))
        .withColumn("fields", explode(array(split_record("record_text"))))
        .where(size(fields) == len(schema))
        .select(
            *keep,
            *[
                parse_field(unquote(get(fields, index)), sql_type).alias(name)
                for index, (name, sql_type) in enumerate(schema.items())
            ],
        )
    )


def latest_extract(customers: DataFrame) -> DataFrame:
    """Return the customer rows from the most recent extract."""
    latest_date = customers.agg(F.max("extract_date")).scalar()
    return customers.where(col("extract_date") == latest_date).drop("extract_date")


def merge_duplicates_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate to one row per non-null key, taking the minimum non-null value of each non-key column."""
    min_exprs = [
        F.min(column).alias(column) for column in df.columns if column not in keys
    ]
    return df.where(all_not_null(*keys)).groupBy(*keys).agg(*min_exprs)


def keep_first_load(items: DataFrame) -> DataFrame:
    """Keep the rows from each order item's earliest load, as an incremental load would.

    Only keys that reappear in a later load take part in the join, and there are usually few of them.
    """
    reloaded_keys = (
        items.groupBy(*ITEM_KEY)
        .agg(
            F.min("load_date").alias("first_load"),
            F.max("load_date").alias("last_load"),
        )
        .where(col("first_load") < col("last_load"))
    )
    is_later_load = col("load_date") > col("first_load")
    return skew_aware_join(
        items,
        reloaded_keys,
        ITEM_KEY,
        "left_anti",
        nulls_match=True,
        condition=is_later_load,
    )


def deduplicate_order_items(items: DataFrame) -> DataFrame:
    """Return the order items that count as sales: each key's earliest load, with exact duplicates removed."""
    return keep_first_load(items).distinct()
