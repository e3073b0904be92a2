"""Input tables and their schemas.

Each table is stored in the data directory as ``NAME.parquet``, either a single file or an optionally
partitioned directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources.files import (
    read_parquet,
    repartition_if_few_files,
    stream_parquet,
)

LOG_COLUMNS = {
    "topic": "string",
    "partition_no": "int",
    "msg_offset": "bigint",
    "arrived_at": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}

COLUMNS: dict[str, dict[str, str]] = {
    "shop_log": LOG_COLUMNS,
    "behavior_events": {
        "event_id": "string",
        "user_id": "string",
        "event_time": "timestamp",
        "action": "string",
        "product_id": "string",
        "category": "string",
        "price": "double",
        "device": "string",
        "country": "string",
        "session_id": "string",
    },
    "order_events": {
        "event_id": "string",
        "event_time": "timestamp",
        "order_id": "string",
        "user_id": "string",
        "product_id": "string",
        "category": "string",
        "quantity": "int",
        "unit_price": "double",
        "order_total": "double",
        "status": "string",
        "warehouse_id": "string",
    },
    "payment_events": {
        "event_id": "string",
        "event_time": "timestamp",
        "payment_id": "string",
        "order_id": "string",
        "user_id": "string",
        "amount": "double",
        "currency": "string",
        "payment_method": "string",
        "status": "string",
        "account_age_days": "int",
    },
    "shop_mends": {
        "mend_id": "bigint",
        "mended_at": "timestamp",
        "source_topic": "string",
        "source_partition": "int",
        "source_offset": "bigint",
        "msg_value": "binary",
    },
    "market_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp",
        "order_approved_at": "timestamp",
        "order_delivered_carrier_date": "timestamp",
        "order_delivered_customer_date": "timestamp",
        "order_estimated_delivery_date": "timestamp",
    },
    "market_order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp",
        "price": "decimal(18,2)",
        "freight_value": "decimal(18,2)",
        "load_date": "date",
    },
    "market_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
        "extract_date": "date",
    },
    "market_products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "int",
        "product_description_lenght": "int",
        "product_photos_qty": "int",
        "product_weight_g": "int",
        "product_length_cm": "int",
        "product_height_cm": "int",
        "product_width_cm": "int",
    },
    "market_sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "market_csv_records": {
        "file_name": "string",
        "record_no": "bigint",
        "dataset": "string",
        "record_text": "string",
    },
    "league_payloads": {
        "poll_id": "bigint",
        "endpoint": "string",
        "competition_code": "string",
        "season_year": "int",
        "fetched_at": "timestamp",
        "payload": "string",
    },
    "league_log": LOG_COLUMNS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, to_parse: bool = False
) -> DataFrame:
    """Read an input table as a batch. ``to_parse`` repartitions small inputs to parallelize JSON parsing."""
    path = table_path(data_dir, name)
    df = read_parquet(spark, path, COLUMNS[name])
    return repartition_if_few_files(df, path) if to_parse else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table as a stream, processing each file once.

    ``spread`` repartitions based on the files currently present, so use it only if the run reads no new files.
    """
    path = table_path(data_dir, name)
    df = stream_parquet(spark, path, COLUMNS[name])
    return repartition_if_few_files(df, path) if spread else df
