"""Read-only marketplace reports. Each takes a SparkSession and a data directory, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyard.market import checks, customers, delivery, models, sales
from tallyard.market.exports import read_current, read_exports
from tallyard.market.staging import latest_extract, parse_csv_records
from tallyard.sources.datasets import read_table


def review_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customer reviews from CSV records, preserving free-text fields verbatim."""
    records = read_table(spark, data_dir, "market_csv_records")
    return parse_csv_records(records, "order_reviews", keep=("file_name", "record_no"))


def payment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage order payments from CSV records, parsing amounts as exact decimals."""
    return parse_csv_records(
        read_table(spark, data_dir, "market_csv_records"), "order_payments"
    )


def geolocation_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage zip prefix coordinates from CSV records, preserving leading zeros in the prefix."""
    return parse_csv_records(
        read_table(spark, data_dir, "market_csv_records"), "geolocation"
    )


def delivery_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage manually maintained delivery dates, keeping file name and record number to trace invalid dates."""
    records = read_table(spark, data_dir, "market_csv_records")
    return parse_csv_records(records, "delivery_dates", keep=("file_name", "record_no"))


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customers from the latest extract."""
    return latest_extract(*read_exports(spark, data_dir, "customers"))


def dim_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order dimension with normalized status values."""
    return models.dim_orders(*read_exports(spark, data_dir, "orders"))


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer-order fact table, which links each order to its customer's zip prefix."""
    return models.fct_cust_orders(*read_current(spark, data_dir, "orders", "customers"))


def seller_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order items to products and sellers, leaving nulls where there is no match."""
    return models.dim_seller_products(
        *read_exports(spark, data_dir, "order_items", "products", "sellers")
    )


def key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the marketplace tables."""
    return checks.find_key_violations(
        dict(
            zip(
                checks.PRIMARY_KEYS, read_current(spark, data_dir, *checks.PRIMARY_KEYS)
            )
        )
    )


def relationship_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching parent row."""
    table_names = sorted(
        {
            name
            for child, parent, _ in checks.FOREIGN_KEYS.values()
            for name in (child, parent)
        }
    )
    return checks.find_foreign_key_violations(
        dict(zip(table_names, read_current(spark, data_dir, *table_names)))
    )


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month and English category name."""
    tables = read_exports(
        spark, data_dir, "order_items", "orders", "products", "categories"
    )
    return sales.monthly_category_sales(*tables)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, late carrier handovers and review scores for each seller."""
    return sales.seller_scorecard(
        *read_exports(spark, data_dir, "order_items", "orders", "order_reviews")
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order totals with payments to find overpaid and underpaid orders."""
    return sales.payment_reconciliation(
        *read_exports(spark, data_dir, "order_items", "order_payments")
    )


def repeat_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning buyers in each month after their first purchase."""
    return sales.repeat_purchase_cohorts(
        *read_exports(spark, data_dir, "orders", "customers")
    )


def orders_city_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the customer's city at purchase time and their current city."""
    return customers.city_at_purchase(
        *read_exports(spark, data_dir, "orders", "customers")
    )


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery times and the late delivery rate by customer state and month."""
    return delivery.delivery_performance(
        *read_current(spark, data_dir, "orders", "customers")
    )


def shipping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipping distance and freight cost per order and seller."""
    return delivery.shipping_distance(
        *read_current(
            spark,
            data_dir,
            "order_items",
            "orders",
            "customers",
            "sellers",
            "geolocation",
        )
    )
