"""Dimension, fact and mart models for the marketplace warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyard.functions.rows import all_not_null
from tallyard.functions.text import title_case
from tallyard.operators.joins import skew_aware_join
from tallyard.operators.repeats import repeat_rows


def dim_orders(orders: DataFrame) -> DataFrame:
    """Return every order row with a title-cased status and without the carrier date."""
    return orders.select(
        "customer_id",
        "order_approved_at",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "order_id",
        "order_purchase_timestamp",
        title_case("order_status").alias("order_status"),
    )


def fct_cust_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the distinct orders of known customers, with the customer's zip prefix and the raw status.

    Both sides are deduplicated before the join to avoid fan-out from duplicate rows.
    """
    distinct_orders = orders.select(
        "customer_id", "order_id", "order_status"
    ).distinct()
    addresses = customers.select("customer_id", "customer_zip_code_prefix").distinct()
    return distinct_orders.join(addresses, "customer_id").select(
        *addresses.columns, "order_id", "order_status"
    )


def fct_order_items(items: DataFrame) -> DataFrame:
    """Select the order item columns for the fact table."""
    return items.select("order_id", "order_item_id", "product_id", "seller_id", "price")


def dim_seller_products(
    items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return each order item once per matching product and seller row, with null ids where unmatched.

    Matched rows contribute only their id, so they are counted first and the item is repeated.
    An outer join could not split a skewed product or seller key and would send it to a single task.
    """
    result = items.select(
        "order_id", "product_id", "seller_id", lit(1).alias("matches")
    )
    for key, dimension in (("product_id", products), ("seller_id", sellers)):
        updates = {
            key: when(all_not_null("count"), col(key)),
            "matches": col("matches") * coalesce("count", lit(1)),
        }
        result = (
            skew_aware_join(result, dimension.groupBy(key).count(), [key])
            .withColumns(updates)
            .drop("count")
        )
    return repeat_rows(result, "matches")


def mat_order_placed(order_items: DataFrame, delivery_dates: DataFrame) -> DataFrame:
    """Return each fact row once, flagged by whether the manually maintained lookup has a valid date for its order."""
    dated_orders = (
        delivery_dates.where(all_not_null("delivery_date"))
        .select("order_id")
        .distinct()
    )
    flagged = skew_aware_join(
        order_items,
        dated_orders.withColumn("delivery_status", lit("KNOWN")),
        ["order_id"],
    )
    return flagged.fillna({"delivery_status": "UNKNOWN"})
