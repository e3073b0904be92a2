"""Sales marts: category sales, seller scorecards, payment reconciliation and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    months_between,
    zeroifnull,
)

from tallyard.functions.numbers import to_money, sum_money, total
from tallyard.functions.rows import all_not_null, first_matching_label
from tallyard.functions.times import utc_month
from tallyard.market.staging import merge_duplicates_by_key, deduplicate_order_items
from tallyard.operators.joins import skew_aware_join


def monthly_category_sales(
    items: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate orders, items, revenue and freight by purchase month and category (English name if available)."""
    order_months = merge_duplicates_by_key(orders, "order_id").withColumn(
        "month_start", utc_month("order_purchase_timestamp")
    )
    product_categories = skew_aware_join(
        merge_duplicates_by_key(products, "product_id"),
        merge_duplicates_by_key(categories, "product_category_name"),
        ["product_category_name"],
    ).select(
        "product_id",
        coalesce("product_category_name_english", "product_category_name").alias(
            "category"
        ),
    )
    items_with_month = skew_aware_join(
        deduplicate_order_items(items),
        order_months.where(all_not_null("month_start")),
        ["order_id"],
        "inner",
    )
    return (
        skew_aware_join(items_with_month, product_categories, ["product_id"])
        .fillna({"category": "unknown"})
        .groupBy("month_start", "category")
        .agg(
            count_distinct("order_id").alias("order_count"),
            count("*").alias("item_count"),
            sum_money("price").alias("revenue"),
            sum_money("freight_value").alias("freight"),
        )
    )


def seller_scorecard(
    items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate sales, late carrier handovers and review scores by seller.

    Reviews are at order grain, so each counts once for every seller with items in that order.
    """
    review_totals = (
        reviews.where(col("review_score").between(1, 5) & all_not_null("order_id"))
        .select("review_id", "order_id", "review_score")
        .distinct()
        .groupBy("order_id")
        .agg(count("*").alias("reviews"), F.sum("review_score").alias("stars"))
    )
    orders_with_reviews = merge_duplicates_by_key(orders, "order_id").join(
        review_totals, "order_id", "full"
    )
    return (
        skew_aware_join(
            deduplicate_order_items(items).where(all_not_null("seller_id")),
            orders_with_reviews,
            ["order_id"],
        )
        .groupBy("seller_id", "order_id", "reviews", "stars")
        .agg(
            count("*").alias("items"),
            F.sum("price").alias("price"),
            count_if(
                col("order_delivered_carrier_date") > col("shipping_limit_date")
            ).alias("late"),
        )
        .groupBy("seller_id")
        .agg(
            count("order_id").alias("order_count"),
            total("items").alias("item_count"),
            sum_money("price").alias("revenue"),
            total("late").alias("late_items"),
            total("reviews").alias("review_count"),
            (F.sum("stars") / F.sum("reviews")).alias("avg_review_score"),
        )
    )


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare the amount due with the amount paid for each order. Both sides are aggregated before the join."""
    has_order_id = all_not_null("order_id")
    cost = zeroifnull("price") + zeroifnull("freight_value")
    due_df = (
        deduplicate_order_items(items.where(has_order_id))
        .groupBy("order_id")
        .agg(sum_money(cost).alias("amount_due"))
    )
    paid_df = (
        payments.where(has_order_id)
        .distinct()
        .groupBy("order_id")
        .agg(sum_money("payment_value").alias("amount_paid"))
    )
    amount_due = zeroifnull("amount_due")
    amount_paid = zeroifnull("amount_paid")
    verdict_conditions = {
        "no_items": col("amount_due").isNull(),
        "no_payments": col("amount_paid").isNull(),
        "settled": amount_paid == amount_due,
        "overpaid": amount_paid > amount_due,
    }
    return due_df.join(paid_df, "order_id", "full").select(
        "order_id",
        amount_due.alias("amount_due"),
        amount_paid.alias("amount_paid"),
        to_money(amount_paid - amount_due).alias("difference"),
        first_matching_label(verdict_conditions, otherwise="underpaid").alias(
            "verdict"
        ),
    )


def repeat_purchase_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month.

    A buyer is identified by ``customer_unique_id`` and may have several accounts. Orders are first
    aggregated to one row per buyer and month, so high-volume buyers do not skew later stages.
    """
    buyer_lookup = merge_duplicates_by_key(
        customers.select("customer_id", col("customer_unique_id").alias("person")),
        "customer_id",
    )
    purchases = merge_duplicates_by_key(orders, "order_id").where(
        all_not_null("order_purchase_timestamp")
    )
    return (
        skew_aware_join(
            purchases,
            buyer_lookup.where(all_not_null("person")),
            ["customer_id"],
            "inner",
        )
        .groupBy("person", utc_month("order_purchase_timestamp").alias("month"))
        .count()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("person")))
        .groupBy(
            "cohort_month",
            F.round(months_between("month", "cohort_month"))
            .cast("int")
            .alias("months_later"),
        )
        .agg(F.sum("count").alias("order_count"), count("*").alias("buyers"))
        .withColumn(
            "retention",
            col("buyers") / F.max("buyers").over(Window.partitionBy("cohort_month")),
        )
    )
