"""SCD Type 2 history of customer cities and point-in-time city lookups for orders."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_set, count, lit, when

from tallyard.functions.rows import all_not_null
from tallyard.functions.text import surrogate_key
from tallyard.functions.times import utc_date
from tallyard.market.staging import latest_extract, merge_duplicates_by_key
from tallyard.operators.calendar import count_rows_by_date
from tallyard.operators.history import apply_scd2_snapshot
from tallyard.operators.joins import skew_aware_join
from tallyard.session import cached, run_concurrently
from tallyard.sources.ledger import LateLoadError, LoadLedger
from tallyard.sources.storage import stash
from tallyard.sources.tables import Table

CUSTOMER_KEY = ("customer_id", "customer_unique_id")

_KEY_SCHEMA = "customer_id string, customer_unique_id string"
_VERSION_SCHEMA = f"row_key string, {_KEY_SCHEMA}, customer_city string, valid_from date, valid_to date"


class CustomerHistory:
    """A persisted SCD Type 2 history of each customer's city, with a report of key violations per extract.

    Closed versions are append-only and a merge reads only the open ones, so its cost scales with the
    extract rather than the history. ``afresh`` starts an empty history alongside the existing one.
    """

    def __init__(self, spark: SparkSession, root: str, afresh: bool = False):
        self.spark = spark
        self.ledger = LoadLedger(spark, f"{root}/customer_history/extracts", afresh)
        history_dir = f"{root}/customer_history/{self.ledger.generation}"
        self.open, self.closed = (
            Table(spark, f"{history_dir}/{name}", _VERSION_SCHEMA)
            for name in ("open", "closed")
        )
        self.key_problems = Table(
            spark,
            f"{history_dir}/key_problems",
            f"extract_date date, problem string, {_KEY_SCHEMA}, row_count bigint",
        )

    def catch_up(self, customers: DataFrame) -> None:
        """Merge pending extracts, oldest first. A late-arriving extract raises an error."""
        for extract_date in self.ledger.due(
            count_rows_by_date(customers, "extract_date")
        ):
            self.merge(
                customers.where(col("extract_date") == extract_date), extract_date
            )

    def merge(self, extract: DataFrame, as_of: datetime.date) -> None:
        """Merge one full extract into the history.

        Rows with a null key column are reported and excluded, and duplicate keys are deduplicated to the
        minimum city. Re-merging a date is a no-op; an out-of-order date raises ``LateLoadError``.
        """
        extract_date = lit(as_of)
        batch_id = as_of.toordinal()
        if self.open.has_batch(batch_id):
            return
        if batch_id < self.open.next_batch():
            raise LateLoadError(
                f"the extract of {as_of} comes before one that has been merged"
            )
        has_key = all_not_null(*CUSTOMER_KEY)
        min_city = F.min("customer_city").alias("customer_city")
        deduplicated = stash(
            extract.groupBy(*CUSTOMER_KEY).agg(min_city, count("*").alias("row_count"))
        )
        violations = deduplicated.where(~has_key | (col("row_count") > 1)).select(
            extract_date.alias("extract_date"),
            when(has_key, "repeated_key").otherwise("null_key").alias("problem"),
            *CUSTOMER_KEY,
            "row_count",
        )
        merged = apply_scd2_snapshot(
            self.open.read(),
            deduplicated.where(has_key),
            CUSTOMER_KEY,
            ["customer_city"],
            extract_date,
        )
        with cached(
            merged.select(surrogate_key(*CUSTOMER_KEY).alias("row_key"), "*")
        ) as versions:
            run_concurrently(
                self.spark,
                partial(self.key_problems.append, violations, batch_id),
                partial(
                    self.closed.append,
                    versions.where(col("valid_to").isNotNull()),
                    batch_id,
                ),
            )
            # Write the open versions last, because their batch id marks the extract as merged.
            self.open.replace(versions.where(col("valid_to").isNull()), batch_id)

    def read(self) -> DataFrame:
        """Return all versions as of the last fully merged extract."""
        next_batch_id = self.open.next_batch()
        return self.closed.read(before=next_batch_id).unionByName(
            self.open.read(before=next_batch_id)
        )


def city_at_purchase(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each order with the customer's city as of the purchase date and in the latest extract.

    There is at most one extract per day, so the extract dates fit in a small array. Each order picks the
    latest one on or before its purchase, which turns the as-of join into an equi-join on customer and date.
    """
    purchase_date = utc_date("order_purchase_timestamp")
    as_of_date = array_max(
        F.filter("extracts", lambda extract_date: extract_date <= purchase_date)
    )
    dated_orders = (
        merge_duplicates_by_key(orders, "order_id")
        .withColumn("extracts", customers.agg(collect_set("extract_date")).scalar())
        .select("order_id", "customer_id", as_of_date.alias("as_of_date"))
    )
    cities = customers.select("customer_id", "extract_date", "customer_city")
    history = merge_duplicates_by_key(
        cities.toDF("customer_id", "as_of_date", "city_at_purchase"),
        "customer_id",
        "as_of_date",
    )
    current = merge_duplicates_by_key(
        latest_extract(cities).toDF("customer_id", "current_city"), "customer_id"
    )
    return skew_aware_join(
        skew_aware_join(dated_orders, history, ["customer_id", "as_of_date"]),
        current,
        ["customer_id"],
    )
