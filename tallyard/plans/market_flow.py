"""End-to-end marketplace pipeline, run once per delivery of CSV exports."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tallyard.functions.numbers import MONEY_TYPE, sum_money
from tallyard.market import checks, models
from tallyard.market.customers import CustomerHistory
from tallyard.market.raw_load import RawTables
from tallyard.market.staging import ITEM_KEY
from tallyard.operators.unions import union_all
from tallyard.plans.market_warehouse import MARKET_MODELS
from tallyard.plans.warehouse import Model, Warehouse
from tallyard.session import run_concurrently
from tallyard.sources.ledger import LoadLedger
from tallyard.sources.storage import list_paths, get_total_bytes

_RUN_SCHEMA = (
    f"run_date date, fact_rows bigint, revenue {MONEY_TYPE}, known_rows bigint, matched_orders bigint, "
    "versions_opened bigint, versions_closed bigint"
)
# Load the fact table from the current delivery's order items only, and use a view to avoid recopying raw items.
_MODELS = MARKET_MODELS | {
    "src_order_items": Model(
        "view", MARKET_MODELS["src_order_items"].compute, ["order_items"]
    ),
    "fct_order_items": Model(
        "incremental", models.fct_order_items, ["delivered_items"], ITEM_KEY
    ),
}


class MarketFlow:
    """Maintains the raw tables, warehouse, customer history and run log under one root directory.

    Every step is idempotent, and a delivery is marked complete only after the last step, so the
    next run completes an interrupted one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.raw = RawTables(spark, f"{root}/raw")
        self.warehouse = Warehouse(spark, f"{root}/warehouse")
        self.history = CustomerHistory(spark, self.warehouse.root)
        self.runs = self.warehouse.table("runs", _RUN_SCHEMA)
        self._ledger = LoadLedger(spark, f"{root}/deliveries_done")

    def catch_up(self, landing_dir: str, line_sep: str = "\n") -> None:
        """Process new deliveries, oldest first. Each is a ``yyyy-MM-dd`` directory with a subdirectory per dataset.

        Raises an error if a delivery arrives or grows after a later one has been processed.
        """
        paths = list_paths(self.spark, landing_dir, "????-??-??")
        bytes_by_date = {
            datetime.date.fromisoformat(path[-10:]): get_total_bytes(self.spark, path)
            for path in paths
        }
        for run_date in self._ledger.due(bytes_by_date):
            datasets = self.raw.load(
                f"{landing_dir}/{run_date}", line_sep, run_date.toordinal()
            )
            batch_dfs = {
                name: self.raw.loaded[name].read_batch(run_date.toordinal())
                for name in datasets
            }
            merges = (
                [partial(self.history.merge, batch_dfs["customers"], run_date)]
                if "customers" in batch_dfs
                else []
            )
            model_dfs, *_ = run_concurrently(
                self.spark, partial(self._build, batch_dfs), *merges
            )
            run_concurrently(
                self.spark,
                partial(self._test, model_dfs),
                partial(self._log_run, model_dfs, run_date),
            )

    def _build(self, batch_dfs: dict[str, DataFrame]) -> dict[str, DataFrame]:
        sources = self.raw.read()
        order_items = batch_dfs.get("order_items", sources["order_items"].limit(0))
        return self.warehouse.build(
            _MODELS, {**sources, "delivered_items": order_items}
        )

    def _test(self, model_dfs: dict[str, DataFrame]) -> None:
        tables = {**self.raw.read(), "customers": model_dfs["src_customers"]}
        key_violations = checks.find_key_violations(tables)
        fk_violations = checks.find_foreign_key_violations(tables)
        self.warehouse.test({"keys": key_violations, "relationships": fk_violations})

    def _log_run(
        self, model_dfs: dict[str, DataFrame], run_date: datetime.date
    ) -> None:
        output_dfs = [
            model_dfs["mat_order_placed"].select("price", "delivery_status"),
            model_dfs["fct_cust_orders"].select("order_id").distinct(),
            self.history.read().select("valid_from", "valid_to"),
        ]
        metrics_df = union_all(output_dfs).agg(
            lit(run_date).alias("run_date"),
            count("delivery_status").alias("fact_rows"),
            sum_money("price").alias("revenue"),
            count_if(col("delivery_status") == "KNOWN").alias("known_rows"),
            count("order_id").alias("matched_orders"),
            count_if(col("valid_from") == run_date).alias("versions_opened"),
            count_if(col("valid_to") == run_date).alias("versions_closed"),
        )
        self.runs.append(metrics_df, run_date.toordinal())
