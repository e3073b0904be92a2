"""Marketplace jobs that persist their output. Each returns its result as read back from storage.

``out_dir`` holds a job's tables. Rerun with the same directory to update them; if it is omitted,
the job starts with a new directory in shared scratch space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyard.market import delivery_model, models
from tallyard.market.customers import CustomerHistory
from tallyard.market.exports import read_exports
from tallyard.market.raw_load import RawTables
from tallyard.market.staging import DATASETS, ITEM_KEY, keep_first_load
from tallyard.operators.calendar import count_rows_by_date
from tallyard.plans.market_flow import MarketFlow
from tallyard.plans.market_warehouse import MARKET_MODELS, model_sizes
from tallyard.plans.warehouse import Warehouse, append_new_rows
from tallyard.sources.ledger import LoadLedger
from tallyard.sources.models import ModelStore
from tallyard.sources.storage import new_scratch_path


def raw_load(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None, crlf: bool = False
) -> DataFrame:
    """Load one directory of CSV files per dataset into typed raw tables, quarantining malformed records."""
    raw_tables = RawTables(spark, out_dir or new_scratch_path(spark, "market-raw"))
    raw_tables.load(csv_dir, "\r\n" if crlf else "\n")
    return raw_tables.report()


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    select: Sequence[str] = (),
    full_refresh: bool = False,
    from_raw_load: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Build all warehouse models, or the selected ones and their upstream dependencies, and report their sizes.

    With ``from_raw_load``, ``data_dir`` is the output directory of ``raw_load``.
    """
    if from_raw_load:
        sources = RawTables(spark, data_dir).read()
    else:
        sources = dict(zip(DATASETS, read_exports(spark, data_dir, *DATASETS)))
    return model_sizes(
        _create_warehouse(spark, out_dir, database).build(
            MARKET_MODELS, sources, select, full_refresh
        )
    )


def end_to_end(
    spark: SparkSession,
    deliveries_dir: str,
    out_dir: str | None = None,
    crlf: bool = False,
) -> DataFrame:
    """Load, build, merge and test each new delivery ``yyyy-MM-dd/DATASET/*.csv``, and return the full run log."""
    flow = MarketFlow(spark, out_dir or new_scratch_path(spark, "market-flow"))
    flow.catch_up(deliveries_dir, "\r\n" if crlf else "\n")
    return flow.runs.read().orderBy("run_date")


def order_items_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Process pending order item loads, appending only rows with new keys to the fact table.

    A load that arrives or gains rows after a later one was processed raises an error. With
    ``full_refresh``, the fact table is rebuilt from the first load.
    """
    (items,), warehouse = read_exports(
        spark, data_dir, "order_items"
    ), _create_warehouse(spark, out_dir)
    fact_table = warehouse.table(
        "fct_order_items", models.fct_order_items(items).schema
    )
    ledger = LoadLedger(
        spark, f"{warehouse.root}/fct_order_items_loads", afresh=full_refresh
    )
    for load_date in ledger.due(count_rows_by_date(items, "load_date")):
        batch = models.fct_order_items(items.where(col("load_date") == load_date))
        append_new_rows(
            fact_table,
            batch,
            ITEM_KEY,
            full_refresh=ledger.generation > 0 and not ledger.finished(),
        )
    return fact_table.read()


def customer_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Merge each new customer extract into the SCD Type 2 history of customer cities.

    An extract that arrives or gains rows after a later one was merged raises an error. With
    ``full_refresh``, the history is rebuilt from the first extract.
    """
    history = CustomerHistory(
        spark, _create_warehouse(spark, out_dir).root, afresh=full_refresh
    )
    history.catch_up(*read_exports(spark, data_dir, "customers"))
    return history.read()


def delivery_status_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the manually maintained delivery dates and flag whether each order item's date is known."""
    warehouse = _create_warehouse(spark, out_dir)
    items, dates = read_exports(spark, data_dir, "order_items", "delivery_dates")
    stored_dates = warehouse.table("delivery_dates").replace(dates)
    mart = models.mat_order_placed(
        models.fct_order_items(keep_first_load(items)), stored_dates
    )
    return warehouse.table("mat_order_placed").replace(mart)


def delivery_time_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the delivery time model, and return predictions for the last 60 days of orders."""
    facts = delivery_model.build_order_facts(
        *read_exports(spark, data_dir, "orders", "customers", "order_items", "sellers")
    )
    training, holdout = delivery_model.split_orders(facts)
    model = delivery_model.fit(training)
    scored = delivery_model.score(model, holdout)
    store = ModelStore(spark, out_dir or new_scratch_path(spark, "delivery-model"))
    store.save(model, delivery_model.evaluate(scored, training))
    return scored.select("order_id", "actual_days", "predicted_days")


def _create_warehouse(
    spark: SparkSession, out_dir: str | None, database: str | None = None
) -> Warehouse:
    return Warehouse(
        spark, out_dir or new_scratch_path(spark, "market-warehouse"), database
    )
