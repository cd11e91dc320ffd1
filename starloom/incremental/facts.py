"""Jobs that incrementally update the stored fact table and its summary."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.incremental.monthly import MONTHLY_PRODUCTS_TABLE, order_month_key
from starloom.incremental.sales_tables import SalesTables
from starloom.sources.schemas import LINE_KEY, SALES_TABLES
from starloom.warehouse import FACT_TABLE, SOURCE_COLUMN, YEAR_END, Warehouse


def maintain_sales_tables(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    run_time: datetime = YEAR_END,
    initial: Sequence[str] = SALES_TABLES,
    deliveries: Sequence[str] = (),
    merge_feed: bool = True,
    date_forms: Sequence[str] = (),
) -> DataFrame:
    """Update the fact, quarantine and monthly summary tables, and reconcile them.

    A new warehouse is built from the yearly tables in `initial`. The job then replays quarantined
    lines and messages that parse with newly declared `date_forms`, loads the yearly tables in
    `deliveries`, and merges the feed. The steps are idempotent and restartable, and produce the
    same tables when split across runs in any order. Each step rebuilds only the data it changes.

    Returns monthly line counts and sales for each `store`, 'facts' and 'summary', which should
    match, plus one 'quarantine' row with the number of quarantined lines and messages.
    """
    warehouse = Warehouse(spark, source, database, run_time, date_forms)
    tables = SalesTables(warehouse, with_summary=True)
    tables.start(initial)
    tables.release()
    tables.deliver(dict.fromkeys(deliveries))
    if merge_feed:
        tables.merge(warehouse.raw.read("sales_feed"))
    return tables.balance()


def fact_sales_incremental(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    run_time: datetime = YEAR_END,
    initial: Sequence[str] = SALES_TABLES[:-1],
    deliveries: Sequence[str] = SALES_TABLES[-1:],
) -> DataFrame:
    """Load delivered yearly tables into `fact_sales` and return its totals by source and month.

    If the table does not exist, it is built from `initial`. It is partitioned by source rather than
    by date, so late-arriving rows do not rewrite existing months, and a redelivered table
    overwrites only its own facts and rejects. Corrections from the feed are preserved, and any
    stored summary is kept in sync.
    """
    warehouse = Warehouse(spark, source, database, run_time)
    tables = SalesTables(warehouse)
    tables.start(initial)
    tables.deliver(dict.fromkeys(deliveries))
    return (
        warehouse.database.read(FACT_TABLE)
        .groupBy(SOURCE_COLUMN, order_month_key())
        .agg(
            F.count("*").alias("line_count"),
            F.sum("sales_amount").alias("total_sales"),
            F.sum("profit_amount").alias("total_profit"),
        )
    )


def fact_sales_merge(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    run_time: datetime = YEAR_END,
) -> DataFrame:
    """Merge the feed's new and corrected lines into the stored `fact_sales`, and return its rows.

    Messages that cannot be merged go to `feed_rejects`.
    """
    warehouse = Warehouse(spark, source, database, run_time)
    tables = SalesTables(warehouse)
    tables.merge(warehouse.raw.read("sales_feed"))
    return tables.lines.read().select(
        *(*LINE_KEY, "date_key", "product_key", "customer_key", "territory_key"),
        *("order_quantity", "sales_amount", "feed_id"),
    )


def gold_incremental_refresh(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    run_time: datetime = YEAR_END,
) -> DataFrame:
    """Incrementally refresh `gold_monthly_products` from the feed and return it.

    Only (month, product) groups that gain or lose a line in the merge are updated.
    """
    warehouse = Warehouse(spark, source, database, run_time)
    SalesTables(warehouse, with_summary=True).merge(warehouse.raw.read("sales_feed"))
    return warehouse.database.read(MONTHLY_PRODUCTS_TABLE)
