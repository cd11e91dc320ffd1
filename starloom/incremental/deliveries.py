"""Incremental refresh of the whole warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.dates import date_literal
from starloom.incremental.customers import upsert_customers
from starloom.incremental.sales_tables import SalesTables
from starloom.operators.relational import union_all
from starloom.operators.star import LINE_COUNT
from starloom.plans.build import build_tables
from starloom.sources.scratch import ScratchDir
from starloom.warehouse import MODELS, YEAR_END, Warehouse

_MEASURES = {
    "line_count": LINE_COUNT,
    "total_sales": "sales_amount",
    "total_profit": "profit_amount",
}


def refresh_warehouse(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    run_time: datetime = YEAR_END,
    cutoffs: Sequence[date] = (),
) -> DataFrame:
    """Merge the order feed and customer updates into the stored star schema and return a report.

    Missing models are built first. The report has line counts, sales and profit by quarter and
    customer city. `cutoffs` split the feeds into successive runs. Each run processes the records
    before its cutoff date and is reported under its own `run_no`; the last run processes the rest.
    """
    warehouse = Warehouse(spark, source, database, run_time)
    if missing_models := [name for name in MODELS if not warehouse.database.has(name)]:
        build_tables(warehouse, missing_models)
    feed_df = warehouse.raw.read("sales_feed")
    updates_df = warehouse.raw.read("customer_updates")
    scratch, reports = ScratchDir(spark), []
    for run_no, period in enumerate(pairwise([None, *sorted(cutoffs), None]), 1):
        batch = _filter_time_range(feed_df, "received_at", *period), _filter_time_range(
            updates_df, "changed_at", *period
        )
        merge_batch(warehouse, *batch)
        totals_df = warehouse.star().summarise(["year", "quarter", "city"], _MEASURES)
        reports.append(
            scratch.hold(totals_df.select(F.lit(run_no).alias("run_no"), "*"))
        )
    return union_all(reports)


def merge_batch(
    warehouse: Warehouse, order_lines_df: DataFrame, updates_df: DataFrame
) -> None:
    """Merge feed messages into `fact_sales`, and customer updates into `dim_customer`.

    Each table commits its changes atomically and accepts only versions newer than those stored, so
    batches are idempotent, can be applied in any order and can be retried after any interruption.
    """
    run_concurrently(
        warehouse.spark,
        partial(SalesTables(warehouse).merge, order_lines_df),
        partial(upsert_customers, warehouse, updates_df),
    )


def _filter_time_range(
    df: DataFrame, time_column: str, start: date | None, end: date | None
) -> DataFrame:
    if start:
        df = df.where(F.col(time_column) >= date_literal(start).cast("timestamp_ntz"))
    if end:
        df = df.where(F.col(time_column) < date_literal(end).cast("timestamp_ntz"))
    return df
