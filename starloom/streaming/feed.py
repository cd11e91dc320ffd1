"""Streaming jobs for the order feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.incremental.message_log import append_unseen, quarantine
from starloom.incremental.order_lines import (
    MERGE_KEYS,
    VERSION_ORDER_COLUMNS,
    OrderLineTable,
    SummaryTable,
)
from starloom.models.facts import REQUIRED_KEYS, accepted_lines, to_fact_rows
from starloom.operators.joins import lookup_join
from starloom.sources.schemas import LINE_KEY
from starloom.streaming.runner import Pace, run_stream
from starloom.warehouse import Warehouse

FEED_TABLE = "sales_feed"
CATEGORY_COLUMN = "product_category_name"

_LINE_COLUMNS = (
    "product_key",
    "customer_key",
    "territory_key",
    "order_quantity",
    "sales_amount",
)


def stream_fact_append(
    spark: SparkSession, source: str, database: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append each feed message to `feed_facts` exactly once, with its computed amounts.

    Corrections are stored alongside the originals. Invalid messages are quarantined in
    `feed_facts_rejects`.
    """
    warehouse = Warehouse(spark, source, database)
    db = warehouse.database
    table = "feed_facts"
    date_formats = warehouse.date_forms

    def process_batch(batch_df: DataFrame, _: int = 0) -> None:
        facts_df = to_fact_rows(
            accepted_lines(date_formats.apply(batch_df)), VERSION_ORDER_COLUMNS
        )
        run_concurrently(
            spark,
            partial(append_unseen, db, table, facts_df),
            partial(
                quarantine,
                db,
                f"{table}_rejects",
                batch_df,
                REQUIRED_KEYS,
                date_formats,
            ),
        )

    run_stream(
        warehouse.raw.stream(FEED_TABLE, pace.max_files), db, table, process_batch, pace
    )
    if not db.has(table):
        process_batch(warehouse.raw.empty(FEED_TABLE))
    return db.read(table).select(
        *("feed_id", "received_at", "date_key", *LINE_KEY, *_LINE_COLUMNS),
        *("profit_amount", "net_sales_amount"),
    )


def stream_fact_upsert(
    spark: SparkSession, source: str, database: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert the latest version of each order line from the feed into `feed_lines`.

    An older version that arrives after a newer one is ignored. Invalid messages are quarantined in
    `feed_lines_rejects`.
    """
    warehouse = Warehouse(spark, source, database)
    line_table = OrderLineTable(warehouse.database, "feed_lines")
    _consume_feed(warehouse, line_table, pace)
    return line_table.read().select(
        *LINE_KEY, "feed_id", "received_at", "date_key", *_LINE_COLUMNS
    )


def stream_daily_sales(
    spark: SparkSession, source: str, database: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally aggregate feed sales by order date and category into `live_daily_sales`.

    A correction retracts the previous version: each batch adds its lines to the totals and
    subtracts the lines they supersede in `live_daily_sales_lines`.
    """
    warehouse = Warehouse(spark, source, database)

    def aggregate_daily_sales(lines_df: DataFrame) -> DataFrame:
        categories_df = warehouse.model("dim_product").select(
            "product_key", CATEGORY_COLUMN
        )
        return (
            lookup_join(lines_df, categories_df, "product_key")
            .groupBy("order_date", CATEGORY_COLUMN)
            .agg(
                F.count("*").alias("line_count"),
                F.sum("sales_amount").alias("total_sales"),
            )
        )

    input_cols = ("order_date", "product_key", "sales_amount")
    group_cols = ("order_date", CATEGORY_COLUMN)
    summary = SummaryTable(
        "live_daily_sales", group_cols, input_cols, aggregate_daily_sales, "dim_product"
    )
    _consume_feed(
        warehouse,
        OrderLineTable(warehouse.database, f"{summary.table}_lines", summary),
        pace,
    )
    return warehouse.database.read(summary.table).select(
        F.col("order_date").cast("date").alias("sales_date"),
        CATEGORY_COLUMN,
        "line_count",
        "total_sales",
    )


def _consume_feed(warehouse: Warehouse, line_table: OrderLineTable, pace: Pace) -> None:
    rejects_table = f"{line_table.table}_rejects"
    date_formats = warehouse.date_forms

    def process_batch(batch_df: DataFrame, _: int) -> None:
        quarantine_invalid = partial(
            quarantine,
            line_table.database,
            rejects_table,
            batch_df,
            MERGE_KEYS,
            date_formats,
        )
        run_concurrently(
            warehouse.spark,
            partial(line_table.merge, date_formats.apply(batch_df)),
            quarantine_invalid,
        )

    if not line_table.database.has(line_table.table):
        line_table.database.replace(
            line_table.table, to_fact_rows(warehouse.raw.empty(FEED_TABLE))
        )
    line_table.prepare_summary()
    run_stream(
        warehouse.raw.stream(FEED_TABLE, pace.max_files),
        line_table.database,
        line_table.table,
        process_batch,
        pace,
    )
