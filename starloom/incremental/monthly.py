"""Summary table that aggregates the facts by month and product."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_key
from starloom.incremental.order_lines import MONTH_COLUMN, OrderLineTable, SummaryTable
from starloom.sources.database import Database
from starloom.warehouse import FACT_TABLE

MONTHLY_PRODUCTS_TABLE = "gold_monthly_products"


def open_fact_table(
    database: Database,
    with_summary: bool = False,
    audit_columns: Mapping[str, Column] | None = None,
) -> OrderLineTable:
    """Return the fact table, with the monthly summary attached if requested or already stored."""
    input_columns = ("date_key", "product_key", "order_quantity", "sales_amount")
    summary = SummaryTable(
        MONTHLY_PRODUCTS_TABLE,
        (MONTH_COLUMN, "product_key"),
        input_columns,
        monthly_products,
    )
    is_summarised = with_summary or database.has(MONTHLY_PRODUCTS_TABLE)
    return OrderLineTable(
        database, FACT_TABLE, summary if is_summarised else None, audit_columns or {}
    )


def monthly_products(lines: DataFrame) -> DataFrame:
    return lines.groupBy(order_month_key(), "product_key").agg(
        F.count("*").alias("line_count"),
        F.sum("order_quantity").alias("units_sold"),
        F.sum("sales_amount").alias("total_sales"),
    )


def order_month_key() -> Column:
    return month_key(F.col("date_key")).alias(MONTH_COLUMN)
