"""Replay of quarantined order lines whose dates parse with additional date formats."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.incremental.sales_tables import SalesTables
from starloom.models.facts import to_fact_rows
from starloom.sources.schemas import LINE_KEY
from starloom.warehouse import SOURCE_COLUMN, YEAR_END, Warehouse

COMMON_DATE_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-ddTHH:mm:ss",
    "M/d/yyyy",
    "d.M.yyyy",
)


def replay_rejected_sales(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    run_time: datetime = YEAR_END,
    date_forms: Sequence[str] = COMMON_DATE_FORMATS,
) -> DataFrame:
    """Move lines quarantined only for their date into `fact_sales` if `date_forms` can parse it.

    Returns the lines from the yearly tables that this run released, with the raw `order_date`. The
    fact table stores it as yyyy-MM-dd. Quarantined feed messages are also merged, existing
    corrections are preserved, and any stored summary is kept in sync. The formats are persisted,
    so later builds, deliveries and merges parse such dates on ingestion.
    """
    warehouse = Warehouse(spark, source, database, run_time)
    tables = SalesTables(warehouse)
    tables.start()
    warehouse.declare(date_forms)
    released_df = tables.release().withColumn("written_date", F.col("order_date"))
    return to_fact_rows(
        warehouse.date_forms.apply(released_df), [SOURCE_COLUMN, "written_date"]
    ).select(
        SOURCE_COLUMN,
        F.col("written_date").alias("order_date"),
        *("date_key", *LINE_KEY, "product_key", "customer_key", "territory_key"),
        *("order_quantity", "sales_amount"),
    )
