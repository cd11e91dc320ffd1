"""Streaming job for customer updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.incremental.history import KEY_COLUMN, TRACKED_COLUMNS, CustomerHistory
from starloom.streaming.runner import Pace, run_stream
from starloom.warehouse import Warehouse


def stream_customer_history(
    spark: SparkSession, source: str, database: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain SCD Type 2 history in `live_customer_history`. Updates may arrive out of order."""
    warehouse = Warehouse(spark, source, database)
    history = CustomerHistory(warehouse.database, "live_customer_history")
    history.start_from(warehouse.raw.empty("customers"))
    updates_df = warehouse.raw.stream("customer_updates", pace.max_files)
    db = warehouse.database
    run_stream(
        updates_df, db, history.table, lambda batch_df, _: history.apply(batch_df), pace
    )
    return history.read().select(
        KEY_COLUMN,
        "valid_from",
        "valid_to",
        "update_id",
        *TRACKED_COLUMNS,
        "is_current",
    )
