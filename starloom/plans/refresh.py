"""Full refresh: load CSV files into raw tables, build the star schema and run the key checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import zero_if_null
from starloom.ingest.lines import CsvFolder
from starloom.ingest.load import load_folder, raise_failures
from starloom.ingest.names import FILE_PREFIX
from starloom.operators.relational import union_all
from starloom.plans.build import build_tables
from starloom.quality.checks import declare, run_checks
from starloom.quality.declared import KEY_CHECKS
from starloom.sources.database import Database
from starloom.sources.raw import RawTables
from starloom.sources.schemas import RAW_TABLES
from starloom.warehouse import FACT_TABLE, MODELS, YEAR_END, Warehouse

log = logging.getLogger(__name__)

_TOTAL_MEASURES = {"total_sales": "sales_amount", "total_profit": "profit_amount"}


def build_warehouse(
    spark: SparkSession,
    folder: str,
    raw_database: str | None = None,
    database: str | None = None,
    run_time: datetime = YEAR_END,
    prefix: str = FILE_PREFIX,
    date_forms: Sequence[str] = (),
    detect_encodings: bool = False,
) -> DataFrame:
    """Load the CSV files under `folder`, build the star schema from them, and check its keys.

    Returns each table's row count, plus total sales and profit for the fact table. Only data loaded
    by this run is used: a raw table with no loaded files is treated as empty, and if one cannot be
    written, the job fails before overwriting any model. Every step overwrites its output, so an
    interrupted run can safely be retried. All three steps write reports to the databases' `_reports`.
    """
    bronze = Database.open(spark, raw_database)
    load_result = load_folder(
        CsvFolder(spark, folder, prefix), bronze, detect_encodings
    )
    raise_failures(load_result.failures, RAW_TABLES)

    raw = RawTables(spark, bronze.address, load_result.tables)
    warehouse = Warehouse(spark, raw, database, run_time, date_forms)
    build_tables(warehouse, list(MODELS))

    silver = warehouse.database
    check_results_df = run_checks(spark, silver.read, declare(KEY_CHECKS))
    silver.reports.replace("check_report", check_results_df.coalesce(1))
    for failed_check in check_results_df.where(~F.col("passed")).collect():
        log.warning("%s.%s fails %s: %s failures", *failed_check[:4])

    def compute_totals(name: str) -> DataFrame:
        sums = [
            zero_if_null(F.sum(column)).alias(alias)
            for alias, column in _TOTAL_MEASURES.items()
        ]
        row_count = F.count("*").alias("row_count")
        return silver.read(name).agg(row_count, *(sums if name == FACT_TABLE else []))

    summaries = [
        compute_totals(name).withColumn("table_name", F.lit(name)) for name in MODELS
    ]
    return union_all(summaries, pad=True).select(
        "table_name", "row_count", *_TOTAL_MEASURES
    )
