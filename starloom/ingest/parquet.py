"""Ingest raw tables delivered as Parquet instead of CSV."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.operators.relational import union_shards
from starloom.sources.database import Database
from starloom.sources.raw import RawTables
from starloom.sources.schemas import RAW_TABLES


def read_source(
    spark: SparkSession, source: str, table: str = "sales_2017"
) -> DataFrame:
    """Read a raw table by name after validating it against its declared schema."""
    raw = RawTables(spark, source)
    raw.validate(table)
    return raw.read(table)


def copy_sources(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Overwrite a raw database's nine tables with validated copies and return their row counts."""
    raw = RawTables(spark, source)
    target = Database.open(spark, database)
    if target.folder.path == raw.folder.path:
        raise ValueError("the raw database must not be the folder that is copied")

    def copy_table(table: str) -> DataFrame:
        raw.validate(table)
        return target.replace(table, raw.read(table)).agg(
            F.count("*").alias("row_count")
        )

    row_counts = run_concurrently(
        spark, *[partial(copy_table, table) for table in RAW_TABLES]
    )
    counts_by_table = union_shards(dict(zip(RAW_TABLES, row_counts)), "table_name")
    return counts_by_table.select("table_name", "row_count")
