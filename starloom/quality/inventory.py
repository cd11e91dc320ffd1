"""Profiling jobs for the raw database: row counts, table previews and column statistics."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.relational import union_all, union_shards
from starloom.sources.layout import quoted
from starloom.sources.raw import RawTables
from starloom.sources.schemas import RAW_TABLES

_PREVIEW_COLUMN_COUNT = 5

# Spark type used to count each kind of value. Doubles would merge large adjacent integers.
_TYPES_BY_KIND = {"whole": "bigint", "number": "double", "text": "string"}


def table_row_counts(
    spark: SparkSession, source: str, declared_only: bool = True
) -> DataFrame:
    """Return the row count of each table listed in the raw database."""
    tables = list_tables(RawTables(spark, source), declared_only)
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_shards(counts, "table_name").select("table_name", "row_count")


def table_preview(
    spark: SparkSession, source: str, declared_only: bool = True, rows: int = 3
) -> DataFrame:
    """Return up to `rows` arbitrary rows per raw table as JSON, with its first column names."""
    tables = list_tables(RawTables(spark, source), declared_only)
    return union_all(preview_table(name, df, rows) for name, df in tables.items())


def column_profile(
    spark: SparkSession, source: str, declared_only: bool = True
) -> DataFrame:
    """Return each raw column's null count, exact distinct count, top value frequency and range."""
    return profile_tables(spark, list_tables(RawTables(spark, source), declared_only))


def list_tables(raw: RawTables, declared_only: bool) -> dict[str, DataFrame]:
    """Return the existing raw tables by name. `declared_only` excludes those not in `RAW_TABLES`."""
    names = [name for name in raw.names() if name in RAW_TABLES or not declared_only]
    if not names:
        raise LookupError(f"there are no raw tables in {raw.folder.path}")
    return {
        name: raw.read(name) if declared_only else raw.stored(name) for name in names
    }


def preview_table(name: str, df: DataFrame, rows: int) -> DataFrame:
    suffix = "..." if len(df.columns) > _PREVIEW_COLUMN_COUNT else ""
    sample_df = df.limit(rows).agg(
        F.collect_list(F.to_json(F.struct("*"))).alias("rows")
    )
    return sample_df.select(F.posexplode("rows").alias("index", "row_json")).select(
        F.lit(name).alias("table_name"),
        (F.col("index") + 1).alias("row_no"),
        F.lit(", ".join(df.columns[:_PREVIEW_COLUMN_COUNT]) + suffix).alias(
            "first_columns"
        ),
        "row_json",
    )


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile all columns with one scan per table and a single shared shuffle of value counts."""
    columns = [
        (table, name.lower()) for table, df in tables.items() for name in df.columns
    ]
    column_ids = {column: index for index, column in enumerate(columns)}
    cells_df = union_all(
        _unpivot_cells(df, [column_ids[table, name.lower()] for name in df.columns])
        for table, df in tables.items()
    )
    value_counts_df = cells_df.groupBy("column_id", *_TYPES_BY_KIND).count()
    count = F.col("count")
    numeric_value = F.coalesce(F.col("whole").cast("double"), "number")
    is_not_null = numeric_value.isNotNull() | F.isnotnull("text")
    stats_df = value_counts_df.groupBy("column_id").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(~is_not_null, count)).alias("null_count"),
        F.count_if(is_not_null).alias("distinct_count"),
        F.max(F.when(is_not_null, count)).alias("top_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.max(F.length("text")).alias("max_length"),
    )
    table_names, column_names = zip(*columns)
    column_lookup = pa.table(
        {
            "column_id": pa.array(column_ids.values(), pa.int32()),
            "table_name": table_names,
            "column_name": column_names,
        }
    )
    return (
        spark.createDataFrame(column_lookup)
        .join(stats_df, "column_id", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "top_count"])
        .drop("column_id")
    )


def _unpivot_cells(rows: DataFrame, column_ids: list[int]) -> DataFrame:
    """Unpivot to one row per cell, with its `column_id` and its value in the column for its type."""
    stack_args = []
    for column_id, (name, type_name) in zip(column_ids, rows.dtypes):
        column_kind = {"bigint": "whole", "int": "whole", "double": "number"}.get(
            type_name, "text"
        )
        value_expr = (
            f"nanvl({quoted(name)}, NULL)" if column_kind == "number" else quoted(name)
        )
        stack_args.append(str(column_id))
        stack_args += [
            f"CAST({value_expr if kind == column_kind else 'NULL'} AS {sql_type})"
            for kind, sql_type in _TYPES_BY_KIND.items()
        ]
    output_columns = ", ".join(["column_id", *_TYPES_BY_KIND])
    return rows.selectExpr(
        f"stack({len(column_ids)}, {', '.join(stack_args)}) AS ({output_columns})"
    )
