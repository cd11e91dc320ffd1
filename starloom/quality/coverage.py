"""Reconciliation jobs for sales that are dropped or duplicated by joins."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, date_key_from_string
from starloom.functions.money import zero_if_null
from starloom.models.dimensions import generate_date_spine
from starloom.models.facts import is_valid_line, with_measures
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import running_totals
from starloom.sources.schemas import SALES_TABLES
from starloom.warehouse import Warehouse


def reconcile_sales(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Return row counts and sales per yearly table at each stage of the star join.

    The stages are raw, fact, matched in all dimensions, and joined. The star join itself is never
    executed. Instead, each line is weighted by its join fan-out (how often its keys occur in the
    dimensions), and lines are pre-aggregated per customer before the customer join.
    """
    warehouse = Warehouse(spark, source, database)
    raw = warehouse.raw

    def count_by_key(df: DataFrame, key: str, foreign_key: str) -> DataFrame:
        grouped = df.groupBy(F.col(key).alias(foreign_key))
        return grouped.agg(F.count("*").alias(f"{foreign_key}_rows"))

    lines_df = with_measures(raw.sales()).withColumns(
        {
            "is_fact": is_valid_line(),
            "date_key": date_key_from_string(F.col("order_date")),
        }
    )
    small_dim_counts = {
        "date_key": count_by_key(warehouse.model("dim_date"), "date_key", "date_key"),
        "product_key": count_by_key(raw.read("products"), "product_key", "product_key"),
        "territory_key": count_by_key(
            raw.read("territories"), "sales_territory_key", "territory_key"
        ),
    }
    for key, counts_df in small_dim_counts.items():
        lines_df = lookup_join(lines_df, counts_df, key, "left")
    fanout = (
        F.col("date_key_rows") * F.col("product_key_rows") * F.col("territory_key_rows")
    )
    per_customer_df = lines_df.groupBy(
        "source_table",
        "is_fact",
        "customer_key",
        F.when(F.col("is_fact"), fanout).alias("copies"),
    ).agg(F.count("*").alias("rows"), F.sum("sales_amount").alias("sales"))
    customer_counts_df = count_by_key(
        raw.read("customers"), "customer_key", "customer_key"
    )

    total_fanout = F.col("copies") * F.col("customer_key_rows")
    weights = {
        "raw": F.lit(1),
        "fact": F.col("is_fact").cast("int"),
        "matched": total_fanout.isNotNull().cast("int"),
        "joined": total_fanout,
    }
    totals_df = (
        per_customer_df.join(customer_counts_df, "customer_key", "left")
        .groupBy("source_table")
        .agg(
            *[
                F.sum(F.col("rows") * weight).alias(f"{stage}_rows")
                for stage, weight in weights.items()
            ],
            *[
                F.sum(F.col("sales") * weight).alias(f"{stage}_sales")
                for stage, weight in weights.items()
            ],
        )
    )
    source_tables_df = spark.createDataFrame(pa.table({"source_table": SALES_TABLES}))
    return source_tables_df.join(totals_df, "source_table", "left").select(
        "source_table",
        *[
            F.coalesce(f"{stage}_rows", F.lit(0)).alias(f"{stage}_rows")
            for stage in weights
        ],
        *[zero_if_null(f"{stage}_sales").alias(f"{stage}_sales") for stage in weights],
    )


def calendar_gaps(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Return the date ranges missing from the calendar and the sales date-based reports drop.

    Facts are aggregated to one row per day first, so later steps process fewer than four million
    rows regardless of the input size.
    """
    warehouse = Warehouse(spark, source, database)
    daily_df = warehouse.scratch.hold(
        warehouse.facts()
        .groupBy(F.col("order_day").alias("day"))
        .agg(
            F.count("*").alias("line_count"), F.sum("sales_amount").alias("lost_sales")
        )
    )
    day = F.col("day")
    missing_days_df = (
        generate_date_spine(daily_df, day)
        .withColumn("date_key", date_key(day))
        .join(warehouse.model("dim_date"), "date_key", "left_anti")
        .join(daily_df, "day", "left")
    )
    ranked_df, _ = running_totals(
        missing_days_df, ["day"], {"rank": F.lit(1)}, warehouse.scratch
    )
    # Gaps and islands: date minus rank is constant within a range of consecutive missing days.
    gaps_df = ranked_df.groupBy((F.unix_date(day) - F.col("rank")).alias("run")).agg(
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.count("*").cast("int").alias("day_count"),
        F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count"),
        zero_if_null(F.sum("lost_sales")).alias("lost_sales"),
    )
    return gaps_df.drop("run")
