"""Approximate aggregates using sketches whose size is bounded regardless of the fact count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.relational import drop_null_keys
from starloom.warehouse import Warehouse

SKETCH_TABLE = "monthly_buyer_sketches"

# 2^14 HyperLogLog registers give a 0.8% standard error and use at most 16 kB per sketch.
_SKETCH_LG_CONFIG_K = 14

# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The count error is at most 3.5 / 16384 of all order lines, about 0.02%.
_MAX_TRACKED_KEYS = 10_000
_KEY_COLUMNS = ("customer_key", "product_key", "territory_key")


def approx_distinct_customers(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Store HLL sketches per territory and month, and estimate distinct buyers for each period."""
    warehouse = Warehouse(spark, source, database)
    sketches = (
        warehouse.facts()
        .groupBy("territory_key", "month_key")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_key", _SKETCH_LG_CONFIG_K).alias("buyers"),
        )
    )
    return estimate_buyers_per_period(
        warehouse.database.replace(SKETCH_TABLE, sketches)
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up line counts and estimated buyers per territory by month, year and 'all'.

    Uses only the sketches and does not scan the fact table.
    """
    year = (F.col("month_key") / 100).cast("int")
    month = F.col("month_key") % 100
    periods = F.array(
        F.format_string("%04d-%02d", year, month),
        F.format_string("%04d", year),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("territory_key", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customer_estimate"),
        )
    )


def approx_order_value_quantiles(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per quarter. Each is an actual order's value."""
    warehouse = Warehouse(spark, source, database)
    orders = warehouse.scratch.hold(
        drop_null_keys(warehouse.facts(), ["order_number"])
        .groupBy("order_number")
        .agg(F.min("order_day").alias("day"), F.sum("sales_amount").alias("value"))
        .select(F.year("day").alias("year"), F.quarter("day").alias("quarter"), "value")
    )
    # The sketch operates on doubles, so map its results back to the exact decimal values.
    as_double = F.col("value").cast("double")
    quantiles = F.approx_percentile(
        as_double, list(_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    estimates = orders.groupBy("year", "quarter").agg(quantiles.alias("estimates"))
    aggs = [
        F.min(F.when(as_double == F.col("estimates")[index], F.col("value"))).alias(
            name
        )
        for index, name in enumerate(_QUANTILES)
    ]
    # Safe to broadcast: at most one row per quarter for the years 1 to 9999.
    with_estimates = orders.join(F.broadcast(estimates), ["year", "quarter"])
    return with_estimates.groupBy("year", "quarter").agg(
        F.count("*").alias("order_count"), *aggs
    )


def approx_heavy_keys(
    spark: SparkSession, source: str, database: str | None = None, share: float = 0.005
) -> DataFrame:
    """Find customers, products and territories that account for at least `share` of order lines.

    Builds three frequent-item sketches in one scan, without shuffling by key. The threshold is 10%
    below `share` so that sketch error cannot cause false negatives. As a result, keys slightly
    below `share` may also be returned.
    """
    threshold = 0.9 * share
    # Upper bound on the number of keys that can reach the threshold, allowing a slot for null.
    top_k = int(1 / threshold) + 2
    capacity = max(_MAX_TRACKED_KEYS, 40 * top_k)
    sketches = (
        Warehouse(spark, source, database)
        .facts()
        .agg(
            F.count("*").alias("total_lines"),
            *[
                F.call_function(
                    "approx_top_k", F.col(name), F.lit(top_k), F.lit(capacity)
                ).alias(name)
                for name in _KEY_COLUMNS
            ],
        )
    )
    top_keys = sketches.unpivot(
        "total_lines", list(_KEY_COLUMNS), "key_column", "top"
    ).select(
        "key_column",
        F.inline("top").alias("key_value", "estimated_lines"),
        "total_lines",
    )
    is_heavy_hitter = F.col("estimated_lines") >= threshold * F.col("total_lines")
    return drop_null_keys(top_keys, ["key_value"]).where(is_heavy_hitter)
