"""Customer aggregates: RFM scores and cohort retention."""

from __future__ import annotations

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_literal, month_index
from starloom.functions.money import AMOUNT_TYPE, safe_divide
from starloom.operators.ordering import running_totals
from starloom.sources.scratch import ScratchDir
from starloom.warehouse import YEAR_END, Warehouse

_NUM_SCORE_BUCKETS = 5


def gold_customer_rfm(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    as_of: date = YEAR_END.date(),
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value before `as_of`.

    The score is 1 + floor(5 * fraction of buyers with a strictly worse value), so ties get the
    same score.
    """
    warehouse = Warehouse(spark, source, database)
    buyers = warehouse.scratch.hold(
        warehouse.facts(before=as_of)
        .groupBy("customer_key")
        .agg(
            F.date_diff(date_literal(as_of), F.max("order_day")).alias("recency_days"),
            F.count_distinct("order_number").alias("order_count"),
            F.sum("sales_amount").alias("total_sales"),
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("total_sales"),
    }
    scores = quantile_scores(buyers, metrics, _NUM_SCORE_BUCKETS, warehouse.scratch)
    return warehouse.publish("gold_customer_rfm", buyers.withColumns(scores))


def quantile_scores(
    df: DataFrame, metrics: dict[str, Column], num_buckets: int, scratch: ScratchDir
) -> dict[str, Column]:
    """Build an exact quantile score expression for each metric (non-null, higher is better).

    To avoid ranking every row, a cumulative count over the distinct values finds the few cut
    points where the score increases. Rows are then scored by comparison with those cut points.
    """
    values = df.select(
        [metric.cast(AMOUNT_TYPE).alias(name) for name, metric in metrics.items()]
    )
    histogram = (
        values.unpivot([], list(metrics), "merit", "value")
        .groupBy("merit", "value")
        .count()
    )
    cumulative, totals = running_totals(
        histogram, ["merit", "value"], {"up_to": F.col("count")}, scratch
    )
    row_count = totals["up_to"] // len(metrics)
    # The running count spans all metrics, each with `row_count` rows, so reset it per metric.
    cum_count = (F.col("up_to") - 1) % max(row_count, 1) + 1

    def bucket_index(num_worse: Column) -> Column:
        return F.call_function("div", num_buckets * num_worse, F.lit(max(row_count, 1)))

    steps = (bucket_index(cum_count) - bucket_index(cum_count - F.col("count"))).alias(
        "steps"
    )
    # Each metric's steps sum to `num_buckets`, which bounds the rows collected per metric.
    cut_points = (
        cumulative.select("merit", "value", steps).where(F.col("steps") > 0).collect()
    )

    def build_score(name: str) -> Column:
        cuts = [cut for cut in cut_points if cut.merit == name]
        increments = [
            F.when(metrics[name] > cut.value, cut.steps).otherwise(0) for cut in cuts
        ]
        return reduce(operator.add, increments, F.lit(1))

    return {name: build_score(name) for name in metrics}


def gold_cohort_retention(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Compute monthly active customers, retention and sales for each first-purchase cohort."""
    warehouse = Warehouse(spark, source, database)
    # Pre-aggregate per customer and month to keep window partitions small, even for hot keys.
    active = warehouse.star().summarise(
        ["customer_key", "month_key"], {"sales": "sales_amount"}
    )
    cohort_month = F.min("month_key").over(Window.partitionBy("customer_key"))
    months_since = month_index(F.col("month_key")) - month_index(F.col("cohort_month"))
    monthly = (
        active.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"), F.sum("sales").alias("total_sales")
        )
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    summary = monthly.withColumn("cohort_size", cohort_size).select(
        *("cohort_month", "months_since", "active_customers", "cohort_size"),
        safe_divide(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
        "total_sales",
    )
    return warehouse.publish("gold_cohort_retention", summary)
