"""Customer segmentation with k-means."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.dates import date_literal
from starloom.warehouse import YEAR_END, Warehouse

_FEATURE_COLUMNS = ("recency_days", "active_days", "total_sales")

# k-means can converge to a poor local optimum, so it is run with several seeds.
_SEEDS = (1, 2, 3)

# Convergence tolerance in standard deviations: a run stops when no centroid moves further than this.
_TOLERANCE = 0.005


def customer_segments(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    as_of: date = YEAR_END.date(),
    segments: int = 5,
) -> DataFrame:
    """Cluster buyers into segments by recency, number of active days and total sales."""
    warehouse = Warehouse(spark, source, database)
    buyers = warehouse.scratch.hold(
        warehouse.facts(before=as_of)
        .groupBy("customer_key")
        .agg(
            F.date_diff(date_literal(as_of), F.max("order_day")).alias("recency_days"),
            F.count_distinct("order_day").alias("active_days"),
            F.sum("sales_amount").alias("total_sales"),
        )
    )
    scaled_features = _standardize_log_features(buyers)
    if scaled_features is None:
        return buyers.withColumn("segment", F.lit(0))
    features_df = buyers.withColumn("point", array_to_vector(scaled_features))
    train_df = features_df.select("point").persist()
    try:
        make_kmeans = partial(
            KMeans,
            featuresCol="point",
            predictionCol="segment",
            k=segments,
            tol=_TOLERANCE,
        )
        fit_tasks = [
            partial(make_kmeans(seed=seed, maxIter=100).fit, train_df)
            for seed in _SEEDS
        ]
        best_model = min(
            run_concurrently(spark, *fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
    finally:
        train_df.unpersist()
    return best_model.transform(features_df).drop("point")


def _standardize_log_features(buyers: DataFrame) -> Column | None:
    """Log-transform and standardize the non-constant features; return None if all are constant."""
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _FEATURE_COLUMNS
    ]
    stats = buyers.agg(
        *[
            F.struct(F.min(col) < F.max(col), F.mean(col), F.stddev_pop(col))
            for col in log_cols
        ]
    ).first()
    scaled_cols = [
        (col - mean) / stddev
        for col, (varies, mean, stddev) in zip(log_cols, stats)
        if varies
    ]
    return F.array(*scaled_cols) if scaled_cols else None
