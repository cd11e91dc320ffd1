"""Repeat-purchase propensity model."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_literal
from starloom.warehouse import Warehouse

_RECENT_DAYS = 180

# Added to a customer's active span so that a single visit still gives a usable purchase interval.
_PRIOR_DAYS = 60


def repeat_purchase_model(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    cutoff: date = date(2017, 7, 1),
    months: int = 6,
) -> DataFrame:
    """Predict each customer's `probability` of buying within `months` months of `cutoff`.

    A logistic regression is trained on features as of `months` months earlier, so all labels are
    known by the cutoff, and then scores customers as of the cutoff. `bought` is the actual outcome.
    """
    warehouse = Warehouse(spark, source, database)
    visits = warehouse.facts().select("customer_key", "order_day").distinct()
    visits = warehouse.scratch.hold(visits)
    cutoff_col = date_literal(cutoff)
    train_df = _build_labeled_features(
        visits, F.add_months(cutoff_col, -months), cutoff_col
    ).persist()
    customers = _build_labeled_features(
        visits, cutoff_col, F.add_months(cutoff_col, months)
    )
    try:
        total_count, positive_count = train_df.agg(
            F.count("*"), F.count_if("bought")
        ).first()
        if 0 < positive_count < total_count:
            regression = LogisticRegression(
                regParam=1e-3, tol=1e-4, probabilityCol="odds"
            )
            model = regression.fit(
                train_df.withColumn("label", F.col("bought").cast("double"))
            )
            customers, probability = (
                model.transform(customers),
                vector_to_array(F.col("odds"))[1],
            )
        else:
            # Training needs both classes; fall back to the Laplace-smoothed base rate.
            probability = F.lit((positive_count + 1) / (total_count + 2))
    finally:
        train_df.unpersist()
    output_cols = ["customer_key", "recency_days", "bought"]
    return customers.select(*output_cols, probability.alias("probability"))


def _build_labeled_features(
    visits: DataFrame, cutoff: Column, label_end: Column
) -> DataFrame:
    """Build `features` from visits before `cutoff` and a `bought` label for `[cutoff, label_end)`."""
    order_day = F.col("order_day")
    days_ago = F.when(order_day < cutoff, F.date_diff(cutoff, order_day))
    customers = visits.groupBy("customer_key").agg(
        F.min(days_ago).alias("recency_days"),
        F.max(days_ago).alias("tenure"),
        F.count(days_ago).alias("visits"),
        F.count_if(days_ago <= _RECENT_DAYS).alias("recent_visits"),
        F.bool_or((order_day >= cutoff) & (order_day < label_end)).alias("bought"),
    )
    recency = F.col("recency_days")
    purchase_interval = (F.col("tenure") - recency + _PRIOR_DAYS) / F.col("visits")
    count_cols = ["recency_days", "tenure", "visits", "recent_visits"]
    features = F.array(
        *map(F.log1p, count_cols), recency / 365, F.log1p(recency / purchase_interval)
    )
    return customers.where(F.col("visits") > 0).select(
        "customer_key",
        "recency_days",
        "bought",
        array_to_vector(features).alias("features"),
    )
