"""Freshness checks for sources with a date or timestamp column."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_literal, real_date
from starloom.operators.relational import union_shards
from starloom.sources.raw import RawTables
from starloom.warehouse import YEAR_END


def source_freshness(
    spark: SparkSession,
    source: str,
    run_time: datetime = YEAR_END,
    max_lag_days: int = 2,
) -> DataFrame:
    """Return each source's latest date as of the run, its lag in days, and whether it is fresh.

    Rows dated after the run are counted separately, so a single future-dated row cannot make a
    stale source look fresh. A source with no dated rows fails the check.
    """
    raw = RawTables(spark, source)
    run_date = date_literal(run_time.date())
    dated_sources = {
        "sales": (raw.sales(), real_date(F.col("order_date"))),
        "calendar": (raw.read("calendar"), real_date(F.col("calendar_date"))),
        "sales_feed": (raw.read("sales_feed"), F.col("received_at").cast("date")),
        "customer_updates": (
            raw.read("customer_updates"),
            F.col("changed_at").cast("date"),
        ),
    }
    day = F.col("day")
    latest_by_source = {
        name: df.select(date_expr.alias("day")).agg(
            F.max(F.when(day <= run_date, day)).alias("latest_day"),
            F.count_if(day > run_date).alias("future_rows"),
        )
        for name, (df, date_expr) in dated_sources.items()
    }
    lag_days = F.date_diff(run_date, "latest_day")
    return union_shards(latest_by_source, "source_name").select(
        "source_name",
        "latest_day",
        lag_days.alias("lag_days"),
        "future_rows",
        F.coalesce(lag_days <= max_lag_days, F.lit(False)).alias("passed"),
    )
