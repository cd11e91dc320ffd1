"""Top-down forecast of monthly unit sales per product."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_index
from starloom.warehouse import Warehouse

# Half-life of the exponential decay applied to past sales when computing a product's share.
_HALF_LIFE_MONTHS = 12

# Growth is measured over this many months before the cutoff.
_GROWTH_MONTHS = 6


def sales_forecast(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    cutoff: date = date(2017, 10, 1),
    months: int = 3,
) -> DataFrame:
    """Return forecast and actual units per product for `months` months from the `cutoff` month.

    Per-product series are too noisy to estimate seasonality and growth, so both come from the
    total across all products. That total is allocated by each product's recency-weighted share.
    """
    if not 1 <= months <= 12:
        raise ValueError("the forecast reaches from 1 to 12 months")
    warehouse = Warehouse(spark, source, database)
    start_month = cutoff.year * 12 + cutoff.month - 1
    offset, units = F.col("offset"), F.col("units")
    monthly_units = warehouse.scratch.hold(
        warehouse.facts()
        .groupBy(
            "product_key",
            (month_index(F.col("month_key")) - start_month).alias("offset"),
        )
        .agg(F.sum("order_quantity").alias("units"))
    )
    # Safe to collect: only one row per calendar month.
    monthly_totals = dict(
        monthly_units.where(offset < 0).groupBy(offset).agg(F.sum(units)).collect()
    )
    weighted_total = sum(
        total * 2 ** (month / _HALF_LIFE_MONTHS)
        for month, total in monthly_totals.items()
    )

    def sum_units_at(month_offset: int) -> Column:
        return F.sum(F.when(offset == month_offset, units).otherwise(0))

    products = monthly_units.groupBy("product_key").agg(
        F.sum(F.when(offset < 0, units * F.pow(2.0, offset / _HALF_LIFE_MONTHS))).alias(
            "weighted"
        ),
        *[sum_units_at(ahead).alias(f"actual_{ahead}") for ahead in range(months)],
        *[
            sum_units_at(ahead - 12).alias(f"earlier_{ahead}")
            for ahead in range(months)
        ],
    )
    share = F.greatest("weighted", F.lit(0.0)) * (
        1 / weighted_total if weighted_total > 0 else 0.0
    )
    forecast_structs = [
        F.struct(
            F.lit(
                (start_month + ahead) // 12 * 100 + (start_month + ahead) % 12 + 1
            ).alias("month_key"),
            F.col(f"actual_{ahead}").alias("actual_units"),
            F.col(f"earlier_{ahead}").alias("last_year_units"),
            (share * forecast_total_units(monthly_totals, ahead)).alias(
                "forecast_units"
            ),
        )
        for ahead in range(months)
    ]
    return products.where(F.isnotnull("weighted")).select(
        "product_key", F.inline(F.array(*forecast_structs))
    )


def forecast_total_units(monthly_totals: Mapping[int, int], ahead: int) -> float:
    """Forecast total units across all products `ahead` months after the cutoff month.

    `monthly_totals` is keyed by month offset from the cutoff. The forecast is the recent average
    times a seasonal index: the target month's units a year earlier, divided by the average of the
    prior-year window. The index shrinks toward 1 when the history covers only part of that window.
    """
    first_month = min(monthly_totals, default=0)
    recent_units = [
        max(monthly_totals.get(month, 0), 0)
        for month in range(max(-_GROWTH_MONTHS, first_month), 0)
    ]
    prior_year_months = range(max(-_GROWTH_MONTHS - 12, first_month), -12)
    prior_year_units = [
        max(monthly_totals.get(month, 0), 0) for month in prior_year_months
    ]
    level = sum(recent_units) / max(len(recent_units), 1)
    # Clamp both sides of the ratio to at least 1 so it stays finite after months without sales.
    prior_year_level = sum(prior_year_units) / max(len(prior_year_units), 1)
    seasonal_index = max(monthly_totals.get(ahead - 12, 0), 1) / max(
        prior_year_level, 1
    )
    return level * (1 + (seasonal_index - 1) * len(prior_year_units) / _GROWTH_MONTHS)
