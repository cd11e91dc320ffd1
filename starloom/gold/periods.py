"""Time-series aggregates: daily sales, monthly growth and dashboard KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_index
from starloom.functions.money import (
    growth_percent,
    zero_if_null,
    profit_margin,
    safe_divide,
)
from starloom.warehouse import Warehouse

CATEGORY_COLUMN = "product_category_name"


def gold_daily_sales(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Compute daily, trailing 7-day and year-to-date sales per category for every calendar day.

    The windows run over daily aggregates, not fact rows, so the calendar bounds partition size.
    """
    warehouse = Warehouse(spark, source, database)
    calendar = warehouse.model("dim_date").select("date_key", "year")
    sales = warehouse.star().summarise(
        [CATEGORY_COLUMN, "year", "date_key"], {"day_sales": "sales_amount"}
    )
    # Build a date spine per category: explode the years (at most 9999), then join the calendar.
    years = F.lit([row.year for row in calendar.select("year").distinct().collect()])
    sales = warehouse.scratch.hold(sales)
    date_spine = (
        sales.select(CATEGORY_COLUMN)
        .distinct()
        .withColumn("year", F.explode(years.cast("array<int>")))
        .join(calendar, "year")
    )
    date_key = F.col("date_key")
    daily = date_spine.join(
        sales, [CATEGORY_COLUMN, "year", "date_key"], "left"
    ).select(
        F.make_date("year", (date_key / 100).cast("int") % 100, date_key % 100).alias(
            "sales_date"
        ),
        CATEGORY_COLUMN,
        zero_if_null("day_sales").alias("day_sales"),
    )
    day_window = Window.partitionBy(CATEGORY_COLUMN).orderBy(F.unix_date("sales_date"))
    ytd_window = Window.partitionBy(CATEGORY_COLUMN, F.year("sales_date")).orderBy(
        "sales_date"
    )
    summary = daily.withColumn(
        "week_sales", F.sum("day_sales").over(day_window.rangeBetween(-6, 0))
    )
    summary = summary.withColumn("ytd_sales", F.sum("day_sales").over(ytd_window))
    return warehouse.publish("gold_daily_sales", summary)


def gold_monthly_growth(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Compute monthly sales per country with month-over-month and year-over-year growth."""
    warehouse = Warehouse(spark, source, database)
    monthly = warehouse.star().summarise(
        ["country", "month_key"], {"total_sales": "sales_amount"}
    )
    month_window = Window.partitionBy("country").orderBy(
        month_index(F.col("month_key"))
    )
    sales = F.col("total_sales")

    def lag_sales(num_months: int) -> Column:
        return F.max(sales).over(month_window.rangeBetween(-num_months, -num_months))

    with_prior = monthly.withColumns(
        {"prior_month_sales": lag_sales(1), "prior_year_sales": lag_sales(12)}
    )
    growth = {
        "month_growth_percent": growth_percent(sales, F.col("prior_month_sales")),
        "year_growth_percent": growth_percent(sales, F.col("prior_year_sales")),
    }
    return warehouse.publish("gold_monthly_growth", with_prior.withColumns(growth))


def gold_dashboard_kpis(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Compute monthly sales, net sales, margin, orders, buyers, new buyers and mean order value."""
    warehouse = Warehouse(spark, source, database)
    facts = warehouse.facts()
    measures = {
        "total_sales": "sales_amount",
        "net_sales": "net_sales_amount",
        "total_profit": "profit_amount",
    }
    customer_months = facts.groupBy("customer_key", "month_key").agg(
        *[F.sum(column).alias(name) for name, column in measures.items()]
    )
    is_new = F.col("month_key") == F.min("month_key").over(
        Window.partitionBy("customer_key")
    )
    monthly = (
        customer_months.withColumn("is_new", is_new)
        .groupBy("month_key")
        .agg(
            *[F.sum(name).alias(name) for name in measures],
            F.count("*").alias("customer_count"),
            F.count_if("is_new").alias("new_customers"),
        )
    )
    orders = facts.groupBy("month_key").agg(
        F.count_distinct("order_number").alias("order_count")
    )
    summary = monthly.join(orders, "month_key").select(
        "month_key",
        *measures,
        profit_margin(F.col("total_profit"), F.col("total_sales")).alias(
            "margin_percent"
        ),
        *("order_count", "customer_count", "new_customers"),
        safe_divide(F.col("net_sales"), F.col("order_count")).alias(
            "average_order_value"
        ),
    )
    return warehouse.publish("gold_dashboard_kpis", summary)
