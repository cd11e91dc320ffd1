"""The five OLAP operations on the sales cube: roll-up, drill-down, slice, dice and pivot.

Each amounts to `Star.summarise` with different levels and filters; call it directly for other queries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import zero_if_null
from starloom.operators.relational import sort_result, top_k
from starloom.warehouse import Warehouse

CATEGORY_COLUMN = "product_category_name"


def olap_rollup(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    levels: Sequence[str] = ("year", "quarter"),
) -> DataFrame:
    """Roll up sales and profit to `levels`, sorted by those levels and without subtotals."""
    measures = {"total_sales": "sales_amount", "total_profit": "profit_amount"}
    totals = Warehouse(spark, source, database).star().summarise(levels, measures)
    return sort_result(totals, ascending=levels)


def olap_drilldown(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    category: str = "Bikes",
    k: int = 10,
) -> DataFrame:
    """Return the top `k` product names in a category, sorted by revenue descending."""
    products = (
        Warehouse(spark, source, database)
        .star()
        .summarise(
            by=[CATEGORY_COLUMN, "product_name"],
            measures={"units_sold": "order_quantity", "revenue": "sales_amount"},
            where={CATEGORY_COLUMN: category},
        )
    )
    return top_k(products, "revenue", k, ties=["product_name"])


def olap_slice(
    spark: SparkSession, source: str, database: str | None = None, year: int = 2016
) -> DataFrame:
    """Return one year's sales by product category and country, sorted by sales descending."""
    star = Warehouse(spark, source, database).star(
        date(year, 1, 1), date(year + 1, 1, 1)
    )
    group_cols = [CATEGORY_COLUMN, "country"]
    totals = star.summarise(
        group_cols, {"total_sales": "sales_amount"}, where={"year": year}
    )
    return sort_result(totals, ["total_sales"], group_cols)


def olap_dice(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    year: int = 2016,
    quarter: int = 1,
    category: str = "Bikes",
    country: str = "United States",
) -> DataFrame:
    """Return sales and profit by month and customer city for one quarter, category and country."""
    start = date(year, 3 * quarter - 2, 1)
    end = date(year + quarter // 4, 3 * quarter % 12 + 1, 1)
    group_cols = ["month_name", "city"]
    totals = (
        Warehouse(spark, source, database)
        .star(start, end)
        .summarise(
            group_cols,
            measures={"sales": "sales_amount", "profit": "profit_amount"},
            where={
                "year": year,
                "quarter": quarter,
                CATEGORY_COLUMN: category,
                "country": country,
            },
        )
    )
    return sort_result(totals, ["sales"], group_cols)


def olap_pivot(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    years: Sequence[int] = (2015, 2016, 2017),
) -> DataFrame:
    """Pivot category sales into one column per year. Categories sold only in other years get zeros."""
    sales_df = (
        Warehouse(spark, source, database)
        .star()
        .join([CATEGORY_COLUMN, "year", "sales_amount"])
    )
    year_aggs = [
        zero_if_null(F.sum(F.when(F.col("year") == year, F.col("sales_amount")))).alias(
            f"sales_{year}"
        )
        for year in years
    ]
    return sort_result(
        sales_df.groupBy(CATEGORY_COLUMN).agg(*year_aggs), ascending=[CATEGORY_COLUMN]
    )
