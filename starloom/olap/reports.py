"""Analytical reports and materialised tables built on the star schema."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.money import zero_if_null, safe_divide
from starloom.models.dimensions import GEOGRAPHY_COLUMNS, UNKNOWN_KEY, territory_members
from starloom.operators.relational import top_k_per_group
from starloom.operators.sizing import partitions_for_scan
from starloom.operators.star import LINE_COUNT, measure_aggregates
from starloom.warehouse import Warehouse

WIDE_COLUMNS = (
    "order_number",
    "order_line_item",
    "date_key",
    "year",
    "quarter",
    "product_key",
    "product_name",
    "product_category_name",
    "customer_key",
    "city",
    "territory_key",
    "country",
    "order_quantity",
    "sales_amount",
)

# Expanded to every grouping set, the per-customer aggregates take up to 60x the input file size.
_CUBE_TASK_BYTES = 3 << 20


def star_join(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Write `sales_wide` for reporting tools: facts inner-joined to all four dimensions."""
    warehouse = Warehouse(spark, source, database)
    return warehouse.database.replace("sales_wide", warehouse.star().join(WIDE_COLUMNS))


def olap_cube(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Write `sales_cube`: totals and distinct customers, cubed by year, category and country.

    Facts are aggregated once, per customer at the finest grain. The result is repartitioned by
    customer and rolled up, so each customer is counted once per cube cell. The partition count
    scales with the input, which keeps task size bounded.
    """
    warehouse = Warehouse(spark, source, database)
    dimensions = ["year", "product_category_name", "country"]
    measures = {
        "line_count": LINE_COUNT,
        "total_sales": "sales_amount",
        "total_profit": "profit_amount",
    }
    sales_df = warehouse.star().join(
        [*dimensions, "customer_key", "sales_amount", "profit_amount"]
    )
    sum_aggs = [F.sum(name).alias(name) for name in measures]
    grouping_sets = [
        F.struct(
            *[F.when(F.lit(dim in subset), F.col(dim)).alias(dim) for dim in dimensions]
        )
        for size in range(len(dimensions) + 1)
        for subset in itertools.combinations(dimensions, size)
    ]
    cube = (
        sales_df.groupBy("customer_key", *dimensions)
        .agg(*measure_aggregates(measures))
        .repartition(partitions_for_scan(sales_df, _CUBE_TASK_BYTES), "customer_key")
        .select("customer_key", F.inline(F.array(*grouping_sets)), *measures)
        .groupBy("customer_key", *dimensions)
        .agg(*sum_aggs)
        .groupBy(*dimensions)
        .agg(*sum_aggs, F.count("*").alias("customer_count"))
    )
    return warehouse.database.replace("sales_cube", cube)


def olap_geography_subtotals(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Return sales by region, country, continent and overall, with each row's share of its parent."""
    star = Warehouse(spark, source, database).star()
    region_totals = star.summarise(GEOGRAPHY_COLUMNS, {"total_sales": "sales_amount"})
    subtotals = region_totals.rollup(*GEOGRAPHY_COLUMNS).agg(
        (len(GEOGRAPHY_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("total_sales").alias("total_sales"),
    )
    depth = F.col("depth")
    sales = F.col("total_sales")
    # Siblings add up to their parent's total, so a window sum avoids a self-join.
    parent_keys = [
        F.when(depth > i, F.col(level))
        for i, level in enumerate(GEOGRAPHY_COLUMNS[:-1], 1)
    ]
    parent_sales = F.sum(sales).over(Window.partitionBy(depth, *parent_keys))
    share = F.when(depth > 0, safe_divide(sales, parent_sales))
    return subtotals.select(
        "depth", *GEOGRAPHY_COLUMNS, sales, share.alias("share_of_parent")
    )


def top_products_per_country(
    spark: SparkSession, source: str, database: str | None = None, k: int = 5
) -> DataFrame:
    """Return the top `k` products by revenue for each country and year."""
    star = Warehouse(spark, source, database).star()
    sales_df = star.join(
        ["country", "order_day", "product_key", "order_quantity", "sales_amount"]
    )
    products = sales_df.groupBy(
        "country", F.year("order_day").alias("year"), "product_key"
    ).agg(
        F.sum("order_quantity").alias("units_sold"),
        F.sum("sales_amount").alias("revenue"),
    )
    top_products = top_k_per_group(
        products, ["country", "year"], [F.desc("revenue"), "product_key"], k
    )
    return top_products.select(
        "country", "year", "position", "product_key", "units_sold", "revenue"
    )


def sales_by_demographics(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Return customer count and sales by gender, marital status, education and 10-year age group."""
    demographic_cols = ["gender_desc", "marital_status_desc", "education"]
    star = Warehouse(spark, source, database).star()
    customer_sales = star.summarise(
        [*demographic_cols, "age", "customer_key"], {"total_sales": "sales_amount"}
    )
    age_group = (F.col("age") - F.pmod("age", F.lit(10))).alias("age_group")
    return customer_sales.groupBy(*demographic_cols, age_group).agg(
        F.count_distinct("customer_key").alias("customer_count"),
        F.sum("total_sales").alias("total_sales"),
    )


def sales_with_unknown_member(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Return sales per territory, assigning unmatched facts to the unknown member (-1)."""
    warehouse = Warehouse(spark, source, database)
    members = territory_members(warehouse.model("dim_territory"))
    territory_sales = warehouse.star().summarise(
        ["territory_key"], {"line_count": LINE_COUNT, "total_sales": "sales_amount"}
    )
    member_keys = members.select(
        "territory_key", F.col("territory_key").alias("member")
    )
    member_totals = (
        territory_sales.join(member_keys, "territory_key", "left")
        .groupBy(F.coalesce("member", F.lit(UNKNOWN_KEY)).alias("territory_key"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("total_sales").alias("total_sales"),
        )
    )
    return members.join(member_totals, "territory_key", "left").select(
        "territory_key",
        "geography_path",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        zero_if_null("total_sales").alias("total_sales"),
    )
