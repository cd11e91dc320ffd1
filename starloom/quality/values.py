"""Jobs that check values: codes, prices, and whether the lines of an order agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import real_date
from starloom.functions.money import AMOUNT_TYPE, to_money
from starloom.models.dimensions import GENDERS, MARITAL_STATUSES
from starloom.models.facts import accepted_lines
from starloom.operators.joins import lookup_join
from starloom.operators.relational import drop_null_keys
from starloom.warehouse import Warehouse


def check_accepted_values(spark: SparkSession, source: str) -> DataFrame:
    """The customer values that the dimension silently turns into Unknown or 1900-01-01."""
    accepted = {
        "marital_status": F.col("marital_status").isin(*MARITAL_STATUSES),
        "gender": F.col("gender").isin(*GENDERS),
        "birth_date": real_date(F.col("birth_date")).isNotNull(),
    }
    customers = Warehouse(spark, source).raw.read("customers")
    failing = customers.select(
        "customer_key",
        *[F.when(~ok, F.col(name)).alias(name) for name, ok in accepted.items()],
    )
    values = failing.unpivot("customer_key", list(accepted), "column_name", "bad_value")
    return (
        drop_null_keys(values, ["bad_value"])
        .groupBy("column_name", "bad_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("customer_key").alias("first_customer_key"),
        )
    )


def check_order_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Orders whose lines disagree on day, customer or territory, or are not numbered 1, 2, 3...

    One pass finds them from each line's least and greatest values. Distinct values are then counted
    only for the orders whose lines disagree. No task gathers an order.
    """
    warehouse = Warehouse(spark, source)
    lines = drop_null_keys(warehouse.raw.sales(), ["order_number"])
    shared = {
        "date_count": "order_date",
        "customer_count": "customer_key",
        "territory_count": "territory_key",
    }

    def extremes(low: str, high: str) -> list[Column]:
        return [
            extreme(f"{name}{given}").alias(f"{name}_{extreme.__name__}")
            for name in shared.values()
            for extreme, given in ((F.min, low), (F.max, high))
        ]

    number = F.col("order_line_item")
    rows = F.col("rows")
    disagrees = F.array_contains(
        F.array(
            *[F.col(f"{name}_min") != F.col(f"{name}_max") for name in shared.values()]
        ),
        True,
    )
    faulty = warehouse.scratch.hold(
        lines.groupBy("order_number", number)
        .agg(F.count("*").alias("rows"), *extremes("", ""))
        .groupBy("order_number")
        .agg(
            F.sum(rows).alias("line_count"),
            F.sum(F.when(number.isNotNull(), rows - 1).otherwise(0)).alias(
                "repeated_lines"
            ),
            (F.greatest(F.max(number), F.lit(0)) - F.count_if(number > 0)).alias(
                "missing_lines"
            ),
            *extremes("_min", "_max"),
        )
        .withColumn("disagrees", disagrees)
        .where("disagrees OR repeated_lines > 0 OR missing_lines > 0")
    )
    split = faulty.where("disagrees").select("order_number")
    values = lines.select("order_number", *shared.values())
    exact = (
        lookup_join(values, warehouse.scratch.hold(split), "order_number", "left_semi")
        .groupBy("order_number")
        .agg(*[F.count_distinct(name).alias(count) for count, name in shared.items()])
    )
    counts = [
        F.coalesce(count, F.isnotnull(f"{name}_min").cast("bigint")).alias(count)
        for count, name in shared.items()
    ]
    return faulty.join(exact, "order_number", "left").select(
        "order_number", "line_count", *counts, "repeated_lines", "missing_lines"
    )


def check_list_prices(spark: SparkSession, source: str) -> DataFrame:
    """The products that were sold at another price than listed, and the revenue that made.

    This reads the raw lines, since the fact table no longer tells a missing price from 0.
    """
    raw = Warehouse(spark, source).raw
    list_prices = (
        raw.read("products")
        .groupBy("product_key")
        .agg(F.max(to_money(F.col("product_price"))).alias("list_price"))
        .dropna()
    )
    lines = accepted_lines(raw.sales()).select(
        "product_key", "order_quantity", to_money(F.col("unit_price")).alias("price")
    )
    gap = F.col("price") - F.col("list_price")
    products = (
        lookup_join(lines, list_prices, "product_key")
        .groupBy("product_key", "list_price")
        .agg(
            F.count("price").alias("line_count"),
            F.count_if(gap < 0).alias("below_list"),
            F.count_if(gap > 0).alias("above_list"),
            F.sum(F.coalesce("order_quantity", F.lit(0)) * gap)
            .cast(AMOUNT_TYPE)
            .alias("revenue_gap"),
        )
    )
    return products.where(F.col("below_list") + F.col("above_list") > 0)
