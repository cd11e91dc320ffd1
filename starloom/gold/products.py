"""Product aggregates: ABC classification and market basket analysis."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import AMOUNT_TYPE, profit_margin, safe_divide
from starloom.operators.itemsets import Baskets
from starloom.operators.ordering import running_totals
from starloom.operators.relational import drop_null_keys
from starloom.warehouse import Warehouse


def gold_product_abc(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Rank products by revenue and compute their margin, cumulative share and ABC class.

    A product is class A if higher-ranked products account for less than `a_percent` of total
    positive revenue, and class B if they account for less than `b_percent`. The rest, including
    products without positive revenue, are class C.
    """
    warehouse = Warehouse(spark, source, database)
    products = warehouse.star().summarise(
        ["product_key"], {"revenue": "sales_amount", "profit": "profit_amount"}
    )
    revenue = F.col("revenue")
    cum_revenue = F.col("earned")
    measures = {
        "position": F.lit(1),
        "earned": F.greatest(revenue, F.lit(0).cast(AMOUNT_TYPE)),
    }
    order_by = [revenue.desc(), "product_key"]
    ranked, totals = running_totals(products, order_by, measures, warehouse.scratch)
    total_revenue = F.lit(Decimal(totals["earned"])).cast(AMOUNT_TYPE)

    def is_within_cutoff(percent: int) -> Column:
        return (revenue > 0) & ((cum_revenue - revenue) * 100 < total_revenue * percent)

    abc_class = F.when(is_within_cutoff(a_percent), "A").when(
        is_within_cutoff(b_percent), "B"
    )
    summary = ranked.select(
        *("product_key", "revenue", "profit"),
        profit_margin(F.col("profit"), revenue).alias("margin_percent"),
        "position",
        F.when(revenue > 0, safe_divide(cum_revenue, total_revenue)).alias(
            "cumulative_share"
        ),
        abc_class.otherwise("C").alias("abc_class"),
    )
    return warehouse.publish("gold_product_abc", summary)


def gold_product_pairs(
    spark: SparkSession, source: str, database: str | None = None, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders, with confidence and lift."""
    warehouse = Warehouse(spark, source, database)
    baskets = build_order_baskets(warehouse)
    items = F.col("items")
    pair_orders = F.col("pair_orders")
    pairs = baskets.frequent_sets(min_orders, max_size=2).select(
        items[0].alias("product_a"),
        items[1].alias("product_b"),
        F.col("count").alias("pair_orders"),
    )
    for side in "ab":
        pairs = baskets.with_item_count(pairs, f"product_{side}", f"orders_{side}")
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    summary = pairs.select(
        *("product_a", "product_b", "pair_orders", "orders_a", "orders_b"),
        safe_divide(pair_orders, F.col("orders_a")).alias("confidence"),
        safe_divide(pair_orders.cast("double") * baskets.count, lift_denominator).alias(
            "lift"
        ),
    )
    return warehouse.publish("gold_product_pairs", summary)


def frequent_product_sets(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    min_orders: int = 5,
    min_support: float = 0.0005,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two to `max_size` products as candidates for bundles.

    An itemset must appear in at least `min_orders` orders and have a support (fraction of all
    orders) of at least `min_support`.
    """
    baskets = build_order_baskets(Warehouse(spark, source, database))
    min_support_count = math.ceil(Decimal(str(min_support)) * baskets.count)
    return baskets.frequent_sets(max(min_orders, min_support_count), max_size).select(
        F.col("items").alias("product_keys"),
        F.size("items").alias("set_size"),
        F.col("count").alias("order_count"),
        safe_divide(F.col("count"), F.lit(baskets.count)).alias("support"),
    )


def build_order_baskets(warehouse: Warehouse) -> Baskets:
    """Build a basket of purchased products for each order, excluding returns."""
    purchases = drop_null_keys(warehouse.facts(), ["order_number"]).where(
        F.col("order_quantity") > 0
    )
    return Baskets(purchases, "order_number", "product_key", warehouse.scratch)
