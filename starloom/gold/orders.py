"""Order-level aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import AMOUNT_TYPE
from starloom.operators.relational import drop_null_keys
from starloom.warehouse import Warehouse

_SUM_COLUMNS = (
    "sales_amount",
    "discount_amount",
    "tax_amount",
    "freight",
    "profit_amount",
)


def gold_order_summary(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Summarize each order with its date, customer, line count, units, amounts and total due."""
    warehouse = Warehouse(spark, source, database)
    orders = (
        drop_null_keys(warehouse.facts(), ["order_number"])
        .groupBy("order_number")
        .agg(
            F.min("order_day").alias("order_day"),
            F.min("customer_key").alias("customer_key"),
            F.count("*").alias("line_count"),
            F.count_distinct("product_key").alias("product_count"),
            F.sum("order_quantity").alias("units"),
            *[F.sum(name).cast(AMOUNT_TYPE).alias(name) for name in _SUM_COLUMNS],
        )
    )
    total = F.expr("sales_amount - discount_amount + tax_amount + freight")
    summary = orders.withColumn("order_total", total.cast(AMOUNT_TYPE))
    return warehouse.database.replace("gold_order_summary", summary)
