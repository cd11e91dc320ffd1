"""Dry run of the feed merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_key
from starloom.functions.money import AMOUNT_TYPE
from starloom.incremental.order_lines import MONTH_COLUMN, OrderLineTable
from starloom.operators.relational import union_shards
from starloom.sources.schemas import LINE_KEY
from starloom.warehouse import FACT_TABLE, Warehouse


def feed_merge_preview(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Return the monthly line counts a feed merge would add and remove, and the change in sales.

    Shows which months the feed would restate, including closed ones. No tables are modified.
    """
    warehouse = Warehouse(spark, source, database)
    facts_df = warehouse.model(FACT_TABLE)
    feed_df = warehouse.date_forms.apply(warehouse.raw.read("sales_feed"))
    changes_df, _ = OrderLineTable(warehouse.database, FACT_TABLE).pending(
        feed_df, warehouse.scratch
    )
    dfs_by_change_type = {
        "added": changes_df,
        "removed": facts_df.join(changes_df, list(LINE_KEY), "left_semi"),
    }
    diff_df = union_shards(
        {
            change_type: df.select("date_key", "sales_amount")
            for change_type, df in dfs_by_change_type.items()
        },
        "side",
    )
    is_added = F.col("side") == "added"
    sales = F.col("sales_amount")
    return diff_df.groupBy(month_key(F.col("date_key")).alias(MONTH_COLUMN)).agg(
        F.count_if(is_added).alias("lines_added"),
        F.count_if(~is_added).alias("lines_removed"),
        F.sum(F.when(is_added, sales).otherwise(0 - sales))
        .cast(AMOUNT_TYPE)
        .alias("sales_change"),
    )
