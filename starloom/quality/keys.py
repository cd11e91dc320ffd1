"""Data quality jobs for keys: not-null, uniqueness and referential integrity checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.dates import date_key_from_string
from starloom.functions.keys import all_not_null
from starloom.functions.text import matching_labels
from starloom.models.facts import SALES_KEY_COLUMNS, accepted_lines
from starloom.operators.joins import lookup_join
from starloom.operators.relational import drop_null_keys, union_all, union_shards
from starloom.quality.checks import declare, run_checks
from starloom.quality.declared import KEY_CHECKS
from starloom.sources.schemas import LINE_KEY, RAW_TABLES, SALES_COLUMNS, SALES_TABLES
from starloom.sources.scratch import ScratchDir
from starloom.warehouse import Warehouse

# The natural key of each raw table, excluding the sales tables.
NATURAL_KEYS = {
    table: next(iter(columns))
    for table, columns in RAW_TABLES.items()
    if table not in SALES_TABLES
}

# Child table -> {foreign key column: referenced raw table}.
RELATIONSHIPS = {
    "fact_sales": {
        "product_key": "products",
        "customer_key": "customers",
        "territory_key": "territories",
        "order_date": "calendar",
    },
    "products": {"product_subcategory_key": "product_subcategories"},
    "product_subcategories": {"product_category_key": "product_categories"},
}


def check_report(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    checks: Mapping[str, Mapping[str, Sequence[str]]] = KEY_CHECKS,
) -> DataFrame:
    """Run the declared checks on the star schema and report the failures for each check."""
    return run_checks(spark, Warehouse(spark, source, database).model, declare(checks))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate natural keys in the raw tables, with total and distinct row counts.

    A `variant_count` of 1 means the rows are exact duplicates. The yearly tables are checked
    together as `sales`.
    """
    warehouse = Warehouse(spark, source)
    inputs = {
        table: (warehouse.raw.read(table), [key]) for table, key in NATURAL_KEYS.items()
    }
    inputs["sales"] = (warehouse.raw.sales().select(*SALES_COLUMNS), LINE_KEY)
    tasks = [
        partial(repeated_keys, *args, warehouse.scratch) for args in inputs.values()
    ]
    return union_shards(
        dict(zip(inputs, run_concurrently(spark, *tasks))), "table_name"
    ).select("table_name", "key_value", "row_count", "variant_count")


def repeated_keys(
    rows: DataFrame, key: Sequence[str], scratch: ScratchDir
) -> DataFrame:
    """Return the keys that occur in more than one row.

    Candidates are found from key hashes alone, and only their rows are compared in full. Grouping
    by all columns first spreads a hot key across partitions by row content.
    """
    hashed_df = drop_null_keys(rows, key).withColumn("_key", F.xxhash64(*key))
    duplicate_hashes_df = scratch.hold(
        hashed_df.groupBy("_key").count().where("count > 1").select("_key")
    )
    variants_df = (
        lookup_join(hashed_df, duplicate_hashes_df, "_key", "left_semi")
        .groupBy(*rows.columns)
        .count()
    )
    counts_df = variants_df.groupBy(*key).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("variant_count")
    )
    return counts_df.where(F.col("row_count") > 1).select(
        F.concat_ws("/", *key).alias("key_value"), "row_count", "variant_count"
    )


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Return facts with a null territory, order number or line number, listing the null columns."""
    required_columns = ["order_line_item", "order_number", "territory_key"]
    lines_df = (
        Warehouse(spark, source).raw.sales().where(~all_not_null(required_columns))
    )
    return accepted_lines(lines_df).select(
        "source_table",
        date_key_from_string(F.col("order_date")).alias("date_key"),
        *(
            "order_number",
            "order_line_item",
            "product_key",
            "customer_key",
            "territory_key",
        ),
        matching_labels({name: F.isnull(name) for name in required_columns}).alias(
            "null_columns"
        ),
        (~all_not_null(SALES_KEY_COLUMNS)).alias("sales_key_missing"),
    )


def check_relationships(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Return orphaned foreign key values, with the row count for each.

    Each child table is scanned once and aggregated by value before the anti join to the parent keys.
    """
    warehouse = Warehouse(spark, source, database)
    child_dfs, parent_dfs = [], []
    for child, foreign_keys in RELATIONSHIPS.items():
        child_df = (
            warehouse.facts() if child == "fact_sales" else warehouse.raw.read(child)
        )
        string_keys_df = child_df.select(
            [F.col(name).cast("string") for name in foreign_keys]
        )
        unpivoted_df = string_keys_df.unpivot(
            [], list(foreign_keys), "child_column", "orphan_value"
        )
        child_dfs.append(unpivoted_df.select(F.lit(child).alias("child_table"), "*"))
        parent_dfs += [
            warehouse.raw.read(parent).select(
                F.lit(child).alias("child_table"),
                F.lit(name).alias("child_column"),
                F.col(NATURAL_KEYS[parent]).cast("string").alias("orphan_value"),
            )
            for name, parent in foreign_keys.items()
        ]
    join_keys = ["child_table", "child_column", "orphan_value"]
    grouped = drop_null_keys(union_all(child_dfs), ["orphan_value"]).groupBy(*join_keys)
    return grouped.agg(F.count("*").alias("row_count")).join(
        union_all(parent_dfs).distinct(), join_keys, "left_anti"
    )
