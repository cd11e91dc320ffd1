"""Customer dimension jobs: SCD type 1 and type 2 updates, and late-arriving customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import UNKNOWN
from starloom.incremental.history import KEY_COLUMN, TRACKED_COLUMNS, CustomerHistory
from starloom.incremental.merge import (
    get_latest_changes,
    get_compacted_versions,
    filter_newer_than_stored,
    filter_by_keys,
)
from starloom.models.dimensions import customer_dimension
from starloom.operators.joins import as_of_join
from starloom.operators.key_filter import having_keys
from starloom.operators.relational import latest_per_key, lowest_per_key, drop_null_keys
from starloom.operators.star import LINE_COUNT
from starloom.sources.raw import conform_to_schema
from starloom.sources.schemas import CUSTOMER_COLUMNS
from starloom.sources.scratch import ScratchDir
from starloom.warehouse import YEAR_END, Warehouse

DIMENSION_TABLE = "dim_customer"
HISTORY_TABLE = "dim_customer_history"

# A customer's latest update is chosen by effective time, with ties broken by arrival order.
VERSION_ORDER_COLUMNS = ("changed_at", "update_id")

# Deduplication of a customer's initial rows keeps the one that sorts lowest by these columns.
_DIMENSION_ATTRIBUTES = (*TRACKED_COLUMNS, "email_address")


def dim_customer_upsert(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    run_time: datetime = YEAR_END,
) -> DataFrame:
    """Upsert updates into `dim_customer`, keeping one current row per customer (SCD type 1).

    Returns the most frequently changing attributes and the update they came from.
    """
    warehouse = Warehouse(spark, source, database, run_time)
    upsert_customers(warehouse, warehouse.raw.read("customer_updates"))
    current_df = warehouse.database.read(DIMENSION_TABLE, extras=True)
    return drop_null_keys(current_df, [KEY_COLUMN]).select(
        KEY_COLUMN, *_DIMENSION_ATTRIBUTES, *VERSION_ORDER_COLUMNS
    )


def upsert_customers(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert one row per updated customer. Reapplying the same updates is a no-op.

    The first upsert after a build also deduplicates the dimension by customer key.
    """
    db = warehouse.database
    if not db.has(DIMENSION_TABLE):
        warehouse.store(DIMENSION_TABLE)
    with ScratchDir(warehouse.spark) as scratch:
        latest_df = scratch.hold(
            latest_per_key(
                drop_null_keys(updates, [KEY_COLUMN]),
                [KEY_COLUMN],
                VERSION_ORDER_COLUMNS,
            )
        )
        keys_df = latest_df.select(KEY_COLUMN)
        if (
            prior_changes_df := get_latest_changes(db, DIMENSION_TABLE, keys_df)
        ) is not None:
            latest_df = filter_newer_than_stored(
                latest_df, prior_changes_df, [KEY_COLUMN], VERSION_ORDER_COLUMNS
            )
        if (
            compacted_df := get_compacted_versions(
                db, DIMENSION_TABLE, [KEY_COLUMN], VERSION_ORDER_COLUMNS
            )
        ) is not None:
            latest_df = filter_newer_than_stored(
                latest_df,
                filter_by_keys(compacted_df, keys_df),
                [KEY_COLUMN],
                VERSION_ORDER_COLUMNS,
            )
        normalised_df = warehouse.date_forms.apply(latest_df)
        changes_df = customer_dimension(
            normalised_df, warehouse.run_time, keep=VERSION_ORDER_COLUMNS
        )
        if is_first_upsert := prior_changes_df is None and compacted_df is None:
            dimension_df = drop_null_keys(db.read(DIMENSION_TABLE), [KEY_COLUMN])
            duplicate_keys_df = (
                dimension_df.groupBy(KEY_COLUMN)
                .count()
                .where("count > 1")
                .join(latest_df, KEY_COLUMN, "left_anti")
            )
            # Materialise the keys so they are known to be small, which avoids shuffling the dimension.
            duplicates_df = having_keys(
                dimension_df, scratch.hold(duplicate_keys_df.select(KEY_COLUMN))
            )
            deduplicated_df = lowest_per_key(
                duplicates_df, [KEY_COLUMN], _DIMENSION_ATTRIBUTES
            )
            changes_df = changes_df.unionByName(
                deduplicated_df, allowMissingColumns=True
            )
        changes_df = scratch.hold(changes_df)
        if is_first_upsert or not changes_df.isEmpty():
            db.upsert(DIMENSION_TABLE, changes_df, [KEY_COLUMN])


def dim_customer_scd2(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Maintain SCD type 2 history of each customer's city, marital status and occupation.

    Versions are stored in `dim_customer_history`, with `valid_to` exclusive. A late-arriving change
    splits the validity interval that it falls into.
    """
    warehouse = Warehouse(spark, source, database)
    history = CustomerHistory(warehouse.database, HISTORY_TABLE)
    history.start_from(warehouse.raw.read("customers"))
    history.apply(warehouse.raw.read("customer_updates"))
    return history.read().drop("update_id")


def sales_as_of_customer(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Return yearly sales by the customer's city as of the start of the order day."""
    warehouse = Warehouse(spark, source, database)
    daily_sales_df = warehouse.star().summarise(
        [KEY_COLUMN, "order_day"],
        {"line_count": LINE_COUNT, "total_sales": "sales_amount"},
    )
    # A change made after midnight takes effect from the next day's orders.
    changed_day = F.col("changed_at").cast("date")
    at_midnight = F.col("changed_at") == changed_day.cast("timestamp_ntz")
    effective_day = F.when(at_midnight, changed_day).otherwise(
        F.date_add(changed_day, 1)
    )
    updates_df = warehouse.raw.read("customer_updates").withColumn(
        "order_day", effective_day
    )
    city_updates_df = latest_per_key(
        updates_df.select(KEY_COLUMN, "order_day", "city", *VERSION_ORDER_COLUMNS),
        [KEY_COLUMN, "order_day"],
        VERSION_ORDER_COLUMNS,
    )
    initial_cities_df = (
        warehouse.raw.read("customers")
        .groupBy(KEY_COLUMN)
        .agg(F.min("city").alias("city"))
    )
    city_history_df = city_updates_df.drop(*VERSION_ORDER_COLUMNS).unionByName(
        initial_cities_df, allowMissingColumns=True
    )
    return (
        as_of_join(
            daily_sales_df,
            drop_null_keys(city_history_df, [KEY_COLUMN]),
            KEY_COLUMN,
            "order_day",
        )
        .groupBy(F.year("order_day").alias("year"), "city")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count_distinct(KEY_COLUMN).alias("customer_count"),
            F.sum("total_sales").alias("total_sales"),
        )
    )


def inferred_customers(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    run_time: datetime = YEAR_END,
) -> DataFrame:
    """Insert placeholders (inferred members) into `dim_customer` for buyers with no customer record.

    Returns those buyers with the sales that an inner join would have dropped. `resolved_at` is the
    effective time of the customer's first update.
    """
    warehouse = Warehouse(spark, source, database, run_time)
    db, raw = warehouse.database, warehouse.raw
    if not db.has("dim_customer"):
        warehouse.store("dim_customer")

    def exclude_customers(df: DataFrame, customers_df: DataFrame) -> DataFrame:
        return df.join(
            customers_df.select(KEY_COLUMN).distinct(), KEY_COLUMN, "left_anti"
        )

    buyers_df = (
        warehouse.facts()
        .groupBy(KEY_COLUMN)
        .agg(
            F.min("order_day").alias("first_order_date"),
            F.count("*").alias("line_count"),
            F.sum("sales_amount").alias("total_sales"),
        )
    )
    unmatched_df = warehouse.scratch.hold(
        exclude_customers(buyers_df, raw.read("customers"))
    )
    missing_keys_df = exclude_customers(
        unmatched_df.select(KEY_COLUMN), db.read("dim_customer")
    )
    placeholders_df = customer_dimension(
        conform_to_schema(missing_keys_df, CUSTOMER_COLUMNS), run_time
    )
    db.append("dim_customer", placeholders_df.withColumn("full_name", F.lit(UNKNOWN)))

    updates_df = raw.read("customer_updates")
    resolved_df = updates_df.groupBy(KEY_COLUMN).agg(
        F.min("changed_at").alias("resolved_at")
    )
    return unmatched_df.join(resolved_df, KEY_COLUMN, "left").select(
        KEY_COLUMN,
        F.lit(UNKNOWN).alias("full_name"),
        *("first_order_date", "line_count", "total_sales", "resolved_at"),
    )
