"""Identity resolution: find the customer keys that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import UNKNOWN_DATE, real_date
from starloom.functions.text import match_form
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup_join, with_group_minimum
from starloom.operators.relational import drop_null_keys
from starloom.sources.scratch import ScratchDir
from starloom.warehouse import Warehouse

KEY_COLUMN = "customer_key"


def customer_identity_clusters(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Write `customer_identities`, which maps each key to its cluster's minimum key and size.

    Keys are linked transitively by a shared email address, or a shared name and birth date.
    Matching ignores leading and trailing spaces and the case of ASCII letters.
    """
    warehouse = Warehouse(spark, source, database)
    clusters_df = identity_clusters(warehouse.raw.read("customers"), warehouse.scratch)
    return warehouse.publish("customer_identities", clusters_df, [KEY_COLUMN])


def customer_golden_records(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Write `customer_golden_records`, with one row per person merged from all their keys.

    Each column takes its value from the highest key where it is neither null nor empty, since later
    sign-ups are more current. Conflicts between rows with the same key resolve to the maximum value.
    """
    warehouse = Warehouse(spark, source, database)
    customers_df = warehouse.raw.read("customers")
    clusters_df = warehouse.scratch.hold(
        identity_clusters(customers_df, warehouse.scratch)
    )

    def pick_latest_non_empty(column: str) -> Column:
        is_non_empty = F.col(column).cast("string") != ""
        return F.max(F.when(is_non_empty, F.struct(KEY_COLUMN, column)))[column].alias(
            column
        )

    golden_df = (
        lookup_join(customers_df, clusters_df, KEY_COLUMN)
        .groupBy("master_key", "cluster_size")
        .agg(
            *[
                pick_latest_non_empty(column)
                for column in customers_df.columns
                if column != KEY_COLUMN
            ]
        )
    )
    return warehouse.publish("customer_golden_records", golden_df)


def identity_clusters(customers_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each distinct customer key with its `master_key` and `cluster_size`."""
    valid_df = drop_null_keys(customers_df, [KEY_COLUMN])
    components_df = connected_components(_build_match_edges(valid_df), scratch).toDF(
        KEY_COLUMN, "master_key"
    )
    sizes_df = components_df.groupBy("master_key").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clusters_df = (
        valid_df.select(KEY_COLUMN).distinct().join(components_df, KEY_COLUMN, "left")
    )
    clusters_df = clusters_df.withColumn(
        "master_key", F.coalesce("master_key", KEY_COLUMN)
    )
    return lookup_join(clusters_df, sizes_df, "master_key", "left").select(
        KEY_COLUMN,
        "master_key",
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def _build_match_edges(customers_df: DataFrame) -> DataFrame:
    """Link each key to the minimum key with the same match key, avoiding all-pairs edges."""
    first_name = match_form(F.col("first_name"))
    last_name = match_form(F.col("last_name"))
    birth_date = F.col("birth_date")
    has_birth_date = real_date(birth_date).isNotNull() & (
        birth_date != UNKNOWN_DATE.isoformat()
    )
    # The length prefix disambiguates first and last name. Any null part makes the match key null.
    person_key = F.concat(
        birth_date,
        F.length(first_name).cast("string"),
        F.lit(":"),
        first_name,
        last_name,
    )
    match_keys_df = customers_df.select(
        KEY_COLUMN,
        match_form(F.col("email_address")).alias("email"),
        F.when(has_birth_date, person_key).alias("person"),
    ).unpivot(KEY_COLUMN, ["email", "person"], "kind", "trait")
    edges_df = with_group_minimum(
        drop_null_keys(match_keys_df, ["trait"]), ["kind", "trait"], KEY_COLUMN, "least"
    )
    return edges_df.select(KEY_COLUMN, "least")
