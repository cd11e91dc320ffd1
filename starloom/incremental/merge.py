"""Key lookups and upserts on stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.key_filter import having_keys
from starloom.sources.changes import latest_changes
from starloom.sources.database import Database

# Maximum number of values pushed down to the Parquet reader as an IN list.
_MAX_IN_LIST_VALUES = 1_000


def filter_by_keys(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the stored rows that match a row of `keys_df`, which should be materialised.

    The table should be sorted by the first column of `keys_df`. That column's values are pushed
    down as an IN list, or as a min/max range if there are many, so the scan can skip row groups.
    """
    leading_key = F.col(keys_df.columns[0])
    values = [
        row[0]
        for row in keys_df.select(leading_key)
        .distinct()
        .limit(_MAX_IN_LIST_VALUES + 1)
        .collect()
    ]
    if len(values) <= _MAX_IN_LIST_VALUES:
        pushdown_filter = leading_key.isin(values)
    else:
        pushdown_filter = leading_key.between(
            *keys_df.agg(F.min(leading_key), F.max(leading_key)).first()
        )
    return having_keys(stored_df.where(pushdown_filter), keys_df)


def get_latest_changes(
    database: Database, table: str, keys_df: DataFrame
) -> DataFrame | None:
    """Return the latest change for each matching key, or None if the table has no changes."""
    changes = database.changes(table)
    return (
        latest_changes(filter_by_keys(changes.rows(), keys_df), keys_df.columns)
        if changes
        else None
    )


def get_compacted_versions(
    database: Database, table: str, key: Sequence[str], version_columns: Sequence[str]
) -> DataFrame | None:
    """Return the key and version of each change compacted into the table, sorted by key.

    Returns None if there have been none since the table was built. If the table is not sorted by
    `key`, they are read from its version index.
    """
    if (
        not database.has(table)
        or version_columns[0] not in database.layout(table).extras
    ):
        return None
    base_df = database.unchanged(get_version_index_table(database, table, key) or table)
    return base_df.where(F.isnotnull(version_columns[0])).select(*key, *version_columns)


def get_version_index_table(
    database: Database, table: str, key: Sequence[str]
) -> str | None:
    """Return the name of the table's version index, or None if it is already in `key` order."""
    is_in_key_order = database.layout(table).order_by[: len(key)] in ((), tuple(key))
    return None if is_in_key_order else f"{table}_versions"


def filter_newer_than_stored(
    df: DataFrame,
    stored_df: DataFrame,
    key: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Return the rows whose version is higher than every stored version for their key.

    A stored row with a null version, such as one from an initial load, is superseded by any row.
    This filter makes duplicate and out-of-order changes safe to apply.
    """
    versions_df = stored_df.where(F.isnotnull(version_columns[0])).select(
        *[F.col(name).alias(f"_stored_{name}") for name in (*key, *version_columns)]
    )
    key_conditions = [F.col(name) == F.col(f"_stored_{name}") for name in key]
    stored_version = F.struct(
        *[F.col(f"_stored_{name}").alias(name) for name in version_columns]
    )
    return df.join(
        versions_df,
        [*key_conditions, stored_version >= F.struct(*version_columns)],
        "left_anti",
    )


def collect_partition_values(df: DataFrame, column: str) -> list:
    """Collect a partition column's distinct values, bounded by the table's partition count."""
    return [row[0] for row in df.select(column).distinct().collect()]


def upsert_rows(
    database: Database,
    table: str,
    stored_df: DataFrame,
    keys_df: DataFrame,
    new_df: DataFrame,
    partitions: Sequence[int | str] | None = None,
) -> None:
    """Delete the table's rows that match `keys_df` and insert `new_df`.

    `stored_df` is the table as returned by `Database.resume`. Only the affected partitions are
    rewritten. If `partitions` is not given, they are found by scanning just the key columns.
    `keys_df` should be materialised: it is read several times, and a plain scan lets Spark split a
    skewed join.
    """
    partition_column = database.layout(table).partition
    if partitions is None:
        replaced_df = stored_df.join(keys_df, keys_df.columns, "left_semi")
        partitions = collect_partition_values(
            replaced_df.select(partition_column).union(new_df.select(partition_column)),
            partition_column,
        )
    if database.has_any_partition(table, partitions):
        retained_df = stored_df.where(F.col(partition_column).isin(partitions)).join(
            keys_df, keys_df.columns, "left_anti"
        )
        database.rewrite_partitions(table, partitions, retained_df.unionByName(new_df))
    elif partitions:
        # All partitions are new, so an interruption loses no data and a retry replaces partial writes.
        database.append(table, new_df)
