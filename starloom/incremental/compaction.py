"""Compaction of change batches into their base tables, and of small files left by appends."""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.incremental.merge import (
    get_compacted_versions,
    get_version_index_table,
    collect_partition_values,
)
from starloom.incremental.monthly import open_fact_table
from starloom.operators.key_filter import having_keys
from starloom.operators.relational import drop_null_keys
from starloom.sources.changes import BATCH_COLUMN, DELETED_COLUMN, latest_changes
from starloom.sources.database import Database
from starloom.warehouse import FACT_TABLE

_SMALL_FILE_BYTES = 16 << 20

_REPORT_SCHEMA = "table_name string, folded_batches int, merged_folders int"


def compact_warehouse(
    spark: SparkSession, database: str, table: str | None = None, small_files: int = 20
) -> DataFrame:
    """Compact the change batches and small files of one table, or of all tables.

    Query results are unchanged, but there is nothing left to merge on read: reports scan the table
    in key order, as after a fresh build. Storage used by superseded rows and compacted batches is
    reclaimed. Row versions are preserved, so merges and streams can continue and stale messages
    that arrive late are still ignored. Only partitions with changes or with more than `small_files`
    small files are rewritten. Safe to interrupt at any point, but must not run concurrently with
    other writers to the database.
    """
    db = Database(spark, database)

    def compact_table(name: str) -> tuple[str, int, int]:
        return name, fold_changes(db, name), len(compact(db, name, small_files))

    # Compact the fact table first, since doing so also rewrites its summary table.
    table_names = [table] if table else db.tables()
    results = [compact_table(FACT_TABLE)] if FACT_TABLE in table_names else []
    results += run_concurrently(
        spark,
        *[partial(compact_table, name) for name in table_names if name != FACT_TABLE],
    )
    return spark.createDataFrame(sorted(results), _REPORT_SCHEMA)


def fold_changes(database: Database, table: str) -> int:
    """Compact change batches into the affected partitions and return the number of batches."""
    stored_df = database.resume(table)
    changes = database.changes(table)
    if not changes:
        return 0
    key = list(changes.layout.order_by)
    partition_column = database.layout(table).partition
    latest_df = latest_changes(changes.rows(), key)
    _update_version_index(database, table, latest_df, key)
    partitions, delete_only_partitions = None, []
    if partition_column:
        stored_keys_df = drop_null_keys(stored_df, key).select(partition_column, *key)
        old_partitions = collect_partition_values(
            having_keys(stored_keys_df, changes.rows().select(key)), partition_column
        )
        new_partitions = collect_partition_values(latest_df, partition_column)
        partitions = list({*old_partitions, *new_partitions})
        # The fact table is always written range-partitioned. Other tables may have appended rows.
        delete_only_partitions = [
            value
            for value in old_partitions
            if table == FACT_TABLE and value not in new_partitions
        ]
    with _preserve_summary(database, table, partitions):
        database.fold_changes(table, partitions, delete_only_partitions)
    return len(changes)


def compact(database: Database, table: str, small_files: int = 20) -> list:
    """Rewrite partitions with more than `small_files` small files and return their values.

    A sorted, unpartitioned table is treated as a single partition with the value None. The data is
    unchanged, even if interrupted. Must not run concurrently with other writers to the table.
    """
    stored_df = database.resume(table)
    layout = database.layout(table)
    can_be_rewritten = layout.partition or (
        layout.order_by and not database.changes(table)
    )
    if not can_be_rewritten or len(stored_df.inputFiles()) <= small_files:
        return []
    partition_expr = (
        F.col(layout.partition) if layout.partition else F.lit(None)
    ).alias("part")
    small_files_df = stored_df.where(F.col("_metadata.file_size") < _SMALL_FILE_BYTES)
    file_counts_df = small_files_df.groupBy(partition_expr).agg(
        F.count_distinct("_metadata.file_path").alias("files")
    )
    fragmented_partitions = collect_partition_values(
        file_counts_df.where(F.col("files") > small_files), "part"
    )
    if fragmented_partitions and layout.partition:
        with _preserve_summary(database, table, fragmented_partitions):
            fragmented_df = stored_df.where(
                F.col(layout.partition).isin(fragmented_partitions)
            )
            database.rewrite_partitions(
                table,
                fragmented_partitions,
                layout.in_ranges(fragmented_df),
                ranged=True,
            )
    elif fragmented_partitions:
        database.replace(table, stored_df, layout.order_by, extras=layout.extras)
    return sorted(fragmented_partitions)


def _update_version_index(
    database: Database, table: str, latest_df: DataFrame, key: list[str]
) -> None:
    """Upsert the changes' versions into the table's version index, if it needs one for key lookups.

    The index is written before the table. In between, it only duplicates the change batches.
    """
    visible_columns = [field.name for field in database.layout(table).shown]
    version_columns = [
        name
        for name in latest_df.columns
        if name not in (*visible_columns, BATCH_COLUMN, DELETED_COLUMN)
    ]
    if not version_columns or not (
        index_table := get_version_index_table(database, table, key)
    ):
        return
    versions_df = latest_df.select(*key, *version_columns)
    if (
        compacted_df := get_compacted_versions(database, table, key, version_columns)
    ) is not None:
        versions_df = compacted_df.join(versions_df, key, "left_anti").unionByName(
            versions_df
        )
    database.replace(index_table, versions_df, key)


def _preserve_summary(
    database: Database, table: str, partitions: list
) -> AbstractContextManager:
    return (
        open_fact_table(database).rewriting(partitions)
        if table == FACT_TABLE
        else nullcontext()
    )
