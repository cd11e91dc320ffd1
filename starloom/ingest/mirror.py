"""Incrementally sync a raw database with a folder of exports, loading only changed files.

Three state tables are stored in `_mirror`, alongside the raw tables:

- `files`: every file as of the last completed run, with its digest, outcome and type statistics;
- `texts`: the staged string fields of their records. A new file can change a column's inferred
  type, and the other files' rows are then recast from here without reloading those files;
- `unsettled`: a write-ahead log of what a run is about to replace. It is written first and cleared
  last, so the next run redoes all the work of an interrupted one, even if the folder has changed.

Each table's files are grouped into size-bounded partitions, numbered by `lot`. Replacing a file's
rows rewrites only its partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.ingest.digests import file_digests
from starloom.ingest.exports import LOADED, CsvDataset, get_file_outcomes
from starloom.ingest.inference import TableSchema, table_schemas
from starloom.ingest.lines import CsvFolder
from starloom.ingest.load import (
    log_outcomes,
    write_tables_concurrently,
    resolve_table_names,
    verify_row_count,
    mark_failed_files,
)
from starloom.ingest.texts import (
    parse_once,
    table_id,
    to_typed_rows,
    unique_column_name,
)
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import running_totals
from starloom.sources.database import Database, encode_identifier
from starloom.sources.raw import LOT_COLUMN, empty_table
from starloom.sources.scratch import ScratchDir

ADDED = "added"
CHANGED = "changed"
REMOVED = "removed"
UNCHANGED = "unchanged"

FILES = "files"
TEXTS = "texts"
UNSETTLED = "unsettled"

# Metadata file of each synced raw table: the name and columns it was written with.
_SCHEMA_FILE = "_mirrored.json"
# Metadata file of the `files` table that lists the synced tables.
_TABLES_FILE = "_tables.json"

_FILE_IDENTITY_SCHEMA = {
    "file_path": "string",
    "size": "bigint",
    "modified_ns": "bigint",
    "digest": "string",
}
_FILE_LOCATION_SCHEMA = {"file_path": "string", "table_name": "string", "lot": "int"}


@dataclass(frozen=True)
class SyncResult:
    """The changes a sync run made to the raw tables.

    `files` describes all current files. `lots` holds the rewritten partitions by stored table name,
    and `failures` holds the error for each table that could not be written.
    """

    files: DataFrame
    lots: Mapping[str, set[int]]
    failures: Mapping[str, str]


class FolderSync:
    """Sync a folder incrementally: call `compare`, then `update` if `is_behind`, then `settle`."""

    def __init__(self, folder: CsvFolder, database: Database, lot_bytes: int):
        self.spark = folder.spark
        self.folder = folder
        self.raw = database
        self.lot_bytes = lot_bytes
        self.own = Database(self.spark, database.folder / "_mirror")

    def tables(self) -> set[str]:
        """Return the raw tables that contain rows synced from the folder."""
        return {
            table for table in self.raw.tables() if self.raw.note(table, _SCHEMA_FILE)
        }

    def compare(self, scratch: ScratchDir, trust_times: bool = False) -> DataFrame:
        """Return every file from this run or the last, with its `digest` and `change` type.

        With `trust_times`, files whose size and modification time are unchanged are not read.
        """
        previous_files = self._stored(FILES, _FILE_IDENTITY_SCHEMA)
        previous_files = previous_files.select(
            "file_path", F.struct(*previous_files.columns[1:]).alias("known")
        )
        listing = self.folder.listing()
        metadata_matches = F.expr(
            "size = known.size AND modified_ns = known.modified_ns"
        )
        can_reuse_digest = F.coalesce(
            metadata_matches & F.lit(trust_times), F.lit(False)
        )
        files_to_hash = listing
        if trust_times:
            files_to_hash = scratch.hold(
                listing.join(previous_files, "file_path", "left").where(
                    ~can_reuse_digest
                )
            )
        digest = F.when(can_reuse_digest, F.col("known.digest")).when(
            F.col("size") == 0, ""
        )
        change_type = (
            F.when(F.isnull("known"), ADDED)
            .when(F.isnull("file_id"), REMOVED)
            .when(F.col("digest").eqNullSafe(F.col("known.digest")), UNCHANGED)
            .otherwise(CHANGED)
        )
        comparison = (
            listing.join(file_digests(self.folder, files_to_hash), "file_path", "left")
            .join(previous_files, "file_path", "full")
            .withColumn("digest", digest.otherwise(F.col("digest")))
        )
        mtime_changed = ~F.col("modified_ns").eqNullSafe(F.col("known.modified_ns"))
        change_cols = change_type.alias("change"), mtime_changed.alias("is_touched")
        return scratch.hold(comparison.select(*_FILE_IDENTITY_SCHEMA, *change_cols))

    def is_behind(self, changes: DataFrame) -> bool:
        """Return whether files changed, a run was interrupted, or another job replaced a table."""
        is_consistent = self.own.has(FILES) and self.own.note(
            FILES, _TABLES_FILE
        ) == sorted(self.tables())
        return not is_consistent or not self._affected(changes).isEmpty()

    def update(self, changes: DataFrame, scratch: ScratchDir) -> SyncResult:
        """Load added and changed files, and delete the old rows of changed and removed files."""
        affected_paths = scratch.hold(self._affected(changes))
        files_to_load = changes.where(F.col("change") != REMOVED).join(
            affected_paths, "file_path", "left_semi"
        )
        filtered_folder = CsvFolder(
            self.spark, self.folder.root.path, self.folder.prefix, files_to_load
        )
        parsed, staged_records = parse_once(
            CsvDataset.locate(filtered_folder, scratch), scratch
        )
        parsed = parsed.drop("file_id", "offset", "cuts", "body", "header")
        previous_files = self._stored(FILES, {**dict(parsed.dtypes), "lot": "int"})
        unchanged_files = previous_files.join(affected_paths, "file_path", "left_anti")
        incoming_files = self._with_lots(parsed, unchanged_files, scratch)
        files = scratch.hold(unchanged_files.unionByName(incoming_files))

        schemas = table_schemas(files)
        stored_names = resolve_table_names(schemas)
        tables_to_rebuild = [
            t
            for t in schemas
            if self.raw.note(stored_names[t], _SCHEMA_FILE)
            != _serialize_schema(schemas[t])
        ]
        file_locations = previous_files.select(*_FILE_LOCATION_SCHEMA).union(
            files.select(*_FILE_LOCATION_SCHEMA)
        )
        self._note_unsettled(file_locations, affected_paths, tables_to_rebuild)
        pending_partitions = self._store_texts(
            staged_records,
            files.join(affected_paths, "file_path", "left_semi"),
            affected_paths,
        )

        def write_table(table: str) -> None:
            partitions_to_write = (
                None if table in tables_to_rebuild else pending_partitions[table]
            )
            self._store_table(
                stored_names[table], schemas[table], files, partitions_to_write
            )

        failures = write_tables_concurrently(
            self.spark, pending_partitions.keys() & schemas.keys(), write_table
        )
        partitions_by_stored_name = defaultdict(set)
        for table, partition_ids in pending_partitions.items():
            partitions_by_stored_name[
                stored_names.get(table, encode_identifier(table))
            ] |= partition_ids
        orphaned_tables = self.tables() - set(stored_names.values())
        run_concurrently(
            self.spark, *[partial(self._empty, table) for table in orphaned_tables]
        )
        return SyncResult(
            mark_failed_files(files, failures),
            dict(partitions_by_stored_name),
            failures,
        )

    def settle(
        self, files: DataFrame, changes: DataFrame, failed_tables: Collection[str] = ()
    ) -> None:
        """Commit `files` as the baseline for the next run, which will retry `failed_tables`."""
        fingerprints = changes.select(*_FILE_IDENTITY_SCHEMA)
        manifest = files.drop(*fingerprints.columns[1:]).join(fingerprints, "file_path")
        files = self.own.replace(
            FILES, manifest, notes={_TABLES_FILE: sorted(self.tables())}
        )
        retry_entries = self._stored(UNSETTLED, _FILE_LOCATION_SCHEMA).where(
            F.col("table_name").isin(*failed_tables)
        )
        log_outcomes(self.raw.reports.replace("load_report", get_file_outcomes(files)))
        self.own.replace(UNSETTLED, retry_entries)

    def _stored(self, table: str, columns: Mapping[str, str]) -> DataFrame:
        if self.own.has(table):
            return self.own.resume(table).select(*columns)
        return empty_table(self.spark, columns)

    def _affected(self, changes: DataFrame) -> DataFrame:
        """Return the paths of files whose stored rows may be stale."""
        pending_paths = (
            self._stored(UNSETTLED, _FILE_LOCATION_SCHEMA).select("file_path").dropna()
        )
        changed_paths = changes.where(F.col("change") != UNCHANGED).select("file_path")
        return changed_paths.union(pending_paths).distinct()

    def _with_lots(
        self, parsed: DataFrame, unchanged_files: DataFrame, scratch: ScratchDir
    ) -> DataFrame:
        """Assign each loaded file a partition (`lot`), filling its table's last partition first."""
        assigned_files = unchanged_files.where("lot IS NOT NULL")
        partition_sizes = assigned_files.groupBy("table_name", "lot").agg(
            F.sum("size").alias("fill")
        )
        end_offset = F.col("lot").cast("long") * self.lot_bytes + F.least(
            "fill", F.lit(self.lot_bytes)
        )
        table_ends = partition_sizes.groupBy("table_name").agg(
            F.max(end_offset).alias("end")
        )
        is_loaded = F.col("status") == LOADED
        loaded_size = F.when(is_loaded, F.col("size")).otherwise(0)
        with_totals, _ = running_totals(
            parsed, ["table_name", "file_path"], {"total": loaded_size}, scratch
        )
        with_offsets = with_totals.withColumn("start", F.col("total") - loaded_size)
        table_starts = with_offsets.groupBy("table_name").agg(
            F.min("start").alias("first")
        )
        table_shifts = table_starts.join(table_ends, "table_name", "left").selectExpr(
            "table_name", "coalesce(end, 0) - first AS shift"
        )
        partition_id = F.when(
            is_loaded, F.expr(f"int((start + shift) DIV {self.lot_bytes})")
        )
        with_shifts = lookup_join(
            with_offsets, scratch.hold(table_shifts), "table_name"
        )
        return with_shifts.select(*parsed.columns, partition_id.alias("lot"))

    def _note_unsettled(
        self,
        file_locations: DataFrame,
        affected_paths: DataFrame,
        tables_to_rebuild: list[str],
    ) -> None:
        """Mark as pending the affected files' old and new partitions, and all of a rebuilt table's."""
        null_path = F.lit(None).cast("string")
        rebuild_entries = file_locations.where(
            F.col("table_name").isin(tables_to_rebuild)
        ).withColumn("file_path", null_path)
        entries = (
            file_locations.join(affected_paths, "file_path", "left_semi")
            .union(rebuild_entries)
            .distinct()
        )
        (self.own.append if self.own.has(UNSETTLED) else self.own.replace)(
            UNSETTLED, entries
        )

    def _store_texts(
        self,
        staged_records: DataFrame,
        incoming_files: DataFrame,
        affected_paths: DataFrame,
    ) -> dict[str, set[int]]:
        """Replace the affected files' staged records, and return the pending partitions by table."""
        pending = self.own.read(UNSETTLED).where("lot IS NOT NULL")
        # Collects one row per partition to be written.
        entries = (
            pending.groupBy("table_name", "lot", _staging_partition())
            .agg(F.count("file_path"))
            .collect()
        )
        new_records = lookup_join(
            staged_records,
            incoming_files.select("file_path", "lot", _staging_partition()),
            "file_path",
        )
        if self.own.has(TEXTS):
            staging_partitions = [
                partition for _, _, partition, file_count in entries if file_count
            ]
            existing_records = self.own.resume(TEXTS).where(
                F.col("shelf").isin(staging_partitions)
            )
            merged_records = lookup_join(
                existing_records, affected_paths, "file_path", "left_anti"
            ).unionByName(new_records)
            self.own.rewrite_partitions(
                TEXTS, staging_partitions, merged_records, ranged=True
            )
        else:
            self.own.replace(TEXTS, new_records, partition="shelf", ranged=True)
        pending_partitions = defaultdict(set)
        for table, partition_id, _, _ in entries:
            pending_partitions[table].add(partition_id)
        return dict(pending_partitions)

    def _store_table(
        self,
        name: str,
        schema: TableSchema,
        files: DataFrame,
        partition_ids: Collection[int] | None,
    ) -> None:
        """Cast and write the given partitions (all if None), then verify the row count."""
        partition_col = unique_column_name(LOT_COLUMN, schema)
        staged_records = self.own.read(TEXTS)
        table_files = files.where(
            (F.col("table_name") == schema.table_name) & (F.col("status") == LOADED)
        )
        partition_filter = F.substring_index("shelf", "_", 1) == F.hex(
            table_id(F.lit(schema.table_name))
        )
        if partition_ids is not None:
            partition_filter &= F.substring_index("shelf", "_", -1).isin(
                *map(str, partition_ids)
            )
            table_files = table_files.where(F.col("lot").isin(*partition_ids))
        typed_df = to_typed_rows(
            staged_records.where(partition_filter),
            table_files,
            schema,
            F.col("lot").alias(partition_col),
        )
        if partition_ids is None:
            metadata = {_SCHEMA_FILE: _serialize_schema(schema)}
            written_df = self.raw.replace(
                name, typed_df, (), partition_col, True, [partition_col], metadata
            )
        else:
            self.raw.rewrite_partitions(name, partition_ids, typed_df, ranged=True)
            written_df = self.raw.unchanged(name).where(
                F.col(partition_col).isin(*partition_ids)
            )
        verify_row_count(
            name,
            written_df.count(),
            table_files.agg(F.sum("kept_rows")).first()[0] or 0,
        )

    def _empty(self, table: str) -> None:
        """Truncate a table that has no source files left, preserving its schema."""
        self.raw.replace(table, self.raw.read(table).limit(0))


def _staging_partition() -> Column:
    """Build the staging table's partition key from the table ID and `lot`."""
    return F.concat_ws("_", F.hex(table_id()), "lot").alias("shelf")


def _serialize_schema(schema: TableSchema) -> list:
    return [
        schema.table_name,
        [[spellings[0], data_type] for spellings, data_type in schema.columns],
    ]
