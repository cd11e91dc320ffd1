"""Databases of Parquet tables, with writes that can be retried after an interruption."""

from __future__ import annotations

import re
import secrets
from collections.abc import Collection, Mapping, Sequence
from contextlib import nullcontext
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.concurrency import run_concurrently
from starloom.operators.key_filter import split_by_keys
from starloom.sources.changes import (
    BATCH_COLUMN,
    DELETED_COLUMN,
    CHANGES_FOLDER,
    ChangeLog,
)
from starloom.sources.filesystem import Folder, OwnedFolder
from starloom.sources.layout import (
    TableLayout,
    quoted,
    read_metadata_file,
    write_metadata_file,
)
from starloom.sources.positions import (
    MAX_ROWS,
    one_file_per_task,
    anti_join_by_position,
)
from starloom.sources.scratch import ScratchDir

_VIEW_FILE = "_view.json"
_STAGED_FOLDER = "rows"
# Marker file in the staging directory: the old data is deleted and the move may have started.
_CLEARED_MARKER = "cleared"

MetadataFiles = Mapping[str, Any]


class _PendingSwap(NamedTuple):
    """An in-progress replacement of a table, or some of its `partitions`, with staged data.

    If `drops_changes` is set, the table's change log is deleted along with the old data.
    """

    staged: str
    partitions: list | None
    drops_changes: bool = False
    notes: MetadataFiles | None = None


def encode_identifier(name: str) -> str:
    """Return a table's storage name: lowercase, with all but a-z, 0-9 and _ hex-escaped."""
    escaped = re.sub(r"[^a-z0-9_]", lambda match: f"x{ord(match[0]):04x}", name.lower())
    return escaped if escaped[:1].isalnum() else f"x{escaped}"


def locate(spark: SparkSession, database: str) -> Folder:
    """Resolve a database path or catalog name to its directory."""
    if "/" in database:
        return Folder(spark, database)
    if spark.catalog.databaseExists(database):
        return Folder(spark, spark.catalog.getDatabase(database).locationUri)
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    require_shared_warehouse(warehouse_dir, spark.sparkContext.master)
    return Folder(spark, f"{warehouse_dir}/{database.lower()}.db")


def require_shared_warehouse(warehouse_dir: str, master: str) -> None:
    """Reject Spark's default warehouse directory on a cluster, where executors cannot access it."""
    is_default = warehouse_dir.startswith("file:") and warehouse_dir.endswith(
        "/spark-warehouse"
    )
    if is_default and not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            "set spark.sql.warehouse.dir to a folder that every executor can reach"
        )


class Database:
    """A directory with one subdirectory of Parquet files per table, created if it does not exist.

    `database` is a path or a plain name. With a name, tables are also registered in the Spark
    catalog under that database. A table exists once its layout file does. That file is written
    last, so a table partially written by an interrupted run is treated as missing. Each table
    supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.address = str(database)
        self.name = None if "/" in self.address else self.address
        self.folder = locate(spark, self.address)
        self.folder.create()
        if self.name:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)}")

    @classmethod
    def open(cls, spark: SparkSession, database: str | None) -> Database:
        """Open `database`, or if None, create a temporary one that lasts until the application exits."""
        return cls(spark, database or ScratchDir(spark).new_path())

    @property
    def reports(self) -> Database:
        """A nested database for job reports, with a namespace separate from the tables."""
        return Database(self.spark, self.folder / "_reports")

    def location(self, table: str) -> str:
        return self.folder / encode_identifier(table)

    def sql_name(self, table: str) -> str:
        """Return the table's fully qualified SQL identifier. Requires a named database."""
        return f"{quoted(self.name)}.{quoted(encode_identifier(table))}"

    def tables(self) -> list[str]:
        return [name for name in self.folder.names() if self.has(name)]

    def has(self, table: str) -> bool:
        return self._find_layout(table) is not None

    def has_any_partition(self, table: str, values: Collection[int | str]) -> bool:
        partition_column = self.layout(table).partition
        return any(
            self.folder.exists(f"{encode_identifier(table)}/{partition_column}={value}")
            for value in values
        )

    def layout(self, table: str) -> TableLayout:
        layout = self._find_layout(table)
        if layout is None:
            raise LookupError(f"there is no table {table} in {self.folder.path}")
        return layout

    def partitions(self, table: str) -> list[str]:
        """List the partition values that have a directory, including staged ones."""
        swap = self._pending(table)
        paths = [
            self.location(table),
            *([f"{swap.staged}/{_STAGED_FOLDER}"] if swap else []),
        ]
        folders = [
            folder for path in paths if (folder := Folder(self.spark, path)).exists()
        ]
        names = {name for folder in folders for name in folder.names() if "=" in name}
        return sorted(name.partition("=")[2] for name in names)

    def note(self, table: str, name: str) -> dict | list | str | None:
        """Read a small metadata value, which persists until the table is replaced."""
        swap = self._pending(table)
        if swap and (swap.partitions is None or name in (swap.notes or {})):
            return (swap.notes or {}).get(name)
        return read_metadata_file(self.folder, f"{encode_identifier(table)}/{name}")

    def set_note(self, table: str, name: str, value: dict | list | str | None) -> None:
        write_metadata_file(self.folder, f"{encode_identifier(table)}/{name}", value)

    def edition(self, table: str) -> str | None:
        """Return the table's version token, which changes on every write except an `upsert`."""
        return self.note(table, "_edition.json")

    def changes(self, table: str, before: int | None = None) -> ChangeLog:
        swap = self._pending(table)
        return ChangeLog(
            self.spark,
            self.location(table),
            0 if swap and swap.drops_changes else before,
        )

    def read(
        self, table: str, extras: bool = False, before: int | None = None
    ) -> DataFrame:
        """Read the current rows of a table or view, or the rows prior to change batch `before`.

        If `extras` is set, include the extra columns, which are null for rows that lack them.
        """
        if view := self.note(table, _VIEW_FILE):
            parent_dfs = {name: self.read(name) for name in view["parents"]}
            return self.spark.sql(view["sql"], **parent_dfs)
        layout = self.layout(table)
        change_log = self.changes(table, before)
        base_df = self._scan(table, layout)
        if layout.extras and not extras:
            base_df = base_df.drop(*layout.extras)
        if not change_log:
            return base_df
        changes_df = change_log.rows()
        if extras:
            base_df = base_df.unionByName(
                changes_df.drop(BATCH_COLUMN, DELETED_COLUMN).limit(0),
                allowMissingColumns=True,
            )
            changes_df = changes_df.unionByName(
                base_df.limit(0), allowMissingColumns=True
            )
        candidate_df, unaffected_df = split_by_keys(
            base_df, changes_df.select(*change_log.layout.order_by)
        )
        merge_sql = change_log.applied_sql("{rows}", "{batches}", base_df.columns)
        merged_df = self.spark.sql(merge_sql, rows=candidate_df, batches=changes_df)
        return merged_df if unaffected_df is None else unaffected_df.union(merged_df)

    def unchanged(self, table: str) -> DataFrame:
        """Read all stored columns of the base table without applying its change log."""
        return self._scan(table, self.layout(table))

    def resume(self, table: str) -> DataFrame:
        """Complete any interrupted rewrite, then read the base table ahead of modifying it."""
        return self._finish_pending(table).scan(self.spark, self.location(table))

    def replace(
        self,
        table: str,
        rows: DataFrame,
        order_by: Sequence[str] = (),
        partition: str | None = None,
        ranged: bool = False,
        extras: Sequence[str] = (),
        notes: MetadataFiles | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and the metadata in `notes`, and return its new contents.

        Files are sorted by `order_by`, so filters on its leading column skip most row groups.
        Without a `partition`, the data is also range-partitioned by `order_by`. Set `ranged` to
        skip the shuffle if it already is. Partition values must be non-null integers or plain names.

        An overwrite deletes the existing data first. If the table exists, the rows are therefore
        staged, so a failed write leaves the old table intact. Either way they are written only once.
        """
        layout = TableLayout.of(rows, partition, order_by, extras)
        self._claim(table)
        if self.has(table):
            self._swap_in(table, layout, rows, ranged, None, True, notes)
        else:
            writer = layout.writer(rows, ranged).option(
                "partitionOverwriteMode", "static"
            )
            writer.mode("overwrite").parquet(self.location(table))
            self._conclude(table, layout, notes)
        return layout.scan(self.spark, self.location(table)).drop(*layout.extras)

    def replace_by_view(self, view: str, sql: str, parents: Sequence[str]) -> None:
        """Create or replace `view` from `sql`, which references each table or view as `{parent}`.

        Only the SQL text is stored. It is resolved on read, so the view reflects all parent changes.
        """
        view_df = self.spark.sql(sql, **{name: self.read(name) for name in parents})
        self._claim(view)
        layout = TableLayout.of(view_df, None, ())
        layout.writer(view_df.limit(0)).mode("overwrite").parquet(self.location(view))
        self.set_note(view, _VIEW_FILE, {"sql": sql, "parents": list(parents)})
        layout.save(self.folder, encode_identifier(view))
        self._note_pending(view, None)
        self._publish(view, layout)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        batch_number: int | None = None,
        ranged: bool = False,
    ) -> None:
        """Atomically upsert `rows`, replacing all rows with matching keys without rewriting files.

        `rows` must have the table's columns and may have more. `batch_number` identifies the change
        batch, so a restarted job can overwrite the one it wrote earlier. Set `ranged` to skip the
        shuffle if the rows are already range-partitioned by key.
        """
        layout, rows = self._ready_for(table, rows)
        self.changes(table, batch_number).add(rows, key, ranged)
        self._publish(table, layout)

    def fold_changes(
        self,
        table: str,
        partitions: Collection[int | str] | None = None,
        delete_only_partitions: Collection[int | str] = (),
    ) -> None:
        """Compact the change log into sorted base files, so readers have no changes to merge.

        If given, only `partitions` are rewritten, and they must cover every partition the changes
        affect. Additional columns in the changes become extras. An unsorted table is sorted by key.

        `delete_only_partitions` is the subset that only loses rows and whose files are already
        range-partitioned. These are copied file by file, without a shuffle.
        """
        old_layout, df = self._finish_pending(table), self.read(table, extras=True)
        order_by = old_layout.order_by or self.changes(table).layout.order_by
        extras = [
            name
            for name in df.columns
            if name in old_layout.extras or name not in old_layout.schema.names
        ]
        layout = TableLayout.of(df, old_layout.partition, order_by, extras)
        retained_df = (
            self._kept_rows(table, delete_only_partitions)
            if delete_only_partitions
            else None
        )
        if partitions is not None:
            partitions_to_shuffle = [
                value
                for value in partitions
                if retained_df is None or value not in delete_only_partitions
            ]
            df = df.where(F.col(old_layout.partition).isin(partitions_to_shuffle))
        df = layout.in_ranges(df)
        if retained_df is not None:
            df = df.unionByName(retained_df, allowMissingColumns=True)
        with nullcontext() if retained_df is None else one_file_per_task(self.spark):
            self._swap_in(table, layout, df, True, partitions, drops_changes=True)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows. This is not atomic, so on retry callers must skip rows already written."""
        layout, rows = self._ready_for(table, rows)
        self._renew_edition(table)
        # Hadoop commits all task output under the attempt ID, including leftovers from a killed
        # job. The ID defaults to 0 for every job, so use a random one.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)
        }
        layout.writer(rows).options(**attempt_options).mode("append").parquet(
            self.location(table)
        )
        self._publish(table, layout)

    def replace_partition(self, table: str, value: int | str, rows: DataFrame) -> None:
        """Overwrite one partition with rows from another table. Retry the call if interrupted."""
        layout, rows = self._ready_for(table, rows)
        partition_layout = TableLayout(
            StructType(layout.schema.fields[:-1]), None, layout.order_by
        )
        path = f"{self.location(table)}/{_partition_folder(layout, value)}"
        self._renew_edition(table)
        partition_layout.writer(rows).mode("overwrite").parquet(path)
        self._publish(table, layout)

    def rewrite_partitions(
        self,
        table: str,
        values: Collection[int | str],
        rows: DataFrame,
        ranged: bool = False,
        notes: MetadataFiles | None = None,
    ) -> None:
        """Overwrite the given partitions with `rows`, which may be derived from the table itself.

        After an interruption, readers see either the old rows and metadata or all of the new ones.
        """
        self._swap_in(table, *self._ready_for(table, rows), ranged, values, notes=notes)

    def _kept_rows(
        self, table: str, partitions: Collection[int | str]
    ) -> DataFrame | None:
        """Return the partitions' unchanged rows, or None if they exceed the bitmap row limit."""
        change_log = self.changes(table)
        partition_column = self.layout(table).partition
        base_df = self.unchanged(table).where(F.col(partition_column).isin(*partitions))
        changed_keys_df = change_log.rows().select(*change_log.layout.order_by)
        return (
            anti_join_by_position(base_df, changed_keys_df)
            if base_df.count() <= MAX_ROWS
            else None
        )

    def _claim(self, table: str) -> None:
        """Record ownership of the table before writing; raise if it was created outside this library."""
        is_owned = self.folder.exists(_state_file(table))
        is_foreign = not is_owned and self.folder.exists(encode_identifier(table))
        if self.name and self.spark.catalog.tableExists(name := self.sql_name(table)):
            is_foreign = (
                not is_owned or self.spark.catalog.getTable(name).tableType == "MANAGED"
            )
        if is_foreign:
            raise ValueError(
                f"not replacing {table} in {self.address}: something else made it"
            )
        if not self.has(table):
            self.folder.write_text(_state_file(table), "")

    def _pending(self, table: str) -> _PendingSwap | None:
        state = read_metadata_file(self.folder, _state_file(table))
        return _PendingSwap(**state) if state else None

    def _find_layout(self, table: str) -> TableLayout | None:
        if swap := self._pending(table):
            return TableLayout.load(Folder(self.spark, swap.staged), _STAGED_FOLDER)
        return TableLayout.load(self.folder, encode_identifier(table))

    def _scan(self, table: str, layout: TableLayout) -> DataFrame:
        """Scan the table's files, reading staged data in place of any that a pending swap replaces."""
        if not (swap := self._pending(table)):
            return layout.scan(self.spark, self.location(table))
        staged_df = layout.scan(self.spark, f"{swap.staged}/{_STAGED_FOLDER}")
        is_cleared = Folder(self.spark, swap.staged).exists(_CLEARED_MARKER)
        if swap.partitions is None and not is_cleared:
            return staged_df
        table_df = layout.scan(self.spark, self.location(table))
        if not is_cleared:
            table_df = table_df.where(~F.col(layout.partition).isin(swap.partitions))
        return table_df.union(staged_df)

    def _swap_in(
        self,
        table: str,
        layout: TableLayout,
        rows: DataFrame,
        ranged: bool,
        partitions: Collection[int | str] | None,
        drops_changes: bool = False,
        notes: MetadataFiles | None = None,
    ) -> None:
        """Stage the rows and record the pending swap before modifying the table's data."""
        partition_values = None if partitions is None else sorted(partitions)
        for value in partition_values or ():
            _partition_folder(layout, value)
        staging_dir = OwnedFolder(self.spark, self.folder / "_staged")
        try:
            layout.writer(rows, ranged).parquet(staging_dir / _STAGED_FOLDER)
            layout.save(staging_dir, _STAGED_FOLDER)
        except BaseException:
            staging_dir.remove()
            raise
        self._renew_edition(table)
        self._note_pending(
            table,
            _PendingSwap(staging_dir.path, partition_values, drops_changes, notes),
        )
        self._finish_pending(table)
        staging_dir.remove()

    def _ready_for(self, table: str, rows: DataFrame) -> tuple[TableLayout, DataFrame]:
        """Complete any pending swap, first materializing `rows`, which may read the files it moves."""
        if self._pending(table):
            rows = ScratchDir(self.spark).hold(rows)
        return self._finish_pending(table), rows

    def _finish_pending(self, table: str) -> TableLayout:
        """Move staged files into the table directory. Every step is safe to retry if interrupted."""
        layout = self.layout(table)
        swap = self._pending(table)
        if swap is None:
            return layout
        table_dir = Folder(self.spark, self.location(table))
        staging_dir = Folder(self.spark, swap.staged)
        if not staging_dir.exists(_CLEARED_MARKER):
            names = [
                _partition_folder(layout, value) for value in swap.partitions or ()
            ]
            names += [CHANGES_FOLDER] * swap.drops_changes
            existing_paths = [
                table_dir / name for name in names if table_dir.exists(name)
            ]
            paths_to_clear = (
                [table_dir.path] if swap.partitions is None else existing_paths
            )
            run_concurrently(
                self.spark,
                *[
                    partial(self._overwrite_with_nothing, path)
                    for path in paths_to_clear
                ],
            )
            staging_dir.write_text(_CLEARED_MARKER, "")
        Folder(self.spark, staging_dir / _STAGED_FOLDER).move_entries(table_dir)
        self._conclude(table, layout, swap.notes)
        self._note_pending(table, None)
        return layout

    def _overwrite_with_nothing(self, path: str) -> None:
        """Clear `path` with an empty overwrite. An empty partitioned write creates no data files."""
        empty_writer = self.spark.sql(
            "SELECT 0 AS value, 0 AS part LIMIT 0"
        ).write.partitionBy("part")
        empty_writer.option("partitionOverwriteMode", "static").mode(
            "overwrite"
        ).parquet(path)

    def _conclude(
        self, table: str, layout: TableLayout, notes: MetadataFiles | None
    ) -> None:
        for name, value in (notes or {}).items():
            self.set_note(table, name, value)
        self._renew_edition(table)
        layout.save(self.folder, encode_identifier(table))
        self._publish(table, layout)

    def _renew_edition(self, table: str) -> None:
        self.set_note(table, "_edition.json", secrets.token_hex(8))

    def _publish(self, table: str, layout: TableLayout) -> None:
        """Recreate the catalog entry. A table with changes is registered as a view that merges them."""
        if not self.name:
            return
        name = self.sql_name(table)
        change_log = self.changes(table)
        if view := self.note(table, _VIEW_FILE):
            sql = view["sql"].format(
                **{parent: self.sql_name(parent) for parent in view["parents"]}
            )
        elif change_log:
            base_table = f"{quoted(self.name)}.{quoted(encode_identifier(table) + '__unchanged')}"
            self._publish_files(base_table, table, layout)
            changes_table = f"parquet.{quoted(change_log.pattern)}"
            sql = change_log.applied_sql(
                base_table, changes_table, [field.name for field in layout.shown]
            )
        else:
            self._publish_files(name, table, layout)
            return
        self._withdraw(name)
        self.spark.sql(f"CREATE VIEW {name} AS {sql}")

    def _publish_files(self, name: str, table: str, layout: TableLayout) -> None:
        columns_ddl = ", ".join(
            f"{quoted(f.name)} {f.dataType.simpleString()}" for f in layout.shown
        )
        partition_clause = (
            f"PARTITIONED BY ({layout.partition})" if layout.partition else ""
        )
        self._withdraw(name)
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION :location",
            {"location": self.location(table)},
        )
        if layout.partition:
            self.spark.catalog.recoverPartitions(name)

    def _withdraw(self, name: str) -> None:
        """Drop a catalog entry. It is a view or an external table, so no data is deleted."""
        if self.spark.catalog.tableExists(name):
            is_view = self.spark.catalog.getTable(name).tableType == "VIEW"
            self.spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {name}")

    def _note_pending(self, table: str, swap: _PendingSwap | None) -> None:
        write_metadata_file(self.folder, _state_file(table), swap and swap._asdict())


def _partition_folder(layout: TableLayout, value: int | str) -> str:
    if not re.fullmatch(r"[\w-]+", str(value), re.ASCII):
        raise ValueError(f"{value!r} cannot name a partition")
    return f"{layout.partition}={value}"


def _state_file(table: str) -> str:
    """Return the path of the table's state file, which records any pending swap.

    The file exists for every table on which a write was ever started.
    """
    return f"_state/{encode_identifier(table)}.json"
