"""Incrementally sync CSV files into the star schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.money import zero_if_null
from starloom.incremental.sales_tables import RELEASED_PREFIX, SalesTables
from starloom.ingest.exports import get_file_outcomes
from starloom.ingest.lines import CsvFolder
from starloom.ingest.load import raise_failures
from starloom.ingest.mirror import FILES, FolderSync
from starloom.ingest.names import FILE_PREFIX
from starloom.plans.build import build_tables
from starloom.sources.database import Database
from starloom.sources.raw import RawTables, lot_name
from starloom.sources.schemas import RAW_TABLES, SALES_TABLES, SOURCE_FILE_COLUMN
from starloom.sources.scratch import ScratchDir
from starloom.warehouse import FACT_TABLE, MODELS, SOURCE_COLUMN, YEAR_END, Warehouse

# Report table with the fact row count and total sales per source file and partition.
FILE_TOTALS_TABLE = "file_totals"
_LINEAGE_FILE = "_made_from.json"

LotsByTable = Mapping[str, set[int]]


def sync_export_folder(
    spark: SparkSession,
    folder: str,
    raw_database: str | None = None,
    database: str | None = None,
    run_time: datetime = YEAR_END,
    prefix: str = FILE_PREFIX,
    date_forms: Sequence[str] = (),
    trust_times: bool = False,
    lot_bytes: int = 1 << 30,
) -> DataFrame:
    """Process only the export files that were added, modified or deleted since the last run.

    Afterwards the raw tables and the star schema match a full refresh by `build_warehouse`.
    Returns each file's `change`, raw row count, fact row count and total sales.

    Changes are detected by content hash. With `trust_times`, files whose size and modification
    time are unchanged are not read. Raw rows and facts are partitioned into lots (batches of about
    `lot_bytes` of export files), and only lots with affected files are rewritten. A dimension is
    rebuilt only if one of its sources has changed. A file that fails to load is recorded in the
    raw database's `load_report` and does not affect other files. An interrupted run can safely be
    retried.
    """
    bronze = Database.open(spark, raw_database)
    result_scratch = ScratchDir(spark)
    folder_sync = FolderSync(CsvFolder(spark, folder, prefix), bronze, lot_bytes)
    changes_df = folder_sync.compare(result_scratch, trust_times)
    is_first_run = not folder_sync.own.has(FILES)
    with ScratchDir(spark) as scratch:
        update = (
            folder_sync.update(changes_df, scratch)
            if folder_sync.is_behind(changes_df)
            else None
        )
        if update:
            raise_failures(update.failures, RAW_TABLES)
        raw = RawTables(spark, bronze.address, folder_sync.tables())
        warehouse = Warehouse(spark, raw, database, run_time, date_forms)
        _sync_star_schema(warehouse, update.lots if update else {}, is_first_run)
        if update:
            folder_sync.settle(update.files, changes_df, update.failures)
        elif trust_times and not changes_df.where("is_touched").isEmpty():
            folder_sync.settle(folder_sync.own.read(FILES), changes_df)
    return result_scratch.hold(
        _build_sync_report(changes_df, folder_sync.own.read(FILES), warehouse.database)
    )


def _sync_star_schema(
    warehouse: Warehouse, lots: LotsByTable, is_first_run: bool
) -> None:
    """Update the star schema from the raw tables, given the `lots` that were rewritten."""
    database = warehouse.database
    tables = SalesTables(warehouse)
    missing = [name for name in MODELS if is_first_run or not database.has(name)]
    stale = [
        name for name in MODELS if name in missing or lots.keys() & MODELS[name].sources
    ]
    # A fact table built from other raw tables has no source file lineage, so rebuild it in full.
    needs_full_rebuild = (
        FACT_TABLE in missing
        or SOURCE_FILE_COLUMN not in database.layout(FACT_TABLE).extras
    )
    to_rebuild = [name for name in stale if name != FACT_TABLE or needs_full_rebuild]
    steps = [partial(build_tables, warehouse, to_rebuild)] if to_rebuild else []
    if FACT_TABLE not in to_rebuild:
        steps.append(
            partial(
                _replace_lot_facts,
                tables,
                {t: lots[t] for t in SALES_TABLES if t in lots},
            )
        )
    run_concurrently(warehouse.spark, *steps)
    tables.lines.prepare_summary()
    if not _has_current_totals(database):
        _store_totals(database, _compute_file_totals(database))


def _replace_lot_facts(tables: SalesTables, lots: LotsByTable) -> None:
    """Overwrite the fact rows for `lots` and recompute the file totals for those lots only."""
    database = tables.database
    tables.release()
    had_current_totals = _has_current_totals(database)
    tables.deliver(lots)
    if lots and had_current_totals:
        lot_names = [
            lot_name(table, lot_id)
            for table, lot_ids in lots.items()
            for lot_id in lot_ids
        ]
        is_rewritten = F.substring_index(SOURCE_COLUMN, RELEASED_PREFIX, 1).isin(
            lot_names
        )
        unchanged_df = database.reports.read(FILE_TOTALS_TABLE).where(~is_rewritten)
        _store_totals(
            database,
            unchanged_df.union(_compute_file_totals(database).where(is_rewritten)),
        )


def _fact_table_version(database: Database) -> list:
    return [database.edition(FACT_TABLE), len(database.changes(FACT_TABLE))]


def _has_current_totals(database: Database) -> bool:
    """Return whether the file totals were computed from the current fact table version.

    They become stale if another job or an interrupted run changes the fact table.
    """
    return database.reports.note(
        FILE_TOTALS_TABLE, _LINEAGE_FILE
    ) == _fact_table_version(database)


def _store_totals(database: Database, totals_df: DataFrame) -> None:
    database.reports.replace(
        FILE_TOTALS_TABLE,
        totals_df,
        notes={_LINEAGE_FILE: _fact_table_version(database)},
    )


def _compute_file_totals(database: Database) -> DataFrame:
    facts_df = database.read(FACT_TABLE, extras=True)
    file_path = (
        F.col(SOURCE_FILE_COLUMN)
        if SOURCE_FILE_COLUMN in facts_df.columns
        else F.lit(None).cast("string")
    )
    return facts_df.groupBy(SOURCE_COLUMN, file_path.alias("file_path")).agg(
        F.count("*").alias("line_count"), F.sum("sales_amount").alias("total_sales")
    )


def _build_sync_report(
    changes_df: DataFrame, files_df: DataFrame, database: Database
) -> DataFrame:
    report_df = changes_df.join(
        get_file_outcomes(files_df).select("file_path", "row_count"),
        "file_path",
        "left",
    )
    return (
        report_df.join(database.reports.read(FILE_TOTALS_TABLE), "file_path", "left")
        .groupBy(
            "file_path", "change", F.coalesce("row_count", F.lit(0)).alias("row_count")
        )
        .agg(
            F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count"),
            zero_if_null(F.sum("total_sales")).alias("total_sales"),
        )
    )
