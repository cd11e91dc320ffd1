"""Load a folder of CSV exports into raw tables."""

from __future__ import annotations

import logging
import zlib
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_all_settled, summarize_error, run_concurrently
from starloom.ingest.exports import FAILED, LOADED, CsvDataset, get_file_outcomes
from starloom.ingest.inference import table_schemas
from starloom.ingest.lines import CsvFolder
from starloom.ingest.names import FILE_PREFIX
from starloom.ingest.outliers import find_type_violations
from starloom.ingest.texts import parse_once, to_typed_rows
from starloom.sources import schemas
from starloom.sources.database import Database, encode_identifier
from starloom.sources.scratch import ScratchDir

log = logging.getLogger(__name__)

SALES_EXPORTS = tuple(name.title() for name in schemas.SALES_TABLES)


class LoadError(RuntimeError):
    """Raised when a table was not written or its row count does not match the source."""


class LoadResult(NamedTuple):
    """The per-file load report, the tables written, and the error for each table that failed."""

    report: DataFrame
    tables: set[str]
    failures: dict[str, str]


def ingest_directory(
    spark: SparkSession,
    folder: str,
    database: str | None = None,
    prefix: str = FILE_PREFIX,
    require_written: bool = False,
    detect_encodings: bool = False,
) -> DataFrame:
    """Load each CSV file under `folder` into the table it is named after; return a per-file report.

    Files with the same table name are unioned by column name, with types inferred from all their
    values. Tables with at least one loaded file are overwritten and the rest are left unchanged, so
    the load is idempotent, even after an interrupted run. A file is `failed` if it has no usable
    header and `skipped` if it has no records; neither affects other files. Write failures are also
    isolated: the table's files are marked `failed`, and `require_written` raises at the end.

    Files are read as UTF-8 with an ISO-8859-1 fallback, unless `detect_encodings` is set to detect
    each file's encoding from its content.
    """
    source = CsvFolder(spark, folder, prefix)
    target_db = Database.open(spark, database)
    result = load_folder(source, target_db, detect_encodings)
    if require_written:
        raise_failures(result.failures)
    return result.report.select(
        "file_path", "table_name", "status", "encoding", "row_count"
    )


def load_bronze_sales(
    spark: SparkSession,
    folder: str,
    database: str | None = None,
    prefix: str = FILE_PREFIX,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the raw `sales` table with all yearly sales files, using the declared schema.

    Values that cannot be cast to their type become null. With `strict`, they are listed in the
    `sales_unfit_values` report and the load fails, leaving the table unchanged.
    """
    source = CsvFolder(spark, folder, prefix)
    target_db = Database.open(spark, database)
    return load_with_schema(
        source, SALES_EXPORTS, schemas.SALES_COLUMNS, target_db, "sales", strict=strict
    )


def load_bronze_customers(
    spark: SparkSession,
    folder: str,
    database: str | None = None,
    prefix: str = FILE_PREFIX,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the raw `customers` table with all customer files, using the declared schema.

    Values that cannot be cast to their type become null. With `strict`, they are listed in the
    `customers_unfit_values` report and the load fails, leaving the table unchanged.
    """
    source = CsvFolder(spark, folder, prefix)
    target_db = Database.open(spark, database)
    columns = schemas.CUSTOMER_COLUMNS
    return load_with_schema(
        source, ["Customers"], columns, target_db, "customers", strict=strict
    )


def ingest_detected_encodings(
    spark: SparkSession,
    folder: str,
    database: str | None = None,
    prefix: str = FILE_PREFIX,
    table: str = "customers",
) -> DataFrame:
    """Overwrite a declared raw `table` with its files, reading each in its detected encoding.

    Detection uses a file's entire content and never its name, so text that first appears late in
    the file is not garbled. Large files are split in any encoding, including UTF-16. The
    `<table>_files` report lists each file's encoding, confidence, row count and undecodable bytes,
    which are replaced with U+FFFD. Failed files are reported there and do not affect other files.
    """
    source = CsvFolder(spark, folder, prefix)
    target_db = Database.open(spark, database)
    columns = schemas.declared_columns(table)
    return load_with_schema(
        source, [table.title()], columns, target_db, table, detect=True
    )


def load_with_schema(
    folder: CsvFolder,
    tables: Sequence[str],
    columns: schemas.Columns,
    database: Database,
    target_table: str,
    detect: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Load the files of the given `tables` into `target_table` and verify its row count.

    Per-file outcomes are written to the `<target_table>_files` report. Records are parsed twice,
    once to count and once to write, which is cheaper than staging typed rows. A `strict` load adds
    a validation pass in between and fails if any value cannot be cast to its type.
    """
    with ScratchDir(folder.spark) as scratch:
        dataset = CsvDataset.read(folder, scratch, tables, detect)
        if strict:
            _require_valid_types(
                find_type_violations(dataset, dict.fromkeys(tables, columns)),
                database,
                target_table,
            )
        written_df, report_df = run_concurrently(
            folder.spark,
            partial(database.replace, target_table, dataset.declared_rows(columns)),
            partial(
                database.reports.replace, f"{target_table}_files", dataset.report()
            ),
        )
    verify_row_count(target_table, written_df.count(), log_outcomes(report_df))
    return written_df


def _require_valid_types(
    violations_df: DataFrame, database: Database, target_table: str
) -> None:
    report_name = f"{target_table}_unfit_values"
    if (
        count := database.reports.replace(report_name, violations_df)
        .agg(F.sum("occurrences"))
        .first()[0]
    ):
        raise LoadError(
            f"{count} values do not fit the types of {target_table}; see the report {report_name}"
        )


def load_folder(
    folder: CsvFolder, database: Database, detect: bool = False
) -> LoadResult:
    """Overwrite each table that has records in the folder, and write the `load_report` report."""
    with ScratchDir(folder.spark) as scratch:
        files, parsed_records = parse_once(
            CsvDataset.locate(folder, scratch, detect=detect), scratch
        )
        tables = table_schemas(files)
        target_names = resolve_table_names(tables)

        def write_table(table: str) -> None:
            written_df = database.replace(
                target_names[table], to_typed_rows(parsed_records, files, tables[table])
            )
            verify_row_count(
                target_names[table], written_df.count(), tables[table].row_count
            )

        failures = write_tables_concurrently(folder.spark, tables, write_table)
        report_df = database.reports.replace(
            "load_report", get_file_outcomes(mark_failed_files(files, failures))
        )
    log_outcomes(report_df)
    return LoadResult(
        report_df,
        {target_names[table] for table in tables if table not in failures},
        failures,
    )


def write_tables_concurrently(
    spark: SparkSession, tables: Collection[str], store: Callable[[str], None]
) -> dict[str, str]:
    """Call `store` for all tables concurrently and return an error summary for each failure."""
    futures = run_all_settled(spark, {table: partial(store, table) for table in tables})
    errors = {table: future.exception() for table, future in futures.items()}
    failures = {
        table: summarize_error(error) for table, error in errors.items() if error
    }
    for table, reason in failures.items():
        log.error("table %s was not loaded: %s", table, reason)
    return failures


def raise_failures(
    failures: Mapping[str, str], tables: Collection[str] | None = None
) -> None:
    """Raise `LoadError` if any table write failed, checking only `tables` if given."""
    messages = [
        f"{table} was not written: {reason}"
        for table, reason in failures.items()
        if tables is None or encode_identifier(table) in tables
    ]
    if messages:
        raise LoadError("; ".join(messages))


def resolve_table_names(tables: Collection[str]) -> dict[str, str]:
    """Map each table to a target name that is unique in a case-insensitive catalog.

    When names differ only in case, the first in sort order keeps the base name and the others are
    suffixed with a checksum of their original name.
    """
    target_names: dict[str, str] = {}
    for table in sorted(tables):
        base_name = encode_identifier(table)
        is_taken = base_name in target_names.values()
        target_names[table] = (
            f"{base_name}_{zlib.crc32(table.encode()):08x}" if is_taken else base_name
        )
    return target_names


def log_outcomes(report_df: DataFrame) -> int:
    """Log the file count per status and return the total number of rows loaded."""
    totals = report_df.groupBy("status").agg(F.count("*"), F.sum("row_count")).collect()
    for status, file_count, _ in totals:
        log.log(
            logging.WARNING if status == FAILED else logging.INFO,
            "%d files %s",
            file_count,
            status,
        )
    return sum(row_count for _, _, row_count in totals)


def verify_row_count(table: str, written: int, expected: int) -> None:
    if written != expected:
        raise LoadError(
            f"{table} holds {written} rows, but {expected} were read for it"
        )
    log.info("table %s: %d rows", table, written)


def mark_failed_files(files: DataFrame, failures: Mapping[str, str]) -> DataFrame:
    """Mark loaded files as failed if their table could not be written."""
    for table, reason in failures.items():
        is_affected = (F.col("status") == LOADED) & (F.col("table_name") == table)
        files = files.withColumns(
            {
                "problem": F.when(
                    is_affected, f"table not written: {reason}"
                ).otherwise(F.col("problem")),
                "status": F.when(is_affected, FAILED).otherwise(F.col("status")),
            }
        )
    return files
