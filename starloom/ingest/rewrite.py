"""Rewrite exports of any size and encoding as standard UTF-8 CSV.

`transcode_utf8` produces one output file and digest per input, so a single task must write it.
Here, each file's splits are decoded in parallel, and Spark's CSV writer outputs them as UTF-8 part
files of bounded size. The part files are then read back and verified against the source records.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.ingest.exports import (
    LOADED,
    SKIPPED,
    CsvDataset,
    field_for_column,
    column_positions,
    record_count_aggregates,
)
from starloom.ingest.lines import CsvFolder
from starloom.ingest.load import (
    LoadError,
    log_outcomes,
    write_tables_concurrently,
    resolve_table_names,
    mark_failed_files,
)
from starloom.ingest.names import FILE_PREFIX
from starloom.ingest.texts import stage_records, with_column_positions
from starloom.sources.filesystem import Folder, escape_glob
from starloom.sources.schemas import SOURCE_FILE_COLUMN
from starloom.sources.scratch import ScratchDir

ORDER, SURPLUS = "_order", "_surplus"

# By default Spark trims values and escapes a quote with a backslash.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def standardize_exports(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    prefix: str = FILE_PREFIX,
    compression: str = "none",
) -> DataFrame:
    """Rewrite the CSV files under `folder` as UTF-8, with one folder of part files per table.

    Each file's encoding is detected from its full contents. A table's part files share one header:
    the source file, `_order` (a sort key for the original record order within a file), the cleaned
    columns of all its files, and `_surplus`. No record is dropped and no value is cast, trimmed or
    nulled: missing fields are empty, and fields beyond a file's header go into `_surplus` as a JSON
    array. Metadata column names that collide with a table's own are suffixed with underscores.

    Returns one row per file. Files without a usable header are `failed`, and files without records
    are `skipped`. If a table cannot be written or fails read-back verification, only its own files
    are marked as failed. `target` must be new or empty, as nothing is ever overwritten.
    """
    source = CsvFolder(spark, folder, prefix)
    target_folder = _prepare_empty_folder(spark, target)
    if source.root.contains(target_folder):
        raise ValueError("the rewritten files need a folder apart from the exports")
    with ScratchDir(spark) as scratch:
        exports = CsvDataset.locate(source, scratch, detect=True)
        records = stage_records(exports, scratch)
        files = _with_record_counts(exports, records, scratch)
        columns_by_table = collect_union_columns(files)
        folder_names = resolve_table_names(columns_by_table)

        def rewrite_table(table: str) -> None:
            rows = _rows(records, files, table, columns_by_table[table])
            path = target_folder / folder_names[table]
            rows.write.options(
                **CSV_OPTIONS, quoteAll=True, compression=compression
            ).csv(path)
            verify_parts(rows, path)

        report = ScratchDir(spark).hold(
            _build_report(
                mark_failed_files(
                    files,
                    write_tables_concurrently(spark, columns_by_table, rewrite_table),
                )
            )
        )
    log_outcomes(report)
    return report


def collect_union_columns(files: DataFrame) -> dict[str, list[list[str]]]:
    """Return the columns of each table with a loaded file, as lists of case variants.

    Only one row per variant is collected to the driver, regardless of the number of files.
    """
    file_columns = files.where(F.col("status") == LOADED).select(
        "table_name", F.posexplode("columns").alias("place", "name")
    )
    distinct_columns = (
        file_columns.groupBy("table_name", "name")
        .agg(F.min("place").alias("place"))
        .collect()
    )
    columns_by_table: dict[str, dict[str, list[str]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for table, name, _ in sorted(
        distinct_columns, key=lambda column: (column.place, column.name)
    ):
        columns_by_table[table][name.lower()].append(name)
    return {
        table: list(columns.values()) for table, columns in columns_by_table.items()
    }


def verify_parts(rows: DataFrame, path: str) -> None:
    """Raise `LoadError` unless the part files in `path` contain exactly `rows`, in any order.

    Each side is reduced to a row count and a sum of row hashes in the tasks that read it.
    """
    reader = rows.sparkSession.read.schema(rows.schema).options(
        **CSV_OPTIONS, multiLine=True
    )
    signed_hashes = _hash_rows(rows, 1).union(
        _hash_rows(reader.csv(escape_glob(path)), -1)
    )
    if any(
        signed_hashes.agg(F.sum("sign"), F.sum(F.col("sign") * F.col("hash"))).first()
    ):
        raise LoadError("its parts do not read back as the records that were written")


def _prepare_empty_folder(spark: SparkSession, path: str | None) -> Folder:
    folder = Folder(spark, path or ScratchDir(spark).new_path())
    if folder.exists() and folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    return folder


def _with_record_counts(
    exports: CsvDataset, records: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Add per-file record counts. Unlike a load, accept files whose records all have extra fields."""
    files = exports.with_counts(
        records.groupBy("file_id").agg(*record_count_aggregates()), scratch
    ).files
    has_only_wide_rows = (F.col("status") == SKIPPED) & (F.col("dropped_rows") > 0)
    return files.withColumn(
        "status", F.when(has_only_wide_rows, LOADED).otherwise(F.col("status"))
    )


def _rows(
    records: DataFrame, files: DataFrame, table: str, columns: Sequence[Sequence[str]]
) -> DataFrame:
    """Project a table's records onto the output schema, with every column as a string."""
    existing_names = {spellings[0].lower() for spellings in columns}

    def string_column(value: Column, name: str) -> Column:
        return F.coalesce(value.cast("string"), F.lit("")).alias(name)

    def metadata_column(value: Column, name: str) -> Column:
        return (
            metadata_column(value, f"{name}_")
            if name in existing_names
            else string_column(value, name)
        )

    extra_fields_sql = (
        "if(field_count > width, to_json(slice(fields, width + 1, field_count)), NULL)"
    )
    return with_column_positions(
        records, files, table, column_positions(columns)
    ).select(
        metadata_column(F.col("file_path"), SOURCE_FILE_COLUMN),
        # Every record is at least one byte long, so this stays below the start of the next split.
        metadata_column(F.col("start") + F.col("number"), ORDER),
        *[
            string_column(field_for_column(index), spellings[0])
            for index, spellings in enumerate(columns)
        ],
        metadata_column(F.expr(extra_fields_sql), SURPLUS),
    )


def _hash_rows(rows: DataFrame, sign: int) -> DataFrame:
    names = [f"c{index}" for index in range(len(rows.columns))]
    # The CSV reader returns null for empty fields.
    row_hash = F.xxhash64(*[F.coalesce(name, F.lit("")) for name in names]).cast(
        "decimal(20, 0)"
    )
    return rows.toDF(*names).select(F.lit(sign).alias("sign"), row_hash.alias("hash"))


def _build_report(files: DataFrame) -> DataFrame:
    def count_if_loaded(count_sql: str) -> Column:
        return F.when(F.col("status") == LOADED, F.expr(count_sql)).otherwise(0)

    return files.select(
        *(
            "file_path",
            "table_name",
            "status",
            "encoding",
            "confidence",
            "undecodable_bytes",
        ),
        count_if_loaded("kept_rows + dropped_rows").alias("row_count"),
        count_if_loaded("padded_rows").alias("narrow_rows"),
        count_if_loaded("dropped_rows").alias("wide_rows"),
        "problem",
    )
