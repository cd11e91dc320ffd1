"""Parse records once and stage their fields as strings until the schema is inferred.

A column's type depends on all of its values, so no row can be written until every record has been
read. The fields are staged as Parquet in shared storage, partitioned by table. Both type inference
and casting read from the staged data, staying within the JVM and never reopening an export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.ingest.exports import (
    LOADED,
    CsvDataset,
    field_for_column,
    column_positions,
)
from starloom.ingest.inference import TableSchema, with_type_stats
from starloom.ingest.names import normalize_nulls
from starloom.operators.joins import lookup_join
from starloom.sources.schemas import SOURCE_FILE_COLUMN
from starloom.sources.scratch import ScratchDir


def parse_once(exports: CsvDataset, scratch: ScratchDir) -> tuple[DataFrame, DataFrame]:
    """Return the files with their record counts and type statistics, and the records to load."""
    staged_records = stage_records(exports, scratch)
    return with_type_stats(exports, staged_records, scratch).files, select_kept_records(
        staged_records
    )


def select_kept_records(staged_records: DataFrame) -> DataFrame:
    """Select the `file_path`, `fields`, and table and header hashes of each valid record."""
    valid_records = staged_records.where(
        "header_id IS NOT NULL AND field_count <= width"
    )
    return valid_records.select("file_path", "table_id", "header_id", "fields")


def stage_records(exports: CsvDataset, scratch: ScratchDir) -> DataFrame:
    """Stage all records, partitioned by `table_id`. `header_id` is null for failed files."""
    valid_header_id = F.when(F.isnull("problem"), header_id())
    records = exports.records(
        table_id().alias("table_id"), valid_header_id.alias("header_id")
    )
    return scratch.hold(records.drop("encoding"), partition_by=["table_id"])


def with_column_positions(
    staged_records: DataFrame, files: DataFrame, table: str, positions: Column
) -> DataFrame:
    """Return the staged records of a table's loaded files, with each column's field position.

    Records are joined to the table's distinct headers, which are few regardless of the file count.
    """
    table_files = files.where(
        (F.col("table_name") == table) & (F.col("status") == LOADED)
    )
    headers = table_files.select(header_id().alias("header_id"), positions).distinct()
    table_records = staged_records.where(F.col("table_id") == table_id(F.lit(table)))
    return lookup_join(table_records, headers, "header_id")


def to_typed_rows(
    staged_records: DataFrame,
    files: DataFrame,
    schema: TableSchema,
    *extra_cols: Column,
) -> DataFrame:
    """Cast a table's staged records to `schema`, adding the source file path and `extra_cols`."""
    positions = column_positions([column.spellings for column in schema.columns])
    # Inference has verified that every value fits its column's type, so a plain cast is safe.
    typed_cols = [
        normalize_nulls(field_for_column(index)).cast(data_type).alias(spellings[0])
        for index, (spellings, data_type) in enumerate(schema.columns)
    ]
    source_file_col = F.col("file_path").alias(
        unique_column_name(SOURCE_FILE_COLUMN, schema)
    )
    return with_column_positions(
        staged_records, files, schema.table_name, positions
    ).select(source_file_col, *typed_cols, *extra_cols)


def unique_column_name(name: str, schema: TableSchema) -> str:
    """Append underscores to `name` until it no longer collides with a column in `schema`."""
    existing_names = {column.spellings[0].lower() for column in schema.columns}
    while name in existing_names:
        name += "_"
    return name


def table_id(table_name: Column | str = "table_name") -> Column:
    """Hash a table name to a numeric ID, since the name may not be a valid folder name."""
    return F.xxhash64(table_name)


def header_id() -> Column:
    """Hash a file's cleaned `columns` to a numeric ID."""
    return F.xxhash64("columns")
