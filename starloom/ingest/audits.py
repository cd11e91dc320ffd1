"""Pre-load audits of inferred types, malformed records, schema drift and encodings. No raw table is modified."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.ingest.exports import CsvDataset, read_file_headers
from starloom.ingest.inference import column_types, with_type_stats
from starloom.ingest.lines import (
    UTF_8,
    CsvFolder,
    utf8_or_fallback_encoding,
    line_statistics,
)
from starloom.ingest.names import FILE_PREFIX
from starloom.ingest.packing import SplitPlan
from starloom.operators.joins import lookup_join
from starloom.sources.database import Database
from starloom.sources.scratch import ScratchDir


def infer_column_types(
    spark: SparkSession, folder: str, prefix: str = FILE_PREFIX
) -> DataFrame:
    """Infer each raw table's column types from a full scan, with value and null counts."""
    scratch = ScratchDir(spark)
    dataset = CsvDataset.locate(CsvFolder(spark, folder, prefix), scratch)
    return column_types(with_type_stats(dataset, dataset.records(), scratch).files)


def csv_bad_lines(
    spark: SparkSession, folder: str, database: str | None = None
) -> DataFrame:
    """Return records with more or fewer fields than their header, which a load drops or pads.

    Dropped records are written with their fields to the `csv_quarantine` table.
    """
    scratch = ScratchDir(spark)
    dataset = CsvDataset.locate(CsvFolder(spark, folder), scratch)
    ragged_df = scratch.hold(find_ragged_records(dataset, scratch))
    dropped_df = ragged_df.where(F.col("outcome") == "dropped").drop("outcome")
    Database.open(spark, database).replace("csv_quarantine", dropped_df)
    return ragged_df.drop("fields")


def csv_schema_drift(
    spark: SparkSession, folder: str, prefix: str = FILE_PREFIX
) -> DataFrame:
    """Return the files whose columns differ from their table's most common schema."""
    files_df = read_file_headers(CsvFolder(spark, folder, prefix), ScratchDir(spark))
    return detect_schema_drift(files_df.where(F.isnotnull("columns")))


def encoding_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each file's size, line count, invalid UTF-8 line count and the encoding used to read it."""
    return audit_encodings(CsvFolder(spark, folder))


def find_ragged_records(dataset: CsvDataset, scratch: ScratchDir) -> DataFrame:
    """Return ragged records, numbered within each split and then offset by the preceding splits."""
    field_count = F.col("field_count")
    width = F.col("width")
    has_extra_fields = field_count > width
    is_ragged = field_count != width
    split_stats_df = (
        dataset.records()
        .groupBy("file_id", "start")
        .agg(F.count("*").alias("count"), F.bool_or(is_ragged).alias("is_ragged"))
    )
    record_offset = F.sum("count").over(
        Window.partitionBy("file_id").orderBy("start")
    ) - F.col("count")
    ragged_splits_df = split_stats_df.withColumn("earlier", record_offset).where(
        "is_ragged"
    )
    ragged_splits_df = scratch.hold(
        ragged_splits_df.select("file_id", "start", "earlier")
    )
    affected_dataset = replace(
        dataset, files=dataset.files.join(ragged_splits_df, "file_id", "left_semi")
    )
    return (
        affected_dataset.records()
        .where(is_ragged)
        .join(ragged_splits_df, ["file_id", "start"])
        .select(
            "file_path",
            (F.col("earlier") + F.col("number") + 1).alias("record_number"),
            "field_count",
            width.alias("header_count"),
            F.when(has_extra_fields, "dropped").otherwise("padded").alias("outcome"),
            F.when(has_extra_fields, F.col("fields")).alias("fields"),
        )
    )


def detect_schema_drift(files_df: DataFrame) -> DataFrame:
    """Compare each file's `columns` with its table's most common schema; ties go to the lowest path."""
    schemas_df = files_df.groupBy("table_name", "columns").agg(
        (-F.count("*")).alias("rarity"), F.min("file_path").alias("first_file")
    )
    expected_schemas_df = schemas_df.groupBy("table_name").agg(
        F.min_by("columns", F.struct("rarity", "first_file")).alias("usual")
    )
    actual = F.col("columns")
    expected = F.col("usual")

    def exclude_names(names: Column, excluded: Column) -> Column:
        return F.filter(names, lambda name: ~F.array_contains(excluded, name))

    return (
        lookup_join(files_df, expected_schemas_df, "table_name")
        .where(actual != expected)
        .select(
            "file_path",
            "table_name",
            exclude_names(expected, actual).alias("missing_columns"),
            exclude_names(actual, expected).alias("extra_columns"),
            (
                F.array_intersect(actual, expected)
                != F.array_intersect(expected, actual)
            ).alias("reordered"),
        )
    )


def audit_encodings(folder: CsvFolder) -> DataFrame:
    """Compute per-file encoding statistics in a single scan, using map-side aggregation.

    For a file that cannot be opened, every column except the path is null.
    """
    listing_df = folder.listing()
    block_stats_df = (
        folder.lines(SplitPlan.of(listing_df))
        .groupBy("file_id", "start")
        .agg(*line_statistics())
    )
    file_stats_df = block_stats_df.groupBy("file_id").agg(
        *[F.sum(name).alias(name) for name in block_stats_df.columns[2:]]
    )
    size = F.col("size")
    invalid_lines = F.when(F.isnotnull(size), F.coalesce("invalid_lines", F.lit(0)))
    # A file containing only a byte-order mark has one line, which the reader does not emit.
    line_count = F.greatest("line_count", (size > 0).cast("bigint"))
    return listing_df.join(file_stats_df, "file_id", "left").select(
        "file_path",
        size.alias("byte_count"),
        line_count.alias("line_count"),
        invalid_lines.alias("invalid_lines"),
        F.when(F.isnotnull(size), F.col("mark").eqNullSafe(UTF_8)).alias("has_bom"),
        F.when(F.isnotnull(size), utf8_or_fallback_encoding(invalid_lines)).alias(
            "encoding"
        ),
        F.try_divide(line_count - invalid_lines, line_count).alias("valid_share"),
    )
