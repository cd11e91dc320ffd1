"""Inspect the output of each loader step for a folder, without loading anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.ingest.exports import LOADED, CsvDataset, read_file_headers
from starloom.ingest.lines import CsvFolder
from starloom.ingest.names import normalize_nulls
from starloom.sources.scratch import ScratchDir


def trace_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fields of every data record, before filtering, null normalization or casting."""
    return _locate_dataset(spark, folder).records().select("file_path", "fields")


def trace_decoding(spark: SparkSession, folder: str) -> DataFrame:
    """Count decoded values that contain non-ASCII characters, to help spot encoding errors."""
    return (
        _locate_dataset(spark, folder)
        .records("table_name")
        .withColumn("value", F.explode("fields"))
        .where(F.octet_length("value") > F.length("value"))
        .groupBy("table_name", "encoding", "value")
        .agg(F.count("*").alias("value_count"))
    )


def trace_ragged_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the kept, padded (a subset of kept) and dropped row counts per file with a header."""
    files = _read_dataset(spark, folder).files.where(F.isnotnull("header"))
    return files.select("file_path", "kept_rows", "padded_rows", "dropped_rows")


def trace_unloaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return files that produce no rows: skipped for having none, or failed with a `problem`."""
    files = _read_dataset(spark, folder).files.where(F.col("status") != LOADED)
    return files.select("file_path", "table_name", "status", "problem")


def trace_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each missing-value marker is converted to null in each column."""
    return (
        _locate_dataset(spark, folder)
        .kept_records("table_name", "columns")
        .select(
            "table_name", "columns", F.posexplode("fields").alias("place", "marker")
        )
        .where(normalize_nulls(F.col("marker")).isNull())
        .groupBy(
            "table_name",
            F.get("columns", F.col("place")).alias("column_name"),
            "marker",
        )
        .agg(F.count("*").alias("value_count"))
    )


def trace_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw column name in a table's headers to its cleaned name."""
    name_pairs = F.inline(F.arrays_zip("header", "columns")).alias(
        "written_name", "column_name"
    )
    name_mappings = read_file_headers(
        CsvFolder(spark, folder), ScratchDir(spark)
    ).select("table_name", name_pairs)
    return name_mappings.groupBy(*name_mappings.columns).agg(
        F.count("*").alias("header_count")
    )


def _read_dataset(spark: SparkSession, folder: str) -> CsvDataset:
    return CsvDataset.read(CsvFolder(spark, folder), ScratchDir(spark))


def _locate_dataset(spark: SparkSession, folder: str) -> CsvDataset:
    return CsvDataset.locate(CsvFolder(spark, folder), ScratchDir(spark))
