"""Find values that do not match their column's declared type or dominant type.

A single `unknown` among a billion quantities becomes null in a declared column, and widens an
inferred column to string. In both cases, each record is given the list of field positions to check,
and only the values that fail the check are counted and shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.ingest.exports import CsvDataset
from starloom.ingest.inference import (
    CANDIDATE_TYPE_BITS,
    excluded_type_mask,
    column_type_expr,
)
from starloom.ingest.lines import CsvFolder
from starloom.ingest.names import FILE_PREFIX, normalize_nulls
from starloom.ingest.texts import (
    header_id,
    stage_records,
    select_kept_records,
    table_id,
)
from starloom.operators.joins import lookup_join
from starloom.sources.schemas import RAW_TABLES, Columns, camel_case
from starloom.sources.scratch import ScratchDir

_COLUMN_KEYS = ["table_name", "column_name"]


def csv_unfit_values(
    spark: SparkSession, folder: str, prefix: str = FILE_PREFIX
) -> DataFrame:
    """Return values that do not match their column's declared type and would be read as null.

    Each value is listed once per file and column, with its `occurrences`. All exports of the
    declared raw tables are scanned. Missing-value markers, dropped records and failed files are
    excluded; see `csv_bad_lines` and the load report for the latter two.
    """
    declared_schemas = {name.title(): columns for name, columns in RAW_TABLES.items()}
    exports = CsvDataset.locate(
        CsvFolder(spark, folder, prefix), ScratchDir(spark), list(declared_schemas)
    )
    return find_type_violations(exports, declared_schemas)


def find_type_violations(
    exports: CsvDataset, declared_schemas: Mapping[str, Columns]
) -> DataFrame:
    """Find values that violate `declared_schemas` (keyed by table), in one pass over all tables."""

    def build_type_check(table: str, name: str, data_type: str) -> Column:
        position = F.array_position("columns", camel_case(name)).cast("int") - 1
        metadata_cols = F.lit(name).alias("column_name"), F.lit(data_type).alias(
            "declared_type"
        )
        type_bit = F.when(
            F.col("table_name") == table, CANDIDATE_TYPE_BITS.get(data_type, 0)
        )
        return F.struct(position.alias("place"), type_bit.alias("bit"), *metadata_cols)

    all_checks = [
        build_type_check(table, *column)
        for table in declared_schemas
        for column in declared_schemas[table].items()
    ]
    applicable_checks = F.filter(
        F.array(*all_checks), lambda check: (check.bit > 0) & (check.place >= 0)
    )
    records = exports.kept_records("table_name", applicable_checks.alias("watched"))
    return _count_type_mismatches(records, "file_path", *_COLUMN_KEYS, "declared_type")


def type_outliers(
    spark: SparkSession, folder: str, prefix: str = FILE_PREFIX, min_percent: int = 90
) -> DataFrame:
    """Return the values that widened a column's inferred type, with their source files.

    A column's dominant type (`usual_type`) is the first of bigint, double and boolean that matches
    at least `min_percent` of its values across all of the table's files. Each mismatched value is
    listed once per file, with its `occurrences` and the `column_type` and `value_count` reported by
    `infer_column_types`. A column with no dominant type has no outliers. Missing values, dropped
    records and failed files are ignored.
    """
    if not 50 < min_percent <= 100:
        raise ValueError(
            "a usual type needs more than 50 and at most 100 percent of the values"
        )
    with ScratchDir(spark) as scratch:
        exports = CsvDataset.locate(CsvFolder(spark, folder, prefix), scratch).usable()
        staged_records = select_kept_records(stage_records(exports, scratch))
        return ScratchDir(spark).hold(
            find_outliers(staged_records, exports.files, min_percent, scratch)
        )


def find_outliers(
    staged_records: DataFrame, files: DataFrame, min_percent: int, scratch: ScratchDir
) -> DataFrame:
    """Find type outliers in the staged records of the given usable files.

    Values are first counted by type, and only mixed-type columns are checked in a second pass.
    Records are joined to their columns on `layout`, a low-cardinality hash of table and header.
    """
    staged_records = staged_records.select(
        "file_path", "fields", F.xxhash64("table_id", "header_id").alias("layout")
    )
    headers = files.select("table_name", "columns").distinct()
    positions = headers.select(
        "table_name",
        F.xxhash64(table_id(), header_id()).alias("layout"),
        F.posexplode("columns").alias("place", "column_name"),
    )
    mixed_columns = _find_mixed_type_columns(
        _count_values_by_type(staged_records).join(positions, ["layout", "place"]),
        min_percent,
    )
    checks_agg = F.collect_list(F.struct("place", *mixed_columns.columns)).alias(
        "watched"
    )
    checks_by_layout = scratch.hold(
        positions.join(mixed_columns, _COLUMN_KEYS).groupBy("layout").agg(checks_agg)
    )
    group_cols = *_COLUMN_KEYS, "column_type", "usual_type", "value_count", "file_path"
    return _count_type_mismatches(
        lookup_join(staged_records, checks_by_layout, "layout"), *group_cols
    )


def _count_type_mismatches(records: DataFrame, *group_cols: str) -> DataFrame:
    """Count values that fail a check in `watched`: a field position (`place`) and a type `bit`."""
    return (
        records.select("*", F.inline("watched"))
        .withColumn("field", F.get("fields", F.col("place")))
        .where(excluded_type_mask(F.col("field")).bitwiseAND(F.col("bit")) != 0)
        .groupBy(*group_cols, normalize_nulls(F.col("field")).alias("value"))
        .agg(F.count("*").alias("occurrences"))
        .where(F.isnotnull("value"))
    )


def _count_values_by_type(staged_records: DataFrame) -> DataFrame:
    """Count values by layout, field position and bitmask of excluded types."""
    return (
        staged_records.select("layout", F.posexplode("fields").alias("place", "field"))
        .withColumn("value", normalize_nulls(F.col("field")))
        .groupBy(
            "layout", "place", excluded_type_mask(F.col("value")).alias("ruled_out")
        )
        .count()
    )


def _find_mixed_type_columns(type_counts: DataFrame, min_percent: int) -> DataFrame:
    """Return columns with a value that does not match their `usual_type`, and that type's `bit`."""

    def count_mismatches(type_mask: int) -> Column:
        return F.expr(f"sum(if((ruled_out & {type_mask}) != 0, count, 0))")

    def type_if_dominant(data_type: str, type_bit: int) -> Column:
        is_dominant = (
            100 * count_mismatches(type_bit) <= (100 - min_percent) * value_count
        )
        return F.when(
            is_dominant,
            F.struct(
                F.lit(data_type).alias("usual_type"), F.lit(type_bit).alias("bit")
            ),
        )

    # Every non-null value excludes at least one type and nulls exclude none, so this counts non-nulls.
    value_count = count_mismatches(sum(CANDIDATE_TYPE_BITS.values()))
    column_stats = type_counts.groupBy(*_COLUMN_KEYS).agg(
        F.bit_or("ruled_out").alias("bits"),
        value_count.alias("value_count"),
        F.coalesce(
            *(type_if_dominant(*candidate) for candidate in CANDIDATE_TYPE_BITS.items())
        ).alias("usual"),
    )
    return column_stats.where("(bits & usual.bit) != 0").select(
        *_COLUMN_KEYS,
        column_type_expr(F.col("bits")).alias("column_type"),
        "usual.*",
        "value_count",
    )
