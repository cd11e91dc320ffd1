"""Schema inference over all values of a table, without sampling."""

from __future__ import annotations

import operator
from collections import defaultdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starloom.functions.numbers import narrowest_type
from starloom.ingest.exports import LOADED, CsvDataset, record_count_aggregates
from starloom.ingest.names import normalize_nulls
from starloom.sources.scratch import ScratchDir

# Each value yields a bitmask of incompatible types, and a column gets the first candidate type
# that no value excludes. Dates remain strings and are left for the models to parse.
_NOT_BIGINT, _NOT_DOUBLE, _NOT_BOOLEAN = 1, 2, 4
CANDIDATE_TYPE_BITS = {
    "bigint": _NOT_BIGINT,
    "double": _NOT_DOUBLE,
    "boolean": _NOT_BOOLEAN,
}
_EXCLUDED_TYPE_MASKS = {
    "bigint": _NOT_BOOLEAN,
    "double": _NOT_BIGINT | _NOT_BOOLEAN,
    "boolean": _NOT_BIGINT | _NOT_DOUBLE,
    "string": _NOT_BIGINT | _NOT_DOUBLE | _NOT_BOOLEAN,
}


class InferredColumn(NamedTuple):
    """A column and its inferred type. Case variants of a name are merged under the first one."""

    spellings: list[str]
    kind: str


class TableSchema(NamedTuple):
    table_name: str
    columns: list[InferredColumn]
    row_count: int


def resolve_column_type(excluded_mask: int) -> str:
    """Return the first type not excluded by the bitmask, or 'double' for an all-null column."""
    if not excluded_mask:
        return "double"
    return next(
        (name for name, bit in CANDIDATE_TYPE_BITS.items() if not excluded_mask & bit),
        "string",
    )


def excluded_type_mask(value: Column) -> Column:
    """Return the bitmask of types incompatible with a value, or 0 for null."""
    return F.when(F.isnull(value), 0).otherwise(
        narrowest_type(value, _EXCLUDED_TYPE_MASKS)
    )


def column_type_expr(excluded_mask: Column) -> Column:
    """Build the column expression equivalent of `resolve_column_type`."""
    types_by_mask = F.lit(
        [
            resolve_column_type(mask)
            for mask in range(sum(CANDIDATE_TYPE_BITS.values()) + 1)
        ]
    )
    return F.get(types_by_mask, excluded_mask)


def with_type_stats(
    dataset: CsvDataset, records_df: DataFrame, scratch: ScratchDir
) -> CsvDataset:
    """Add per-file record counts and column type statistics (`evidence`) to the dataset.

    `evidence` has one entry per column position (`place`), with a `ruled_out` bitmask and a
    `value_count`. It is computed in a single pass with map-side aggregation. Every record has a
    first field, so the record counts at position 0 cover the whole file.
    """
    value = F.when(
        F.col("field_count") <= F.col("width"), normalize_nulls(F.col("field"))
    )
    stat_cols = ("place", "ruled_out", "value_count")
    position_stats_df = (
        records_df.select("*", F.posexplode("fields").alias("place", "field"))
        .withColumn("value", value)
        .groupBy("file_id", "place")
        .agg(
            F.bit_or(excluded_type_mask(F.col("value"))).alias("ruled_out"),
            F.count("value").alias("value_count"),
            *record_count_aggregates(),
        )
    )
    count_cols = [
        name
        for name in position_stats_df.columns
        if name not in ("file_id", *stat_cols)
    ]
    file_stats_df = position_stats_df.groupBy("file_id").agg(
        F.sort_array(F.collect_list(F.struct(*stat_cols))).alias("evidence"),
        *[F.min_by(name, "place").alias(name) for name in count_cols],
    )
    return dataset.with_counts(file_stats_df, scratch)


def aggregate_column_stats(files: DataFrame) -> DataFrame:
    """Aggregate the type statistics of loaded files by `table_name` and `column_name`.

    Each row has the combined `ruled_out` bitmask, the value and null counts, and the column's
    lowest position (`place`).
    """
    exploded_df = files.where(F.col("status") == LOADED).selectExpr(
        "table_name",
        "kept_rows",
        "evidence",
        "posexplode(columns) AS (place, column_name)",
    )
    column_stats_df = exploded_df.groupBy("table_name", "column_name").agg(
        F.expr("bit_or(coalesce(get(evidence, place).ruled_out, 0)) AS ruled_out"),
        F.expr("sum(coalesce(get(evidence, place).value_count, 0)) AS value_count"),
        F.min("place").alias("place"),
        # Each file has exactly one column at position 0, so these sum to the table's row count.
        F.expr("sum(kept_rows) FILTER (WHERE place = 0) AS leading_rows"),
    )
    table_row_count = F.sum("leading_rows").over(Window.partitionBy("table_name"))
    null_count = table_row_count - F.col("value_count")
    return column_stats_df.withColumn("null_count", null_count).drop("leading_rows")


def column_types(files: DataFrame) -> DataFrame:
    """Return the inferred type, value count and null count for each column of each loaded table."""
    return aggregate_column_stats(files).select(
        "table_name",
        "column_name",
        column_type_expr(F.col("ruled_out")).alias("column_type"),
        "value_count",
        "null_count",
    )


def table_schemas(files: DataFrame) -> dict[str, TableSchema]:
    """Infer the schema of every table that has a loaded file.

    Only one row per table column is collected to the driver, regardless of the number of files.
    """
    stats_by_table: dict[str, dict[str, list[Row]]] = defaultdict(
        lambda: defaultdict(list)
    )
    stats = aggregate_column_stats(files).collect()
    for column in sorted(stats, key=lambda column: (column.place, column.column_name)):
        stats_by_table[column.table_name][column.column_name.lower()].append(column)

    def merge_variants(variants: list[Row]) -> InferredColumn:
        mask = reduce(operator.or_, (column.ruled_out for column in variants))
        return InferredColumn(
            [column.column_name for column in variants], resolve_column_type(mask)
        )

    row_counts = {
        column.table_name: column.value_count + column.null_count for column in stats
    }
    return {
        table: TableSchema(
            table,
            [merge_variants(variants) for variants in columns.values()],
            row_counts[table],
        )
        for table, columns in stats_by_table.items()
    }
