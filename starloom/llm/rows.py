"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.bloom import build_bloom_predicate

ROW_COLUMN = "row"


def wrap_rows(rows: DataFrame, **helper_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct so they cannot collide with the helper columns."""
    aliased = (column.alias(name) for name, column in helper_columns.items())
    return rows.select(F.struct("*").alias(ROW_COLUMN), *aliased)


def unwrap_rows(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the `row` struct and append the result columns, replacing any of the same name."""
    passthrough = [
        name
        for name in rows.schema[ROW_COLUMN].dataType.names
        if name.lower() not in result_columns
    ]
    aliased = (column.alias(name) for name, column in result_columns.items())
    return rows.select(
        *(F.col(ROW_COLUMN)[name].alias(name) for name in passthrough), *aliased
    )


def transform_matching_rows(
    rows: DataFrame,
    key: Column,
    keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` to the rows whose `key` is in `keys`, without shuffling the rest.

    `transform` receives wrapped rows with a `key` column. These include a few Bloom filter false
    positives, which it must return unchanged.
    """
    might_match = build_bloom_predicate(keys)("key")
    keyed = wrap_rows(rows, key=key)
    transformed = transform(keyed.where(might_match)).select(ROW_COLUMN)
    return unwrap_rows(keyed.where(~might_match).select(ROW_COLUMN).union(transformed))
