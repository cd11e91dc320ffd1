"""Projections, filters, unions and sorts shared by models and reports."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.keys import all_not_null


def project_rename(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Select only the columns in `renames` and rename each to its mapped name."""
    return df.select(*renames).toDF(*renames.values())


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with per-column defaults. Empty strings are left unchanged."""
    return df.fillna(dict(defaults))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows in which any of `keys` is null."""
    return df.where(all_not_null(keys))


def filter_equals(df: DataFrame, conditions: Mapping[str, Any]) -> DataFrame:
    """Keep rows that match all equality `conditions`. Nulls never match."""
    if not conditions:
        return df
    return df.where(
        reduce(operator.and_, (F.col(c) == v for c, v in conditions.items()))
    )


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. `pad` fills missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def union_shards(shards: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the shards, recording each row's shard name in `label_col`."""
    return union_all(
        df.withColumn(label_col, F.lit(name)) for name, df in shards.items()
    )


def union_literal_rows(
    df: DataFrame, literals: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Append a few literal rows to `df`, filling omitted columns with nulls."""
    literal_structs = [
        F.struct(
            *[F.lit(row.get(f.name)).cast(f.dataType).alias(f.name) for f in df.schema]
        )
        for row in literals
    ]
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    return df.unionByName(single_row_df.select(F.inline(F.array(*literal_structs))))


def flatten_hierarchy(
    df: DataFrame, levels: Sequence[tuple[DataFrame, str]]
) -> DataFrame:
    """Left-join the leaf rows in `df` to each hierarchy level on its key, from the bottom up.

    The output key column comes from the parent, so it is null for orphan rows. Duplicate parent
    keys duplicate their child rows.
    """
    for parent_df, key in levels:
        keyed_parent_df = parent_df.withColumn("_parent", F.col(key))
        df = (
            df.join(keyed_parent_df, key, "left")
            .drop(key)
            .withColumnRenamed("_parent", key)
        )
    return df


def sort_result(
    df: DataFrame, descending: Sequence[str] = (), ascending: Sequence[str] = ()
) -> DataFrame:
    """Sort by the `descending` columns, then by the `ascending` ones, with nulls last."""
    return df.orderBy(
        *map(F.desc_nulls_last, descending), *map(F.asc_nulls_last, ascending)
    )


def top_k(df: DataFrame, measure: str, k: int, ties: Sequence[str] = ()) -> DataFrame:
    """Return the top `k` rows, sorted by `measure` descending. Each task keeps only its top `k`."""
    return sort_result(df, [measure], ties).limit(k)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their row number in `position`.

    Spark also applies the limit before the shuffle, so each task shuffles at most `k` rows per
    group, regardless of group size.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest `version_cols` per key, using map-side partial aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*version_cols))
    return df.groupBy(*keys).agg(latest_row.alias("_row")).select(*keys, "_row.*")


def lowest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the lowest row per key by `order_by` (nulls last), breaking ties on all other columns."""
    value_cols = [name for name in df.columns if name not in keys]
    sort_keys = [F.struct(F.isnull(name), name) for name in order_by]
    lowest_row = F.min(F.struct(*sort_keys, F.struct(*value_cols).alias("row")))["row"]
    return df.groupBy(*keys).agg(lowest_row.alias("_row")).select(*keys, "_row.*")
