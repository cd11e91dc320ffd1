"""Range partitioning and ordered scans that never put a whole table or hot key in one task.

A window sorts each of its groups in one task. These operators instead range-partition the data
into slices of similar size, scan each independently, and combine them using one row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.sizing import partitions_for_sort
from starloom.session import shuffle_partitions
from starloom.sources.scratch import ScratchDir

SLICE_COLUMN = "_slice"


def partition_by_range(
    df: DataFrame, keys: Sequence[str], sizing_df: DataFrame | None = None
) -> DataFrame:
    """Range-partition `df` by `keys` into partitions small enough to sort in memory.

    Ties are broken by input partition ID, so a hot key or a large number of nulls spans several
    partitions. A large input is counted first; pass `sizing_df` to use a DataFrame of similar size
    that is cheaper to count.
    """
    num_partitions = partitions_for_sort(df if sizing_df is None else sizing_df)
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.repartitionByRange(
        *filter(None, [num_partitions]), *keys, "_origin"
    ).drop("_origin")


def assign_range_slices(
    df: DataFrame, order_by: Sequence[Column | str], scratch: ScratchDir
) -> DataFrame:
    """Assign slice IDs to ranges of `order_by`, materialised because range bounds are sampled."""
    partitioned_df = df.repartitionByRange(*order_by)
    return scratch.hold(partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    scratch: ScratchDir,
) -> tuple[DataFrame, dict]:
    """Add each amount's inclusive cumulative sum. `order_by` must define a total order.

    Also returns the amounts' grand totals, which are 0 for empty input. Amounts must not be null.
    """
    sliced_df = assign_range_slices(df, order_by, scratch)
    sum_aggs = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    subtotals = sliced_df.groupBy(SLICE_COLUMN).agg(*sum_aggs)
    # Safe to collect: one row per slice, and no more slices than shuffle partitions.
    by_slice = {row[SLICE_COLUMN]: row for row in subtotals.collect()}
    slice_ids = range(max(by_slice, default=0) + 1)
    running_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols, totals = {}, {}
    for name, amount in amounts.items():
        dtype = subtotals.schema[name].dataType.simpleString()
        slice_sums = (
            by_slice[slice_id][name] if slice_id in by_slice else 0
            for slice_id in slice_ids
        )
        *offsets, totals[name] = accumulate(slice_sums, initial=0)
        # Use a single string literal, since a list literal becomes one expression per slice.
        offset_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
            f"array<{dtype}>"
        )
        running_cols[name] = (
            F.get(offset_array, F.col(SLICE_COLUMN))
            + F.sum(amount).over(running_window)
        ).cast(dtype)
    return sliced_df.withColumns(running_cols).drop(SLICE_COLUMN), totals


def has_hot_key(df: DataFrame, key: str, limit: int) -> bool:
    """Return whether any key has more than `limit` rows."""
    return df.groupBy(key).count().where(F.col("count") > limit).count() > 0


def with_lag_and_lead(
    df: DataFrame, key: str, order_col: str, value: Column
) -> DataFrame:
    """Add the lag (`_previous`) and lead (`_next`) of `value` and the row number (`_number`) per key.

    `order_col` must be unique within a key, and `value` must not be null: wrap it in a struct.
    If a key may be hot, first apply `assign_range_slices` on `key` and `order_col`.
    """
    partition_cols = [key, SLICE_COLUMN] if SLICE_COLUMN in df.columns else [key]
    row_window = Window.partitionBy(*partition_cols).orderBy(order_col)
    windowed_df = df.withColumns(
        {
            "_previous": F.lag(value).over(row_window),
            "_next": F.lead(value).over(row_window),
            "_number": F.row_number().over(row_window),
        }
    )
    if SLICE_COLUMN not in df.columns:
        return windowed_df
    slice_window = Window.partitionBy(key).orderBy(SLICE_COLUMN)
    slice_boundaries = (
        df.groupBy(*partition_cols)
        .agg(
            F.min_by(value, F.struct(order_col)).alias("first"),
            F.max_by(value, F.struct(order_col)).alias("last"),
            F.count("*").alias("size"),
        )
        .select(
            *partition_cols,
            F.lag("last").over(slice_window).alias("_before"),
            F.lead("first").over(slice_window).alias("_after"),
            (F.sum("size").over(slice_window) - F.col("size")).alias("_offset"),
        )
    )
    adjusted_cols = {
        "_previous": F.coalesce("_previous", "_before"),
        "_next": F.coalesce("_next", "_after"),
        "_number": (F.col("_number") + F.col("_offset")).cast("int"),
    }
    return (
        windowed_df.join(slice_boundaries, partition_cols)
        .withColumns(adjusted_cols)
        .drop("_before", "_after", "_offset")
    )


def repartition_by_weight(
    df: DataFrame, key: str, weight: Column, scratch: ScratchDir
) -> DataFrame:
    """Balance total `weight` across partitions. A row above the per-partition average gets its own."""
    num_partitions = shuffle_partitions(df.sparkSession)
    weighted_df = df.withColumn("_weight", weight.cast("long"))
    amounts = {"_end": F.col("_weight")}
    cumulative_df, totals = running_totals(
        weighted_df, [F.desc("_weight"), key], amounts, scratch
    )
    start_fraction = (F.col("_end") - F.col("_weight")) / max(totals["_end"], 1)
    partition_id = F.least(
        (start_fraction * num_partitions).cast("int"), F.lit(num_partitions - 1)
    )
    return cumulative_df.repartitionById(num_partitions, partition_id).drop(
        "_weight", "_end"
    )
