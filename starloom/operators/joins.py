"""Skew-aware joins that broadcast only after a size check and otherwise salt hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import shuffle_partitions
from starloom.sources.layout import quoted

# Lower and upper bounds on the number of keys the top-k sketch tracks.
_TRACKED_KEYS = 10_000
_MOST_TRACKED_KEYS = 1_000_000

# Salts are hash-partitioned and can collide. Using several per partition evens out the load.
_SALTS_PER_PARTITION = 4


def fits_in_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the session's broadcast threshold.

    The optimizer's size estimate is reliable for a scan, but for a join it multiplies the input
    sizes. An estimate above the threshold is therefore verified by measuring the rows.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold < 0:
        return False
    if (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    ):
        return True
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 8 * len(df.columns)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Build a predicate for the `key` values with more rows than an average shuffle partition.

    Hot keys come from a top-k sketch of the key's hash, so any key type works and nulls count too.
    """
    key_hash = F.xxhash64(key)
    # There cannot be more hot keys than partitions.
    num_partitions = shuffle_partitions(df.sparkSession)
    num_tracked = min(max(10 * num_partitions, _TRACKED_KEYS), _MOST_TRACKED_KEYS)
    sketch_args = F.lit(min(num_partitions, num_tracked)), F.lit(num_tracked)
    top_keys, row_count = df.agg(
        F.call_function("approx_top_k", key_hash, *sketch_args), F.count("*")
    ).first()
    avg_partition_rows = row_count / num_partitions
    return key_hash.isin(
        [entry["item"] for entry in top_keys if entry["count"] > avg_partition_rows]
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table: 'inner', 'left', 'left_semi' or 'left_anti'.

    Broadcasts the lookup table if it is small enough, and otherwise falls back to `salted_join`.
    """
    if fits_in_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    hot: Column | None = None,
) -> DataFrame:
    """Join on `key`, salting the rows of each `hot` key to spread them across all partitions.

    The lookup rows of a hot key are replicated for every salt. If no `hot` predicate is given, hot
    keys are detected in an extra pass over `df`. The salt is a hash of the whole row, so drop
    unneeded columns first.
    """
    num_salts = _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    hot = is_hot_key(df, key) if hot is None else hot
    # Unlike a random salt, row content and input partition are deterministic across task retries.
    hashable_cols = [
        df[quoted(name)] for name, dtype in df.dtypes if "map<" not in dtype
    ]
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *hashable_cols), F.lit(num_salts)
    ).cast("int")
    salted_df = df.withColumn("_salt", F.when(hot, salt).otherwise(0))
    salt_values = F.sequence(F.lit(0), F.when(hot, num_salts - 1).otherwise(0))
    replicated_df = lookup_df.where(F.isnotnull(key)).withColumn(
        "_salt", F.explode(salt_values)
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def with_group_minimum(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each group's minimum `value_col` as `output_col`. The columns involved must not be null.

    A window would sort an entire group in one task. Instead, groups are salted by `value_col` and
    only their partial minima are combined.
    """
    num_salts = _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(value_col), F.lit(num_salts)))
    partial_minima = salted_df.groupBy(*group_cols, "_salt").agg(
        F.min(value_col).alias(output_col)
    )
    group_minima = partial_minima.groupBy(*group_cols).agg(
        F.min(output_col).alias(output_col), F.collect_list("_salt").alias("_salt")
    )
    salted_minima = group_minima.withColumn("_salt", F.explode("_salt"))
    return salted_df.join(salted_minima, [*group_cols, "_salt"]).drop("_salt")


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Join each event to its key's latest state at or before `time_col`, or to nulls if none.

    A state with a null `time_col` is valid from the beginning. Events and states are unioned and
    sorted once, so each event matches at most one state. Pre-aggregate both to one row per key and
    coarse time unit, such as a day, to bound the number of rows one key sends to a task.
    """
    state_cols = [name for name in states.columns if name not in (key, time_col)]
    packed_states = states.select(key, time_col, F.struct(*state_cols).alias("_state"))
    timeline = events.withColumn("_is_event", F.lit(True)).unionByName(
        packed_states.withColumn("_is_event", F.lit(False)), allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(time_col, "_is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = timeline.withColumn(
        "_state", F.last("_state", ignorenulls=True).over(running_window)
    )
    return filled_df.where("_is_event").select(*events.columns, "_state.*")
