"""Filter a table by a key set that is too large to broadcast, without shuffling the whole table.

A size-bounded Bloom filter is built from the keys and broadcast instead. Rows that fail the filter
cannot match any key, so only the remaining rows go through the exact join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.sizing import estimated_bytes

# A saturated filter sends more false positives to the join, but never gives false negatives.
_MAX_FILTER_WORDS = 1 << 21
_KEY_BYTES_PER_WORD = 32
_BITS_PER_KEY = 4


def split_by_keys(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows that may match `keys_df` on its columns and rows that definitely do not.

    Returns `(df, None)` if the join can broadcast the keys directly, if broadcasts are disabled, or
    if the column types differ, since equal values would then hash differently.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    key_bytes = estimated_bytes(keys_df)
    if (
        threshold < 0
        or key_bytes <= threshold
        or not set(keys_df.dtypes) <= set(df.dtypes)
    ):
        return df, None
    num_words = min(_MAX_FILTER_WORDS, key_bytes // _KEY_BYTES_PER_WORD + 1)
    word_index = F.shiftrightunsigned("_hash", 6 * _BITS_PER_KEY) % num_words
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    mask = F.expr(" | ".join(bit_exprs))
    key_hashes = keys_df.select(F.xxhash64(*keys_df.columns).alias("_hash"))
    bloom_filter = key_hashes.groupBy(word_index.alias("_filter_word")).agg(
        F.bit_or(mask).alias("_filter_bits")
    )
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys_df.columns))
    might_match = (word_index == F.col("_filter_word")) & (
        mask.bitwiseAND(F.col("_filter_bits")) == mask
    )
    return tuple(
        hashed_df.join(F.broadcast(bloom_filter), might_match, how).drop("_hash")
        for how in ("left_semi", "left_anti")
    )


def having_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys_df` on all columns of `keys_df`."""
    return split_by_keys(df, keys_df)[0].join(keys_df, keys_df.columns, "left_semi")
