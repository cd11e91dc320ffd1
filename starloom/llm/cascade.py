"""Exact set membership using a Bloom filter cascade.

Level 0 stores the member keys. Level 1 stores level 0's false positives among the rest of the
universe, level 2 stores level 1's false positives among the members, and so on until a level has
no false positives. A key is a member if it passes an odd number of consecutive levels, starting
from level 0. See Larisch et al., "CRLite" (2017).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_list_array,
    random_constants,
    flatten_lists,
    mix64,
    to_uint64,
)
from starloom.llm.bloom import BloomFilter, build_bloom_filter
from starloom.llm.sharing import share
from starloom.sources.scratch import ScratchDir

_FALSE_POSITIVE_RATE = 1 / 16
_MAX_LEVELS = 64


def build_cascade(members: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Build the Bloom filter levels that separate `members` from all other keys in `universe`.

    Both inputs have a single string column, `key`, which may contain duplicates. Lookups of keys in
    neither input may return false positives. The first level is sized to produce about as many
    false positives as there are members, so the cascade's size depends mainly on the member count
    and very little on the size of the universe.
    """
    levels: list[BloomFilter] = []
    with ScratchDir(members.sparkSession) as scratch:
        included, excluded = scratch.hold(members.distinct()), universe
        universe_size = universe.agg(F.approx_count_distinct("key")).first()[0]
        while count := included.count():
            level = len(levels)
            if level == _MAX_LEVELS:
                raise ValueError(
                    f"{count} keys are not told apart by {level} Bloom filters"
                )
            fp_rate = (
                _FALSE_POSITIVE_RATE
                if level
                else min(_FALSE_POSITIVE_RATE, count / max(universe_size, 1))
            )
            levels.append(
                build_bloom_filter(
                    included.select(_hash_at_level(level)), fp_rate, count
                )
            )
            false_positives = excluded.where(
                _matches_level(members.sparkSession, levels[level], level)
            )
            if not level:
                false_positives = false_positives.distinct().join(
                    included, "key", "left_anti"
                )
            included, excluded = scratch.hold(false_positives), included
    return levels


def cascade_contains(
    spark: SparkSession, levels: Sequence[BloomFilter], keys: Column
) -> Column:
    """Map an array of keys to a boolean array indicating whether each key is in the cascade."""
    shared_levels = share(spark, list(levels))

    @F.arrow_udf("array<boolean>")
    def lookup(primary_lists: pa.Array, secondary_lists: pa.Array) -> pa.Array:
        primary, offsets = flatten_lists(primary_lists)
        primary = to_uint64(primary)
        secondary = to_uint64(secondary_lists.flatten())
        is_member = np.zeros(len(primary), bool)
        active = np.arange(len(primary))
        for level, bloom in enumerate(shared_levels.value):
            active = active[
                bloom.contains(
                    _combine_hashes(primary[active], secondary[active], level)
                )
            ]
            is_member[active] = level % 2 == 0
        return to_list_array(is_member, offsets)

    return lookup(
        *(
            F.transform(keys, hash_func)
            for hash_func in (_primary_hash, _secondary_hash)
        )
    )


def _primary_hash(key: Column) -> Column:
    return F.xxhash64(key)


def _secondary_hash(key: Column) -> Column:
    return F.xxhash64(F.lit(1), key)


def _combine_hashes(
    primary: np.ndarray, secondary: np.ndarray, level: int
) -> np.ndarray:
    """Derive a per-level hash so that a collision at one level does not carry over to the next."""
    return primary ^ mix64(secondary + random_constants(1, level))


def _hash_at_level(level: int) -> Column:
    @F.arrow_udf("long")
    def combine(primary: pa.Array, secondary: pa.Array) -> pa.Array:
        return pa.array(
            _combine_hashes(to_uint64(primary), to_uint64(secondary), level).view(
                np.int64
            )
        )

    return combine(_primary_hash(F.col("key")), _secondary_hash(F.col("key"))).alias(
        "hash"
    )


def _matches_level(spark: SparkSession, bloom: BloomFilter, level: int) -> Column:
    shared_bloom = share(spark, bloom)

    @F.arrow_udf("boolean")
    def contains(hashes: pa.Array) -> pa.Array:
        return pa.array(shared_bloom.value.contains(to_uint64(hashes)))

    return contains(_hash_at_level(level))
