"""Bloom filters built with Spark, used to pre-filter documents before a shuffle."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import GOLDEN_GAMMA, to_list_array, mix64, to_uint64
from starloom.llm.sharing import share

# Cap the filter size to bound the data collected to the driver and broadcast.
MAX_FILTER_BYTES = 64 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit keys whose lookups may return false positives."""

    words: np.ndarray
    probes: int

    def contains(self, keys: np.ndarray) -> np.ndarray:
        bits = self.words.view(np.uint8)
        candidates = np.arange(len(keys))
        for probe in range(self.probes):
            positions = _bit_positions(keys[candidates], probe, 64 * len(self.words))
            candidates = candidates[bits[positions >> 3] >> (positions & 7) & 1 == 1]
        found = np.zeros(len(keys), bool)
        found[candidates] = True
        return found


def _bit_positions(keys: np.ndarray, probe: int, num_bits: int) -> np.ndarray:
    salt = np.uint64((probe + 1) * int(GOLDEN_GAMMA) % 2**64)
    return (mix64(keys + salt) & np.uint64(num_bits - 1)).view(np.int64)


def build_bloom_filter(
    keys: DataFrame, error_rate: float, count: int | None = None
) -> BloomFilter:
    """Build a Bloom filter from a single-column DataFrame of longs with `count` distinct values.

    If the keys need more than `MAX_FILTER_BYTES` to meet `error_rate`, the false positive rate is
    higher than requested. There are never false negatives.
    """
    key = F.col(keys.columns[0])
    if count is None:
        count = keys.agg(F.approx_count_distinct(key)).first()[0]
    optimal_bits = -max(count, 1) * math.log(error_rate) / math.log(2) ** 2
    num_bits = min(
        max(64, 2 ** math.ceil(math.log2(optimal_bits))), 8 * MAX_FILTER_BYTES
    )
    optimal_probes = round(num_bits / max(count, 1) * math.log(2))
    num_probes = max(1, min(optimal_probes, math.ceil(-math.log2(error_rate))))

    @F.arrow_udf("array<long>")
    def compute_positions(column: pa.Array) -> pa.Array:
        positions = [
            _bit_positions(to_uint64(column), probe, num_bits)
            for probe in range(num_probes)
        ]
        return to_list_array(
            np.column_stack(positions).ravel(), num_probes * np.arange(len(column) + 1)
        )

    nonzero_words = (
        keys.select(F.explode(compute_positions(key)).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_bits // 64, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(words, num_probes)


def build_bloom_predicate(
    keys: DataFrame, error_rate: float = 0.02
) -> Callable[[Column | str], Column]:
    """Return a UDF that tests for probable membership in `keys`, a single column of longs.

    Applying it as a filter before a join with `keys` avoids most of the shuffle without changing
    the result. It may return false positives, and returns false for null.
    """
    broadcast_filter = share(keys.sparkSession, build_bloom_filter(keys, error_rate))

    @F.arrow_udf("boolean")
    def might_contain(column: pa.Array) -> pa.Array:
        is_not_null = column.is_valid().to_numpy(zero_copy_only=False)
        return pa.array(
            broadcast_filter.value.contains(to_uint64(column)) & is_not_null
        )

    return might_contain
