"""MinHash signatures of word shingles, and LSH keys that put similar signatures in the same bucket."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    random_constants,
    mix64,
    sizes_to_offsets,
)

_INDEX_BITS = 12
_INDEX_MASK = (1 << _INDEX_BITS) - 1


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, permutations: int
) -> np.ndarray:
    """Return each shingle set's minimum hash per permutation, or the maximum uint32 if it is empty.

    The permutations are `a * x + b` modulo 2 ** 32 with an odd `a`. Their high bits, which determine
    the ordering, form the universal multiply-shift hash family.
    """
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    factors = random_constants(permutations, seed=1).astype(np.uint32) | np.uint32(1)
    addends = random_constants(permutations, seed=2).astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    minhashes = np.full(
        (permutations, len(offsets) - 1), np.iinfo(np.uint32).max, np.uint32
    )
    permuted = np.empty_like(values)
    for row, factor, addend in zip(minhashes, factors, addends):
        np.multiply(values, factor, out=permuted)
        permuted += addend
        row[non_empty] = np.minimum.reduceat(permuted, starts)
    return minhashes.T


def pack_signatures(signatures: np.ndarray) -> pa.Array:
    """Serialise a signature matrix to a binary column with one value per row."""
    data = np.ascontiguousarray(signatures)
    row_bytes = data.shape[1] * data.itemsize
    return to_binary_array(data.ravel(), row_bytes * np.arange(len(data) + 1)).cast(
        pa.binary()
    )


def hamming_distance_bound(
    permutations: int, similarity: float, miss_rate: float
) -> int:
    """Return the Hamming distance that a pair at `similarity` exceeds with probability <= `miss_rate`."""
    tail_probability = 0.0
    for distance in range(permutations, 0, -1):
        probability = (1 - similarity) ** distance * similarity ** (
            permutations - distance
        )
        tail_probability += math.comb(permutations, distance) * probability
        if tail_probability > miss_rate:
            return distance
    return 0


@dataclass(frozen=True)
class LshIndex:
    """LSH scheme that defines how signatures are computed and which pairs are candidates.

    A signature has one symbol per permutation: the low `bits` of its MinHash value. Each entry of
    `keys` lists signature positions. Two signatures are a candidate pair if they match on all
    positions of some key and differ in at most `max_distance` symbols.
    """

    width: int
    similarity: Fraction
    permutations: int
    bits: int
    max_distance: int
    keys: tuple[tuple[int, ...], ...]

    def __post_init__(self):
        if (
            self.width < 1
            or not 0 < self.similarity <= 1
            or self.bits not in (8, 16, 32)
        ):
            raise ValueError(
                "need a positive width, a similarity in (0, 1] and 8, 16 or 32 bits"
            )
        if not 0 < len(self.keys) <= _INDEX_MASK or not all(self.keys):
            raise ValueError(f"need from 1 to {_INDEX_MASK} keys, each with a position")

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pack_signatures(
            compute_minhashes(shingles, offsets, self.permutations).astype(self._symbol)
        )

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        return (
            to_byte_buffer(signatures)[0]
            .view(self._symbol)
            .reshape(-1, self.permutations)
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each signature's symbols per key into a bucket id whose low bits are the key index."""
        symbols = mix64(signatures + random_constants(self.permutations, seed=3))
        starts = sizes_to_offsets([len(key) for key in self.keys])[:-1]
        hashes = np.add.reduceat(symbols[:, np.concatenate(self.keys)], starts, axis=1)
        return hashes.view(np.int64) << _INDEX_BITS | np.arange(len(self.keys))

    def may_link(
        self, mismatches: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair passes both the Hamming distance and set size ratio filters."""
        passes_size_filter = self.reaches(
            np.minimum(sizes, other_sizes), np.maximum(sizes, other_sizes)
        )
        return passes_size_filter & (
            np.count_nonzero(mismatches, axis=1) <= self.max_distance
        )

    def meet_first(self, mismatches: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Return whether each pair is in its first shared bucket, so that it is compared only once."""
        mismatches_per_key = mismatches.astype(np.float32) @ self._positions
        return mismatches_per_key.argmin(axis=1) == buckets & _INDEX_MASK

    def reaches(self, numerator, denominator):
        """Return whether `numerator / denominator >= similarity`, using integer arithmetic."""
        return (
            numerator * self.similarity.denominator
            >= denominator * self.similarity.numerator
        )

    @property
    def _symbol(self) -> np.dtype:
        return np.dtype(f"<u{self.bits // 8}")

    @cached_property
    def _positions(self) -> np.ndarray:
        matrix = np.zeros((self.permutations, len(self.keys)), np.float32)
        for key_index, key in enumerate(self.keys):
            matrix[list(key), key_index] = 1
        return matrix


def as_fraction(similarity: float) -> Fraction:
    """Convert a decimal such as 0.85 to the exact fraction it denotes."""
    return Fraction(similarity).limit_denominator(1_000_000)
