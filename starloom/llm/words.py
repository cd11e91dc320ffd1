"""Vectorised tokenisation of a text column into hashed words and word n-grams."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffer,
    hash_spans,
    mix64,
    sizes_to_offsets,
    segment_ids,
    iter_batch_slices,
    concat_ranges,
    segment_sums,
)

SPACE = ord(" ")
NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pN\pM]"

# Sized so that the arrays built from one chunk of text fit in the CPU cache.
_CHUNK_BYTES = 1 << 19


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separators to spaces."""
    return bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )


WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace.encode())
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about `chunk_bytes` bytes each, without splitting any text."""
    return iter_batch_slices(
        sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1),
        chunk_bytes,
    )


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each non-ASCII punctuation mark or symbol with a space."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), NON_ASCII_PUNCTUATION, " ")


@dataclass(frozen=True)
class Words:
    """Word hashes and byte sizes for a batch of texts, as flat arrays with per-text offsets."""

    hashes: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION) -> Words:
        """Apply `translation` to the texts and split on spaces. A null text has no words."""
        raw_bytes, text_offsets = to_byte_buffer(texts)
        data = np.frombuffer(raw_bytes.tobytes().translate(translation), np.uint8)
        in_word = data != SPACE
        current_in_word = np.append(in_word, False)
        previous_in_word = np.insert(in_word, 0, False)
        continues_word = current_in_word & previous_in_word
        continues_word[text_offsets] = False
        starts = np.flatnonzero(current_in_word ^ continues_word)
        sizes = np.flatnonzero(previous_in_word ^ continues_word) - starts
        return cls(
            hash_spans(data, starts, sizes),
            sizes,
            np.searchsorted(starts, text_offsets),
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram hashes in order, and the per-text offsets.

        A text with at least one but fewer than `n` words produces a single n-gram.
        """
        word_counts = np.diff(self.offsets)
        pad_offsets = (n - 1) * np.arange(len(word_counts))
        length = len(self.hashes) + (n - 1) * len(word_counts)
        padded = np.zeros(length + n, np.uint64)
        padded[concat_ranges(self.offsets[:-1] + pad_offsets, word_counts)] = (
            self.hashes
        )
        rolling_hashes = padded[:length].copy()
        for shift in range(1, n):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift + length]
        ngram_counts = np.maximum(word_counts - n + 1, np.minimum(word_counts, 1))
        return mix64(
            rolling_hashes[concat_ranges(self.offsets[:-1] + pad_offsets, ngram_counts)]
        ), sizes_to_offsets(ngram_counts)

    def shingle_sets(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct n-gram hashes, sorted ascending, and the per-text offsets."""
        shingles, offsets = self.ngrams(n)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return shingles[is_first[:-1]], sizes_to_offsets(
            segment_sums(is_first[:-1], offsets)
        )

    def bucket_counts(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (text index, bucket, word count) arrays over `2 ** bits` hash buckets."""
        buckets = (self.hashes >> np.uint64(64 - bits)).view(np.int64)
        packed_keys, counts = np.unique(
            segment_ids(self.offsets) << bits | buckets, return_counts=True
        )
        return packed_keys >> bits, packed_keys & ((1 << bits) - 1), counts
