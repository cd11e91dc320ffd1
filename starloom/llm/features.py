"""Feature extraction for the quality classifier: text statistics, hashed metadata and hashed words."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import (
    to_byte_buffer,
    flatten_lists,
    hash_spans,
    sizes_to_offsets,
    segment_ids,
    segment_sums,
    to_uint64,
)
from starloom.llm.words import Words

WORD_BITS = 18
METADATA_BITS = 12

# Byte classes whose relative frequencies are used as features. All other bytes count as symbols.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:!?'\"-()",
    b" \t\r",
    b"\n",
)
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (
            class_id
            for class_id, byte_class in enumerate(_BYTE_CLASSES)
            if byte in byte_class
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_SENTENCE_TERMINATORS = np.frombuffer(b".!?\"'", np.uint8)

NUM_STATISTICS = len(_BYTE_CLASSES) + 1 + 9
NUM_FEATURES = NUM_STATISTICS + (1 << METADATA_BITS) + (1 << WORD_BITS)


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def extract_features(texts: pa.Array, metadata: pa.Array) -> SparseFeatures:
    """Extract text statistics, hashed `metadata` indicators and L2-normalized word weights."""
    num_texts, words = len(texts), Words.of(texts)
    word_rows, buckets, term_counts = words.bucket_counts(WORD_BITS)
    weights = 1 + np.log(term_counts)
    weights /= np.sqrt(np.bincount(word_rows, weights**2, num_texts))[word_rows]
    tags, tag_offsets = flatten_lists(metadata)
    tag_columns = (to_uint64(tags) >> np.uint64(64 - METADATA_BITS)).view(np.int64)
    statistics = np.column_stack(
        [
            *_compute_layout_features(texts),
            *_compute_repetition_features(words, word_rows, term_counts),
        ]
    )
    flat_indices = np.arange(statistics.size)
    return SparseFeatures(
        num_texts,
        np.concatenate(
            [flat_indices // NUM_STATISTICS, segment_ids(tag_offsets), word_rows]
        ),
        np.concatenate(
            [
                flat_indices % NUM_STATISTICS,
                NUM_STATISTICS + tag_columns,
                NUM_FEATURES - (1 << WORD_BITS) + buckets,
            ]
        ),
        np.concatenate(
            [statistics.ravel(), np.ones(len(tags)), weights], dtype=np.float32
        ),
    )


def _compute_layout_features(texts: pa.Array) -> list[np.ndarray]:
    """Compute byte class frequencies, duplicate and unterminated line ratios, and mean line length."""
    data, offsets = to_byte_buffer(texts)
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8)
    sizes = np.diff(offsets)
    num_classes = len(_BYTE_CLASSES) + 1
    flat_indices = np.repeat(num_classes * np.arange(len(texts)), sizes) + class_ids
    class_counts = np.bincount(
        flat_indices, minlength=num_classes * len(texts)
    ).reshape(-1, num_classes)

    boundaries = np.union1d(offsets, np.flatnonzero(data == ord("\n")) + 1)
    starts = boundaries[:-1]
    ends = boundaries[1:] - (data[boundaries[1:] - 1] == ord("\n"))
    starts, ends = starts[ends > starts], ends[ends > starts]
    line_offsets = np.searchsorted(starts, offsets)
    unterminated_counts = segment_sums(
        ~np.isin(data[ends - 1], _SENTENCE_TERMINATORS), line_offsets
    )
    return [
        *(np.sqrt(_safe_divide(counts, sizes)) for counts in class_counts.T),
        _duplicate_fraction(hash_spans(data, starts, ends - starts), line_offsets),
        _safe_divide(unterminated_counts, np.diff(line_offsets)),
        np.log1p(_safe_divide(sizes, np.diff(line_offsets))),
    ]


def _compute_repetition_features(
    words: Words, word_rows: np.ndarray, term_counts: np.ndarray
) -> list[np.ndarray]:
    """Compute word count, mean word length and four word repetition metrics."""
    word_counts = np.diff(words.offsets)
    distinct_counts = np.bincount(word_rows, minlength=len(word_counts))
    repeats_previous = np.append(False, words.hashes[1:] == words.hashes[:-1])[
        : len(words.hashes)
    ]
    repeats_previous[words.offsets[:-1][word_counts > 0]] = False
    return [
        np.log1p(word_counts),
        np.log1p(_safe_divide(segment_sums(words.sizes, words.offsets), word_counts)),
        _safe_divide(distinct_counts, word_counts),
        _safe_divide(segment_sums(repeats_previous, words.offsets), word_counts),
        _safe_divide(
            np.sqrt(segment_sums(term_counts**2, sizes_to_offsets(distinct_counts))),
            word_counts,
        ),
        _duplicate_fraction(*words.ngrams(3)),
    ]


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of values in each segment that duplicate an earlier value in that segment."""
    packed_keys = np.sort(
        segment_ids(offsets) << 40 | (hashes >> np.uint64(24)).view(np.int64)
    )
    duplicate_segment_ids = packed_keys[1:][packed_keys[1:] == packed_keys[:-1]] >> 40
    return _safe_divide(
        np.bincount(duplicate_segment_ids, minlength=len(offsets) - 1), np.diff(offsets)
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
