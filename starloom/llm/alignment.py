"""Batched Smith-Waterman local alignment of word sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import sizes_to_offsets, iter_batch_slices

MATCH, MISMATCH, GAP = 2, -1, -1

# Each DP cell packs its score into the high bits and its alignment's start position into the low
# bits, so a single max propagates both.
_START_BITS = 32
_MAX_CELLS_PER_BATCH = 1 << 15


class Spans(NamedTuple):
    """Sequences stored as (start, size) spans into a shared array of word hashes."""

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def padded(self, indices: np.ndarray, pad_value: int) -> np.ndarray:
        """Return the selected sequences as the columns of a matrix padded with `pad_value`."""
        positions = np.arange(self.sizes[indices].max(initial=0))[:, None]
        in_bounds = positions < self.sizes[indices]
        matrix = np.full(in_bounds.shape, pad_value, np.uint64)
        matrix[in_bounds] = self.words[(self.starts[indices] + positions)[in_bounds]]
        return matrix


def align(
    queries: Spans, passages: Spans, match_scores: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's best local alignment score and its `[start, end)` word span in the passage.

    `match_scores` optionally gives a score for each query word, overriding the default `MATCH`.
    """
    score_spans = queries._replace(
        words=(
            np.full(len(queries.words), MATCH) if match_scores is None else match_scores
        )
    )
    results = np.zeros((3, len(queries.sizes)), np.int64)
    size_order = np.argsort(queries.sizes, kind="stable")
    for batch in iter_batch_slices(
        sizes_to_offsets(passages.sizes[size_order] + 1), _MAX_CELLS_PER_BATCH
    ):
        indices = size_order[batch]
        packed_scores = score_spans.padded(indices, 0).view(np.int64) << _START_BITS
        results[:, indices] = _align_batch(
            queries.padded(indices, 0), packed_scores, passages.padded(indices, 1)
        )
    return results[0], results[1], results[2]


def _align_batch(
    queries: np.ndarray, packed_scores: np.ndarray, passages: np.ndarray
) -> np.ndarray:
    """Compute one DP row per query word, vectorizing gaps along the passage as a cumulative max."""
    positions = np.arange(len(passages) + 1)[:, None]
    mismatch = MISMATCH << _START_BITS
    gap = GAP << _START_BITS
    gap_penalties = positions * gap
    cells = np.repeat(positions, passages.shape[1], axis=1)
    max_cells = cells.copy()
    for word, match_score in zip(queries, packed_scores):
        diagonal = cells[:-1] + np.where(passages == word, match_score, mismatch)
        cells[1:] = np.maximum(np.maximum(diagonal, cells[1:] + gap), positions[1:])
        cells = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        np.maximum(max_cells, cells, out=max_cells)
    ends = (max_cells >> _START_BITS).argmax(axis=0)
    best_cells = max_cells[ends, np.arange(len(ends))]
    return np.stack(
        [best_cells >> _START_BITS, best_cells & ((1 << _START_BITS) - 1), ends]
    )
