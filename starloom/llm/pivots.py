"""Exact pivot-based nearest neighbour search: LAESA, from Micó, Oncina and Vidal (1994).

By the triangle inequality, the difference between a point's and an entry's distances to any pivot is
a lower bound on the distance between them. Entries are evaluated in order of that bound until it
exceeds the best distance found. The floating-point bounds are only used for pruning; the distances
that determine the result are integers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Well above the relative rounding error of a distance, so lower bounds are never overestimated.
_TOLERANCE = 1e-9


class NearestResult(NamedTuple):
    entries: np.ndarray
    squared_distances: np.ndarray
    evaluations: int


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` entries by farthest-first traversal, starting from the largest norm."""
    pivot_indices = [distances(entries, np.zeros_like(entries[:1])).argmax()]
    while len(pivot_indices) < min(count, len(entries)):
        pivot_indices.append(
            distances(entries, entries[pivot_indices]).min(axis=1).argmax()
        )
    return entries[pivot_indices]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to each pivot."""
    squared_distances = [
        _squared_norms(points - pivot).astype(np.float64) for pivot in pivots
    ]
    return np.sqrt(np.column_stack(squared_distances))


def nearest(
    points: np.ndarray,
    from_pivots: np.ndarray,
    entries: np.ndarray,
    pivots: np.ndarray,
    tolerance: float = 0.0,
) -> NearestResult:
    """Find each point's nearest entry, breaking ties by lowest index.

    `from_pivots` holds the points' `distances` to the pivots. These may be off by up to
    `tolerance`, which costs extra evaluations but does not change the result.
    """
    entries, lower_bounds = entries.astype(points.dtype), np.zeros(
        (len(points), len(entries))
    )
    for point_dists, entry_dists in zip(
        from_pivots.T[:, :, None], distances(entries, pivots).T
    ):
        np.maximum(
            lower_bounds,
            np.abs(point_dists - entry_dists)
            - _TOLERANCE * (point_dists + entry_dists),
            out=lower_bounds,
        )
    order = lower_bounds.argsort(axis=1, kind="stable")
    best_entries = order[:, 0].copy()
    active_rows = np.arange(len(points))
    best_sq_dists = _squared_norms(points - entries[best_entries])
    evaluations = len(points)
    for candidates in order.T[1:]:
        # Also evaluate entries at exactly the best distance, since they may win the tie-break.
        radius = np.sqrt(best_sq_dists[active_rows].astype(np.float64)) + tolerance
        active_rows = active_rows[
            lower_bounds[active_rows, candidates[active_rows]] <= radius
        ]
        active_candidates = candidates[active_rows]
        sq_dists = _squared_norms(points[active_rows] - entries[active_candidates])
        prev_sq_dists = best_sq_dists[active_rows]
        is_better = (sq_dists < prev_sq_dists) | (
            (sq_dists == prev_sq_dists)
            & (active_candidates < best_entries[active_rows])
        )
        best_entries[active_rows[is_better]], best_sq_dists[active_rows[is_better]] = (
            active_candidates[is_better],
            sq_dists[is_better],
        )
        evaluations += len(active_rows)
    return NearestResult(best_entries, best_sq_dists, evaluations)


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return (differences * differences).sum(axis=1)
