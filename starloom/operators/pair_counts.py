"""Map-side co-occurrence counting for pairs of items in the same list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starloom.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

PARTIAL_COUNTS_SCHEMA = "prefix array<bigint>, a bigint, b bigint, count bigint"

# Approximate number of counters a task buffers before flushing them to the shuffle.
_COUNTERS = 2_000_000


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map (`prefix`, sorted `items`, `leads`, `weight`) rows to (`prefix`, `a`, `b`, `count`).

    Multiplies each batch's list-by-item matrix by its transpose, per prefix. Only the first
    `leads` items of a list are used as `a`, so a long list can be split across tasks.
    """
    for batch in batches:
        prefixes, prefix_idx = _deduplicate_lists(batch["prefix"])
        lengths = batch["items"].value_lengths().to_numpy()
        item_ids, item_idx = np.unique(
            batch["items"].flatten().to_numpy(), return_inverse=True
        )
        row_idx = np.repeat(np.arange(len(lengths)), lengths)
        end_offsets = np.cumsum(lengths)[row_idx]
        positions = np.arange(len(item_idx)) - (end_offsets - lengths[row_idx])
        lead_offsets = np.flatnonzero(positions < batch["leads"].to_numpy()[row_idx])
        prefix_items, prefix_item_idx = np.unique(
            prefix_idx[row_idx] * len(item_ids) + item_idx, return_inverse=True
        )
        weights = batch["weight"].to_numpy()[row_idx]
        for cells, counts in _cell_counts(
            lead_offsets, end_offsets, prefix_item_idx, item_idx, weights, len(item_ids)
        ):
            matrix_row, b = np.divmod(cells, len(item_ids))
            prefix, a = np.divmod(prefix_items[matrix_row], len(item_ids))
            yield pa.record_batch(
                {
                    "prefix": prefixes.take(prefix),
                    "a": item_ids[a],
                    "b": item_ids[b],
                    "count": counts,
                }
            )


def _deduplicate_lists(lists: pa.ListArray) -> tuple[pa.ListArray, np.ndarray]:
    """Deduplicate equal-length lists, returning the distinct lists and each input's index into them."""
    values = lists.flatten().to_numpy()
    if not len(values):
        return lists[:1], np.zeros(len(lists), np.int64)
    matrix = values.reshape(len(lists), -1)
    _, first_idx, inverse = np.unique(
        matrix, axis=0, return_index=True, return_inverse=True
    )
    return lists.take(first_idx), inverse.ravel()


def _cell_counts(
    lead_offsets: np.ndarray,
    end_offsets: np.ndarray,
    prefix_item_idx: np.ndarray,
    items: np.ndarray,
    weights: np.ndarray,
    width: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum weights per matrix cell for items 1, 2, 3... positions apart, vectorised over all lists."""
    cells = []
    cell_weights = []
    num_buffered = 0
    gap = 1
    while len(
        lead_offsets := lead_offsets[lead_offsets + gap < end_offsets[lead_offsets]]
    ):
        cells.append(prefix_item_idx[lead_offsets] * width + items[lead_offsets + gap])
        cell_weights.append(weights[lead_offsets])
        num_buffered = num_buffered + len(lead_offsets)
        gap = gap + 1
        if num_buffered >= _COUNTERS:
            yield _sum_by_cell(cells, cell_weights)
            cells, cell_weights, num_buffered = [], [], 0
    if num_buffered:
        yield _sum_by_cell(cells, cell_weights)


def _sum_by_cell(
    cells: list[np.ndarray], cell_weights: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    unique_cells, inverse = np.unique(np.concatenate(cells), return_inverse=True)
    totals = np.zeros(len(unique_cells), np.int64)
    np.add.at(totals, inverse, np.concatenate(cell_weights))
    return unique_cells, totals
