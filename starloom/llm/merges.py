"""Vectorised byte-pair encoding (BPE) merges over a batch of words.

Each short word is a row in two contiguous arrays: its parts, and the merge rank of each adjacent
pair. A step finds the lowest rank, merges that pair, and recomputes the two neighbouring ranks.
Words with the same number of parts are processed together, then combined with the words that have
one part fewer. See Sennrich et al., "Neural Machine Translation of Rare Words with
Subword Units" (2016).
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from functools import cached_property

import numpy as np

from starloom.llm.arrays import sizes_to_offsets, concat_ranges

# Scanning is quadratic in word length. Longer words keep their ranks in a heap instead, which
# applies the same merges in the same order.
MAX_SHORT_WORD_LENGTH = 256

_NO_MERGE = np.iinfo(np.int32).max


class BpeMerges:
    """BPE merge table. `rules` maps each mergeable pair of token ids to its rank and merged id."""

    def __init__(self, rules: Mapping[tuple[int, int], tuple[int, int]]):
        table = np.array(
            [(*pair, *rule) for pair, rule in sorted(rules.items())], np.int64
        )
        left, right, ranks, merged_ids = table.reshape(-1, 4).T
        self._pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.append(ranks, _NO_MERGE).astype(np.int32)
        self._results = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._results[ranks] = merged_ids

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words' concatenated initial `symbols` and return the tokens and word offsets."""
        tokens = symbols.astype(np.int32)
        sizes = np.diff(offsets)
        starts = offsets[:-1]
        token_counts = sizes.copy()
        self._merge_short(tokens, starts, sizes, token_counts)
        for word in np.flatnonzero(sizes > MAX_SHORT_WORD_LENGTH):
            merged = self._merge_long(tokens[starts[word] : offsets[word + 1]].tolist())
            tokens[starts[word] : starts[word] + len(merged)], token_counts[word] = (
                merged,
                len(merged),
            )
        return tokens[concat_ranges(starts, token_counts)], sizes_to_offsets(
            token_counts
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)

    def _merge_short(
        self,
        tokens: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        token_counts: np.ndarray,
    ) -> None:
        """Merge short words in place, writing tokens at each word's start and updating `token_counts`."""
        size_order = np.argsort(sizes, kind="stable")
        max_size = int(sizes[sizes <= MAX_SHORT_WORD_LENGTH].max(initial=1))
        bounds = np.searchsorted(sizes[size_order], np.arange(max_size + 2))
        active_words = np.empty(0, np.int64)
        parts = np.empty((0, max_size), np.int32)
        ranks = np.empty((0, max_size - 1), np.int32)
        for width in range(max_size, 0, -1):
            if len(new_words := size_order[bounds[width] : bounds[width + 1]]):
                new_parts = tokens[starts[new_words, None] + np.arange(width)]
                active_words = np.concatenate([active_words, new_words])
                parts = np.concatenate([parts, new_parts])
                ranks = np.concatenate(
                    [ranks, self._rank(new_parts[:, :-1], new_parts[:, 1:])]
                )
            is_done = ranks.min(axis=1, initial=_NO_MERGE) == _NO_MERGE
            tokens[starts[active_words[is_done], None] + np.arange(width)] = parts[
                is_done
            ]
            token_counts[active_words[is_done]] = width
            if width > 1:
                active_words = active_words[~is_done]
                parts, ranks = self._delete_least(parts[~is_done], ranks[~is_done])

    def _delete_least(
        self, parts: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each row, taking the leftmost on ties."""
        rows = np.arange(len(parts))
        width = ranks.shape[1]
        merge_pos = ranks.argmin(axis=1)
        is_before = np.arange(width) < merge_pos[:, None]
        parts = np.where(is_before, parts[:, :-1], parts[:, 1:])
        parts[rows, merge_pos] = self._results[ranks[rows, merge_pos]]
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for neighbour in (merge_pos - 1, merge_pos):
            in_bounds = (neighbour >= 0) & (neighbour < width - 1)
            row, pos = rows[in_bounds], neighbour[in_bounds]
            ranks[row, pos] = self._rank(parts[row, pos], parts[row, pos + 1])
        return parts, ranks

    def _merge_long(self, parts: list[int | None]) -> list[int]:
        rules, end = self._rules, len(parts)
        parts.append(None)
        next_pos = list(range(1, end + 2))
        prev_pos = [end, *range(end)]

        def get_rank(pos: int) -> int | None:
            return rules.get((parts[pos], parts[next_pos[pos]])) if pos < end else None

        heap = [
            (rank, pos) for pos in range(end) if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            min_rank, pos = heapq.heappop(heap)
            if get_rank(pos) != min_rank:
                continue
            parts[pos], parts[next_pos[pos]] = int(self._results[min_rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [part for part in parts if part is not None]

    @cached_property
    def _rules(self) -> dict[tuple[int, int], int]:
        pairs = (divmod(pair, 1 << 32) for pair in self._pairs[:-1].tolist())
        return dict(zip(pairs, self._ranks.tolist()))
