"""Detect and collapse periodic runs (tandem repeats) in text, such as a model's repetition loops.

Uses seed-and-extend. A run of period q is a diagonal on which the text matches itself at lag q. The
seed length k is the minimum such overlap of any run: k-grams are indexed, two occurrences in one
text give a lag, and the seed is extended along its diagonal. Tracking how far each lag has been
covered lets later seeds in the same run be skipped.

A text of one repeated word has quadratically many occurrence pairs. However, within a run of period
q <= k, a k-gram next occurs exactly q words later, so only consecutive occurrences are paired.
Longer periods guarantee longer overlaps and use progressively longer seeds. N-grams get exact ids
rather than hashes, so no run is missed, and a text of n words has at most n log n seeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_list_array,
    flatten_lists,
    sizes_to_offsets,
    segment_ids,
    segment_sums,
)
from starloom.llm.rows import unwrap_rows, wrap_rows
from starloom.llm.sharing import use_small_batches
from starloom.llm.words import iter_text_chunks

_RESULT_FIELDS = {
    "n_words": "long",
    "runs": "array<struct<start: long, length: long, period: long>>",
    "collapsed": "string",
}


@dataclass(frozen=True)
class _RunCriteria:
    min_length: int
    min_repeats: int

    def length(self, period: int) -> int:
        """Return the minimum length of a run with this period."""
        return max(self.min_length, self.min_repeats * period)

    def overlap(self, period_bound: int) -> int:
        """Return the minimum self-overlap, in words, of any run whose period exceeds `period_bound`."""
        return min(
            self.length(q) - q
            for q in range(period_bound + 1, period_bound + self.min_length + 2)
        )


def find_periodic_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Add `n_words`, `runs` (sorted by start and period) and the `collapsed` form of each `text`.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a `start`, a
    `length` and a smallest `period`, and is maximal: no adjacent word continues the period. It spans
    at least `min_length` words and `min_repeats` periods. `collapsed` drops every word that falls
    after the first period of any run and joins the rest with single spaces. Runs may overlap or
    nest, and all are reported.

    Null, empty and blank texts have no words, no runs and an empty `collapsed`. Each text is searched
    in full within its own row, regardless of length, so there is no shuffle and duplicate rows get
    identical results. Empty input returns no rows. Other columns pass through unless they share a
    name with an output column.
    """
    if min_repeats < 3 or min_length < 0:
        raise ValueError(
            "a run needs at least three repeats, and a length that is not negative"
        )
    use_small_batches(docs.sparkSession)
    rule = _RunCriteria(min_length, min_repeats)

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_FIELDS.items())
    )
    def find_runs(texts: pa.Array) -> pa.Array:
        chunks = list(iter_text_chunks(texts)) or [slice(0)]
        return pa.concat_arrays([_search_texts(texts[chunk], rule) for chunk in chunks])

    result_columns = {name: F.col("found")[name] for name in _RESULT_FIELDS}
    return unwrap_rows(wrap_rows(docs, found=find_runs("text")), **result_columns)


def _search_texts(texts: pa.Array, rule: _RunCriteria) -> pa.Array:
    tokens, token_offsets = flatten_lists(
        pc.ascii_split_whitespace(texts.fill_null(""))
    )
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.filter(is_word)
    offsets = sizes_to_offsets(segment_sums(is_word, token_offsets))
    # The same word gets a different id in each text, so no seed or extension crosses a text boundary.
    word_ids = (
        segment_ids(offsets) * len(words) + words.dictionary_encode().indices.to_numpy()
    )
    start, period, length = (
        np.array(sorted(_iter_runs(word_ids, rule)), np.int64).reshape(-1, 3).T.copy()
    )

    text_index = np.searchsorted(offsets, start, "right") - 1
    fields = {"start": start - offsets[text_index], "length": length, "period": period}
    runs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    repeat_starts, repeat_ends = (
        np.bincount(start + shift, minlength=len(words) + 1)
        for shift in (period, length)
    )
    is_kept = np.cumsum(repeat_starts - repeat_ends)[:-1] == 0
    kept_words = to_list_array(
        words.filter(is_kept), sizes_to_offsets(segment_sums(is_kept, offsets))
    )
    counts_and_runs = np.diff(offsets), to_list_array(
        runs, np.searchsorted(start, offsets)
    )
    collapsed = pc.binary_join(kept_words, pa.scalar(" ", words.type))
    return pa.StructArray.from_arrays(
        [*counts_and_runs, collapsed], list(_RESULT_FIELDS)
    )


def _iter_runs(words: np.ndarray, rule: _RunCriteria) -> Iterator[tuple[int, int, int]]:
    """Yield the start, period and length of every run.

    A run's first seed is at its start, so seeds are only extended to the right. The seed's lag is
    the smallest period, since otherwise the n-gram would have recurred sooner.
    """
    covered_until: dict[int, int] = {}
    for seed_length, starts, lags in _iter_seeds(words, rule):
        seed_keys = np.sort(lags * len(words) + starts)
        cursor = 0
        while cursor < len(seed_keys):
            lag, start = divmod(int(seed_keys[cursor]), len(words))
            if start < covered_until.get(lag, 0):
                cursor = np.searchsorted(
                    seed_keys, lag * len(words) + covered_until[lag]
                )
                continue
            covered_until[lag] = _extend(words, start + seed_length, lag)
            if (length := covered_until[lag] + lag - start) >= rule.length(lag):
                yield start, lag, length


def _iter_seeds(
    words: np.ndarray, rule: _RunCriteria
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each seed length with the starts and lags of the n-grams that recur within that length.

    Uses prefix doubling: a longer n-gram's id comes from the two shorter n-grams that cover it.
    N-grams that occur only once in their text are pruned, which removes nearly all ordinary prose
    within the first few iterations.
    """
    positions = np.arange(len(words))
    keys = words
    ngram_size = 1
    max_searched_lag = 0
    while len(positions):
        order = np.argsort(keys, kind="stable")
        positions, keys = positions[order], keys[order]
        matches_next = keys[1:] == keys[:-1]
        if max_searched_lag or ngram_size == rule.overlap(0):
            lags = np.diff(positions)
            is_seed = matches_next & (lags > max_searched_lag) & (lags <= ngram_size)
            yield ngram_size, positions[:-1][is_seed], lags[is_seed]
            max_searched_lag = ngram_size
        ngram_ids = np.zeros(len(words) + ngram_size, np.int64)
        is_repeated = np.append(matches_next, False) | np.append(False, matches_next)
        ngram_ids[positions] = is_repeated * np.cumsum(np.append(True, ~matches_next))
        step = min(ngram_size, rule.overlap(max_searched_lag) - ngram_size)
        positions = np.flatnonzero(ngram_ids)
        positions = positions[ngram_ids[positions + step] > 0]
        keys = ngram_ids[positions] * (len(words) + 1) + ngram_ids[positions + step]
        ngram_size = ngram_size + step


def _extend(words: np.ndarray, start: int, lag: int) -> int:
    """Return the first position from `start` whose word does not match the one `lag` words later."""
    step, end = 16, len(words) - lag
    while start < end:
        stop = min(start + step, end)
        if len(
            mismatches := np.flatnonzero(
                words[start:stop] != words[start + lag : stop + lag]
            )
        ):
            return start + int(mismatches[0])
        start, step = stop, 4 * step
    return end
