"""Test periodic run detection on synthetic text against a brute-force scan of every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from starloom.llm import periodic_runs
from starloom.llm.periodic_runs import find_periodic_runs
from starloom.llm.queries import summarise_runs
from tests.llm.corpus import (
    make_documents,
    preserves_colliding_columns,
    edge_case_texts,
    random_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_runs(
    words: list[str], min_length: int = 6, min_repeats: int = 4
) -> list[tuple]:
    word_ids = np.unique(words, return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        starts, ends = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        is_long = ends - starts + period >= max(min_length, min_repeats * period)
        for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist()):
            min_period_by_span.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_collapse(words: list[str], runs: list[tuple]) -> str:
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def reference_summary(words: list[str]) -> tuple:
    runs = reference_runs(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    texts = "".join("{},{},{}\n".format(*run) for run in runs), reference_collapse(
        words, runs
    )
    return (
        len(runs),
        *longest_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def random_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate nested word repetitions, each truncated to a random length."""
    if not depth:
        return rng.choices(["a", "A", "b", "é\xa0"], k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in random_nested_repeats(rng, rng.randrange(depth))
    ]
    return (unit * 7)[: rng.randint(len(unit), 7 * len(unit))]


@pytest.mark.parametrize("rule", [(6, 4), (0, 3), (25, 3), (4, 6)])
def test_finds_and_collapses_all_runs(spark, rule):
    rng = random.Random(1)
    texts = [
        sum((random_nested_repeats(rng, 3) for _ in range(rng.randint(0, 3))), [])
        for _ in range(600)
    ]
    rows = [
        (n, "".join(word + rng.choice(" \t\n\v\f\r") for word in words))
        for n, words in enumerate(texts)
    ]
    result_df = find_periodic_runs(make_documents(spark, rows), *rule)
    for (_, n_words, runs, collapsed), words in zip(
        collect_sorted_rows(result_df, "doc_id", "n_words", "runs", "collapsed"), texts
    ):
        expected = reference_runs(words, *rule)
        assert [tuple(run.values()) for run in runs] == expected
        assert (n_words, collapsed) == (len(words), reference_collapse(words, expected))


def test_handles_long_runs_and_edge_case_rows(spark):
    unit = random_words(1, 30_000)
    rows = [
        *edge_case_texts(),
        (1, " a" * 300_000),
        (2, " ".join(["x", *unit * 4])),
        (3, " ".join((unit * 4)[1:])),
    ]
    result_df = find_periodic_runs(make_documents(spark, rows))
    runs_df = result_df.where("size(runs) > 0").selectExpr(
        "doc_id", "collapsed", "inline(runs)"
    )
    assert collect_sorted_rows(runs_df) == [
        (1, "a", 0, 300_000, 1),
        (2, " ".join(["x", *unit]), 1, 120_000, 30_000),
    ]
    expected_without_runs = [
        (n, " ".join((text or "").split())) for n, text in rows if n not in (1, 2)
    ]
    assert_same_rows(
        collect_sorted_rows(result_df.where("size(runs) = 0"), "doc_id", "collapsed"),
        expected_without_runs,
    )
    assert (
        preserves_colliding_columns(result_df)
        and summarise_runs(make_documents(spark, [])).isEmpty()
    )


def test_run_is_extended_once_and_seed_count_is_linear(monkeypatch):
    original_extend, calls = periodic_runs._extend, []
    monkeypatch.setattr(
        periodic_runs,
        "_extend",
        lambda *args: calls.append(args) or original_extend(*args),
    )
    word_ids = np.arange(90_000) % 7
    criteria = periodic_runs._RunCriteria(6, 4)
    assert (
        list(periodic_runs._iter_runs(word_ids, criteria)) == [(0, 7, 90_000)]
        and len(calls) == 1
    )
    assert sum(
        len(starts) for _, starts, _ in periodic_runs._iter_seeds(word_ids, criteria)
    ) < len(word_ids)


def test_summary_selects_longest_run_and_breaks_ties_by_position(spark):
    texts = [
        None,
        "a a a a a",
        "x " + "a b " * 4 + "c " * 8,
        "c " * 6 + "a b d " * 4 + "a",
    ]
    expected = [
        (n, *reference_summary((text or "").split())) for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(summarise_runs(make_documents(spark, enumerate(texts))))
        == expected
    )
    assert [row[1:6] for row in expected[2:]] == [
        (2, 1, 8, 2, 4000),
        (2, 6, 13, 3, 4333),
    ]
