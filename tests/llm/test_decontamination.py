"""Test benchmark decontamination on synthetic text, and alignment against Smith-Waterman."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import decontamination
from starloom.llm.alignment import GAP, MATCH, MISMATCH, Spans, align
from starloom.llm.arrays import sizes_to_offsets
from starloom.llm.decontamination import drop_contaminated, find_overlaps
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    preserves_colliding_columns,
    edge_case_texts,
    random_words,
    sample_rows,
)
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(2, 5), max_size=12)


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            diagonal = scores[i - 1, j - 1] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            scores[i, j] = max(
                0, diagonal, scores[i - 1, j] + GAP, scores[i, j - 1] + GAP
            )
    return scores.max()


def spans(sequences: tuple[list[int], ...]) -> Spans:
    sizes = np.array([len(sequence) for sequence in sequences])
    return Spans(
        np.array(sum(sequences, []), np.uint64), sizes_to_offsets(sizes)[:-1], sizes
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=5))
def test_align_returns_optimal_score_and_span(pairs):
    for (item, passage), score, start, end in zip(
        pairs, *align(*map(spans, zip(*pairs)))
    ):
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


def test_detects_edited_and_frequent_copies(spark):
    item = random_words(1, 40)
    frequent_item = random_words(2, 14)
    long_item = random_words(3, 300)
    copies = {
        1: item,
        2: [f"«{word.upper()}»," for word in item],
        3: [word if pos % 4 else "other" for pos, word in enumerate(item)],
        4: replace_random_words(
            item[:12] + random_words(4, 6) + item[12:25] + item[29:], 5, 4
        ),
        5: long_item[100:115],
        6: item[:7],
        7: item[::-1],
        **{doc_id: frequent_item for doc_id in range(100, 250)},
    }
    rows = [
        (n, " ".join(random_words(n + 10, 50) + copies.get(n, []) + ["end"]))
        for n in range(300)
    ]
    rows += [
        *edge_case_texts(),
        (None, " ".join(item)),
        (906, " ".join(random_words(904, 120_000) + frequent_item)),
    ]
    items = [
        (1, item),
        (2, frequent_item),
        (2, frequent_item),
        (3, long_item),
        (9, frequent_item),
        (4, ["end"]),
        (None, random_words(9, 20)),
    ]
    items = [(n, " ".join(words)) for n, words in items] + [(5, None), (6, "")]
    docs_df = make_documents(spark, rows)
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    overlaps_df = find_overlaps(docs_df, benchmark_df)
    flagged = {row.doc_id: row for row in overlaps_df.where("contaminated").collect()}
    expected = {
        None: 1,
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 3,
        906: 2,
        **dict.fromkeys(range(100, 250), 2),
    }
    # The first 300 documents all end with item 4, a single common word that must not flag them.
    assert {n: row.item_id for n, row in flagged.items()} == expected
    assert flagged[2][3:] == (80, 1.0, 50, 90, 1) and flagged[906][-3:] == (
        120_000,
        120_014,
        2,
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert overlaps_df.count() == len(rows) == clean_df.count() + len(
        flagged
    ) and preserves_colliding_columns(clean_df)


@pytest.mark.parametrize("step", [4, 5])
def test_detects_edited_copy_present_in_one_third_of_rows(spark, step):
    # The synthetic edits leave no 5-gram of the item intact.
    item = random_words(1, 40)
    copy = [word if pos % step else "other" for pos, word in enumerate(item)]
    rows = [
        (n, " ".join(random_words(n + 10, 30) + ([] if n % 3 else copy)))
        for n in range(300)
    ]
    docs_df = make_documents(spark, rows)
    benchmark_df = spark.createDataFrame([(1, " ".join(item))], ITEMS_SCHEMA)
    contaminated_df = find_overlaps(docs_df, benchmark_df).where("contaminated")
    expected = [
        (n, reference_alignment_score(item, copy), 31, 70) for n in range(0, 300, 3)
    ]
    assert (
        collect_sorted_rows(
            contaminated_df, "doc_id", "score", "first_word", "end_word"
        )
        == expected
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (n,) for n in range(300) if n % 3
    ]


def test_shared_phrase_causes_no_false_negatives_or_false_positives(spark):
    phrase = random_words(1, 6)
    items = [(n, " ".join(phrase + random_words(n + 100, 14))) for n in range(1200)]
    rows = [(n, " ".join(random_words(n + 10, 20) + phrase)) for n in range(3)]
    rows += [(3, items[1100][1]), (4, " ".join(text for _, text in items[:2]))]
    overlaps_df = find_overlaps(
        make_documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    expected = [(3, 1100, 1), (4, 0, 2)]
    assert (
        collect_sorted_rows(
            overlaps_df.where("contaminated"), "doc_id", "item_id", "n_items"
        )
        == expected
    )


def test_short_items_use_the_same_matching_rule(spark):
    items = {n: [f"item{n}word{pos}" for pos in range(n)] for n in range(1, 10)}
    rows = [
        (n, random_words(n, 20) + words + ["and"] + words) for n, words in items.items()
    ]
    rows += [(10 + n, words) for n, words in items.items()]
    # Synthetic copies with the last word deleted or an extra word inserted.
    rows += [(20 + n, items[n][:-1]) for n in range(1, 9)]
    rows += [(30 + n, [items[n][0], "other", *items[n][1:]]) for n in range(2, 9)]
    docs_df = make_documents(
        spark, [(n, ", ".join(words).upper()) for n, words in rows] + edge_case_texts()
    )
    item_rows = [(n, " ".join(words) + "?") for n, words in items.items()] + [
        (10, "?!")
    ]
    benchmark_df = spark.createDataFrame(item_rows, ITEMS_SCHEMA)
    contaminated_df = (
        find_overlaps(docs_df, benchmark_df).where("contaminated").drop("contaminated")
    )
    expected = [(n, n, 2 * n, 1.0, 20, 20 + n, 1) for n in items]
    expected += [(10 + n, n, 2 * n, 1.0, 0, n, 1) for n in items]
    # As with long items, edited copies are flagged if they reach the score of seven matching words.
    expected += [(28, 8, 14, 0.875, 0, 7, 1), (38, 8, 15, 0.9375, 0, 9, 1)]
    assert collect_sorted_rows(contaminated_df) == expected
    assert drop_contaminated(docs_df, benchmark_df).count() == docs_df.count() - len(
        expected
    )


@pytest.fixture
def aligned(monkeypatch):
    """Record the number of candidate pairs aligned in each search."""
    counts = []
    original = decontamination._passing_alignments

    def counting_wrapper(passages_df, *args):
        counts.append(passages_df.select("pair").distinct().count())
        return original(passages_df, *args)

    monkeypatch.setattr(decontamination, "_passing_alignments", counting_wrapper)
    return counts


def test_recall_against_reference_alignment(spark):
    # The edits are synthetic.
    rng = random.Random(0)
    texts = [text for (text,) in sample_rows("benchmark", "text")]
    items = [
        text.lower().replace(".", "").replace(",", "").split() for text in texts[:60]
    ]
    items += [random_words(n, 10) for n in range(10)]
    edits = {
        "every third": lambda item: [
            w if pos % 3 < 2 else "zz" for pos, w in enumerate(item)
        ],
        "a third": lambda item: replace_random_words(item, 1, len(item) // 3),
        "one word": lambda item: [*item[:4], "zz", *item[5:]],
        "gaps": lambda item: [
            w for word in item for w in rng.choice([[word]] * 6 + [[], [word, "zz"]])
        ],
    }
    copies = [
        (name, item, edit(item)) for name, edit in edits.items() for item in items
    ]
    rows = [
        (n, " ".join(random_words(n + 99, 20) + copy))
        for n, (_, _, copy) in enumerate(copies)
    ]
    benchmark_df = spark.createDataFrame(
        [(n, " ".join(item)) for n, item in enumerate(items)], ITEMS_SCHEMA
    )
    actual = collect_sorted_rows(
        find_overlaps(make_documents(spark, rows), benchmark_df),
        "doc_id",
        "contaminated",
    )
    flags_by_edit = {name: [] for name in edits}
    for (name, item, copy), (_, is_flagged) in zip(copies, actual):
        if reference_alignment_score(item, copy) >= max(14, min(len(item), 26)):
            flags_by_edit[name].append(is_flagged)
        else:
            assert not is_flagged
    assert all(
        len(flags) >= 40 and sum(flags) >= 0.95 * len(flags)
        for flags in flags_by_edit.values()
    )
    assert sum(flags_by_edit["one word"]) == len(items)


def test_shared_preamble_is_neither_aligned_nor_flagged(spark, aligned):
    preamble = random_words(1, 13)
    options = [random_words(n, 5) for n in range(2, 12)]
    items = [preamble + random_words(n + 100, 10) for n in range(100)] + [
        preamble + ["lone"]
    ]
    # These items contain no rare n-grams.
    items += [
        prefix + preamble[::-1] + suffix for prefix in options for suffix in options
    ]
    texts = [
        random_words(n + 500, 20) + preamble + random_words(n + 900, 9)
        for n in range(200)
    ]
    texts += [
        items[7],
        items[8][13:],
        items[100],
        items[150],
        ["lone"],
        items[150][:-1],
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        *((n, " ".join(items[7])) for n in range(300, 400)),
    ]
    benchmark_df = spark.createDataFrame(
        [(n, " ".join(item)) for n, item in enumerate(items)], ITEMS_SCHEMA
    )
    contaminated_df = find_overlaps(make_documents(spark, rows), benchmark_df).where(
        "contaminated"
    )
    expected = [
        (200, 7),
        (201, 8),
        (202, 100),
        (203, 150),
        *((n, 7) for n in range(300, 400)),
    ]
    assert collect_sorted_rows(contaminated_df, "doc_id", "item_id") == expected
    # Allow for three distinct copies, ten candidate items for each of the two documents without
    # rare n-grams, and one coincidental word match.
    assert aligned[0] <= 3 + 2 * len(options) + 1


def test_empty_tables(spark):
    empty_benchmark_df = spark.createDataFrame([], ITEMS_SCHEMA)
    overlaps_df = find_overlaps(
        make_documents(spark, [(1, "some words")]), empty_benchmark_df
    )
    assert collect_sorted_rows(overlaps_df, "doc_id", "contaminated", "n_items") == [
        (1, False, 0)
    ]
    assert find_overlaps(make_documents(spark, []), empty_benchmark_df).isEmpty()
