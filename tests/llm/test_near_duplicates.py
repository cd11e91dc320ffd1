"""Test MinHash fingerprints and both near-duplicate joins against exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import linking
from starloom.llm.fingerprints import (
    banded_classes,
    minhash_fingerprint,
    estimate_jaccard,
)
from starloom.llm.near_duplicates import (
    drop_near_duplicates,
    build_hamming_index,
    near_duplicate_classes,
)
from starloom.llm.queries import duplicate_components
from starloom.llm.words import Words
from tests.llm.corpus import (
    reference_components,
    make_documents,
    replace_random_words,
    preserves_colliding_columns,
    edge_case_texts,
    random_words,
    sample_rows,
    shingles,
)
from tests.support import collect_sorted_rows, sample_data_path


def borderline_texts() -> dict[int, str]:
    """Return near-threshold texts, a long similarity chain, exact duplicates and tiny texts."""
    texts = [
        replace_random_words(random_words(1, 150), seed, 1 + seed % 5)
        for seed in range(2, 122)
    ]
    texts += [random_words(200, 400)[start : start + 120] for start in range(0, 240, 6)]
    texts += [random_words(300, 40)] * 30 + [["a", "B"], ["A", "b"], ["É"], ["é"]]
    return {i * 37 % 197: " ".join(words) for i, words in enumerate(texts)}


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbé \n\x0b\x00", max_size=30), max_size=5),
    st.integers(1, 4),
)
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    hashes, offsets = Words.of(pa.array(texts, pa.string())).shingle_sets(width)
    hashed_sets = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    exact_sets = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_max_hamming_distance_share_a_bucket(chunk_errors):
    index = build_hamming_index(chunk_errors=chunk_errors)
    rng = np.random.default_rng(0)
    signatures = rng.integers(
        1 << 16, size=(2_000, index.permutations), dtype=np.uint16
    )
    flips = np.tile(
        np.arange(index.permutations) < index.max_distance, (len(signatures), 1)
    )
    # Leave the first row unshuffled to cover the worst case: errors spread evenly across chunks.
    flips[1:] = rng.permuted(flips[1:], axis=1)
    assert (
        (index.buckets(signatures) == index.buckets(signatures ^ flips))
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize("classes", [near_duplicate_classes, banded_classes])
def test_components_are_exact_when_buckets_are_tiled(spark, monkeypatch, classes):
    monkeypatch.setattr(linking, "_BLOCK_SHINGLES", 10 * linking._MIN_SHINGLES)
    texts = borderline_texts()
    components_df = classes(
        make_documents(spark, [*texts.items(), *edge_case_texts()]),
        width=3,
        similarity=0.85,
    )
    component_ids = reference_components(texts, 3, "0.85")
    assert 10 < len(set(component_ids.values())) < 100
    expected = [
        (n, len(shingles(text, 3)), component_ids.get(n, n))
        for n, text in [*texts.items(), *edge_case_texts()]
    ]
    actual = collect_sorted_rows(components_df, "doc_id", "n_shingles", "component_id")
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_components_match_exact_search_on_sample_data(spark):
    component_ids = reference_components(
        dict(sample_rows("documents", "doc_id", "text", scale="sf0.001")), 3, "0.85"
    )
    actual = collect_sorted_rows(
        duplicate_components(spark, sample_data_path("sf0.001")),
        "doc_id",
        "component_id",
        "kept",
    )
    assert actual == [(n, root, n == root) for n, root in sorted(component_ids.items())]


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    words = random_words(5, 104)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:])),
        *edge_case_texts(),
    ]
    deduplicated_df = drop_near_duplicates(make_documents(spark, rows))
    assert [n for n, in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        1,
        3,
        901,
        902,
        903,
        904,
        905,
    ]
    assert preserves_colliding_columns(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
    assert make_documents(spark, []).select(minhash_fingerprint("text")).isEmpty()


def test_jaccard_estimate_approximates_exact_similarity(spark):
    words = random_words(7, 600)
    pairs = [
        (" ".join(words), " ".join(replace_random_words(words, 8, num_edits)))
        for num_edits in (0, 10, 40, 120, 600)
    ]
    pairs += [
        (None, " "),
        ("", "word"),
        (edge_case_texts()[3][1], edge_case_texts()[3][1][:500_000]),
    ]
    pairs_df = spark.createDataFrame(
        list(enumerate(pairs)), "n int, pair struct<a: string, b: string>"
    )
    pairs_df = pairs_df.select(
        "n",
        minhash_fingerprint("pair.a").alias("a"),
        minhash_fingerprint("pair.b").alias("b"),
    )
    for n, estimate in collect_sorted_rows(
        pairs_df.select("n", estimate_jaccard("a", "b"))
    ):
        left, right = (shingles(text, 5) for text in pairs[n])
        exact = len(left & right) / len(left | right) if left | right else 1
        assert estimate == pytest.approx(exact, abs=0.13 if 0 < exact < 1 else 0)
