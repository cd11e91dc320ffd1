"""Compare product quantisation with a brute-force reference that searches every codebook entry."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.pivots import choose_pivots, distances, nearest
from starloom.llm.queries import embedding_codes
from starloom.llm.vector_codes import compress_vectors, restore_vectors
from tests.llm.corpus import preserves_colliding_columns, with_colliding_columns
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"
POINTS = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=12
)


def closest(point, entries) -> tuple[int, int]:
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, entry)), index)
        for index, entry in enumerate(entries)
    )


def reference_product_quantization(
    rows: list[tuple], num_subspaces: int, entries: int, iterations: int
) -> tuple[list, list]:
    def to_subvectors(vector: list[float]) -> list[list[int]]:
        scaled = [math.floor(4096 * x) for x in vector]
        width = len(vector) // num_subspaces
        return [scaled[start : start + width] for start in range(0, len(vector), width)]

    rows = sorted(
        ((vec_id, to_subvectors(v)) for vec_id, v in rows),
        key=lambda row: (row[0] is None, row[0] or 0, row[1]),
    )
    codebooks = [
        [vector[subspace] for _, vector in rows[:entries]]
        for subspace in range(num_subspaces)
    ]
    for subspace, codebook in list(enumerate(codebooks)) * iterations:
        assignments = [
            (closest(vector[subspace], codebook)[1], vector[subspace])
            for _, vector in rows
        ]
        for cluster in {cluster for cluster, _ in assignments}:
            members = [
                point
                for assigned_cluster, point in assignments
                if assigned_cluster == cluster
            ]
            codebook[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    encoded = [
        (vec_id, *zip(*map(closest, vector, codebooks))) for vec_id, vector in rows
    ]
    return [
        (vec_id, bytes(code), sum(e) if sum(e) < 2**63 else None)
        for vec_id, e, code in encoded
    ], codebooks


@settings(deadline=None, database=None)
@given(POINTS, POINTS, POINTS, st.sampled_from([0, 10**8]))
def test_pruning_preserves_nearest_entry_and_tie_breaking(
    points, entries, pivots, shift
):
    shifted_pivots = np.array(pivots) + shift
    result = nearest(
        np.array(points),
        distances(np.array(points), shifted_pivots),
        np.array(entries),
        shifted_pivots,
    )
    assert list(zip(result.squared_distances, result.entries)) == [
        closest(p, entries) for p in points
    ]


@settings(deadline=None, database=None)
@given(POINTS, POINTS, POINTS)
def test_rounding_pivot_distances_preserves_results(points, entries, pivots):
    rounded_distances = np.rint(distances(np.array(points), np.array(pivots)))
    result = nearest(
        np.array(points),
        rounded_distances,
        np.array(entries),
        np.array(pivots),
        tolerance=0.5,
    )
    assert list(zip(result.squared_distances, result.entries)) == [
        closest(p, entries) for p in points
    ]


def test_pruning_skips_most_distance_evaluations_for_clustered_points():
    rng = np.random.default_rng(0)
    entries = rng.integers(-2000, 2000, (16, 8))
    points = entries[rng.integers(0, 16, 1000)] + rng.integers(-200, 200, (1000, 8))
    pivots = choose_pivots(entries, 4)
    assert (
        nearest(points, distances(points, pivots), entries, pivots).evaluations < 2000
    )


@pytest.mark.parametrize(
    "spread, count", [(0.001, 300), (1.0, 300), (1e9, 40), (1.0, 3)]
)
def test_codes_match_brute_force_search(spark, spread, count):
    rng = random.Random(count)
    valid = [
        (n, [rng.uniform(-spread, spread) for _ in range(8)]) for n in range(count)
    ]
    valid += [
        valid[1],
        (None, valid[2][1]),
        *((1000 + n, valid[0][1]) for n in range(count // 2)),
    ]
    dropped = [
        (-1, None),
        *((-2, [0.0] * 7 + [x]) for x in (None, math.nan, math.inf, -math.inf)),
    ]
    unencodable = [(-3, []), (-4, [0.0] * 7), (-5, [0.0] * 4), (-6, [1e30] * 8)]
    vectors_df = with_colliding_columns(
        spark.createDataFrame(valid + dropped + unencodable, SCHEMA).repartition(3)
    )
    encoded_df, codebooks = compress_vectors(
        vectors_df, parts=4, entries=5, rounds=3, pivots=2
    )
    expected_codes, expected_codebooks = reference_product_quantization(valid, 4, 5, 3)
    assert codebooks.tolist() == expected_codebooks and preserves_colliding_columns(
        encoded_df
    )
    null_codes = [(vec_id, None, None) for vec_id, _ in unencodable]
    assert_same_rows(
        collect_sorted_rows(encoded_df, "vec_id", "code", "error"),
        expected_codes + null_codes,
    )


@pytest.mark.parametrize("count, entries", [(0, 4), (60, 4), (300, 256)])
def test_reconstruction_error_matches_reported_error(spark, count, entries):
    rng = random.Random(count)
    vectors = {
        vec_id: [rng.uniform(-1, 1) for _ in range(6)] for vec_id in range(count)
    }
    vectors_df = with_colliding_columns(
        spark.createDataFrame([*vectors.items(), (-1, [0.5])], SCHEMA)
    )
    encoded_df, codebooks = compress_vectors(
        vectors_df, parts=3, entries=entries, rounds=1, keep_vectors=False
    )
    restored_df = restore_vectors(encoded_df, codebooks)
    assert "embedding" not in restored_df.columns and preserves_colliding_columns(
        restored_df
    )
    rows_by_id = {row.vec_id: row for row in restored_df.collect()}
    assert rows_by_id.pop(-1).restored is None and rows_by_id.keys() == vectors.keys()
    for vec_id, row in rows_by_id.items():
        pairs = zip(vectors[vec_id], row.restored, strict=True)
        assert (
            sum((math.floor(4096 * x) - 4096 * y) ** 2 for x, y in pairs) == row.error
        )


def test_codes_incompatible_with_codebooks_restore_to_null(spark):
    codes = [b"\x01\x00", None, b"", b"\x00", b"\x00\x02", b"\x00\x00\x00", b"\x01\x00"]
    codes_df = spark.createDataFrame(enumerate(codes), "n long, code binary").coalesce(
        1
    )
    restored_df = restore_vectors(
        codes_df, np.array([[[1], [2]], [[3], [4]]]), scale=2
    ).orderBy("n")
    assert [row.restored for row in restored_df.collect()] == [
        [1.0, 1.5],
        *[None] * 5,
        [1.0, 1.5],
    ]


@pytest.mark.parametrize("count", [0, 40])
def test_sums_errors_by_label_with_nulls_as_one_group(
    spark, tmp_path, no_broadcasts, count
):
    rng = random.Random(0)
    rows = [(n, [rng.random() for _ in range(16)], n % 3 or None) for n in range(count)]
    embeddings_df = spark.createDataFrame(
        [*rows, (99, None, 1)], f"{SCHEMA}, label int"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, _ = reference_product_quantization([row[:2] for row in rows], 8, 16, 6)
    expected = [
        (vec_id, code.hex(), error, sum(row[2] for row in codes[vec_id % 3 :: 3]))
        for vec_id, code, error in codes
    ]
    assert [
        row[:4] for row in collect_sorted_rows(embedding_codes(spark, str(tmp_path)))
    ] == expected
