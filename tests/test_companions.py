"""Compare co-occurrence counts under per-item support thresholds with brute-force pair counts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from starloom.operators import companions as module
from starloom.operators.companions import count_cooccurrences
from tests.support import collect_sorted_rows

CONTENTS = "basket long, item long"
BARS = "item long, needed long"


@pytest.mark.parametrize(
    "long, broadcast", [(0, "10m"), (6, "10m"), (6, "-1"), (100, "10m")]
)
def test_counts_are_exact_for_any_large_basket_threshold(
    spark, scratch, configure, long, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    rng = random.Random(3)
    baskets = [
        rng.sample(range(-5, 25), size) for size in [1, 2, 4, 6] * 60 + [7, 15, 25] * 2
    ]
    baskets += baskets[-3:]
    min_support = {item: 1 + item % 14 for item in range(-5, 22)}
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = [
        (a, b, n)
        for (a, b), n in pair_counts.items()
        if {a, b} <= set(min_support) and n >= min_support[a]
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    input_dfs = spark.createDataFrame(rows, CONTENTS), spark.createDataFrame(
        list(min_support.items()), BARS
    )
    assert 100 < len(expected) < len(pair_counts) - 100
    assert collect_sorted_rows(
        count_cooccurrences(*input_dfs, scratch, long)
    ) == sorted(expected)


def test_prunes_pair_generation_in_large_baskets(spark, scratch, monkeypatch):
    # Five baskets contain all 4,000 items, and each item co-occurs with one other item in six more.
    large_baskets_df = spark.range(20_000).selectExpr(
        "-1 - id DIV 4000 AS basket", "id % 4000 AS item"
    )
    pair_baskets_df = spark.range(24_000).selectExpr(
        "id DIV 2 AS basket", "id % 4000 AS item"
    )
    min_support_df = spark.range(4000).selectExpr(
        "id AS item", "if(id = 0, 5, 10) AS needed"
    )
    original_directed_counts = module._directed_counts
    generated_pair_counts = []

    def spy_directed_counts(item_lists_df):
        generated_pair_counts.append(
            item_lists_df.agg(F.expr("sum(leads * (size(items) - 1))")).first()[0]
        )
        return original_directed_counts(item_lists_df)

    monkeypatch.setattr(module, "_directed_counts", spy_directed_counts)
    expected = [(n, n ^ 1, 11) for n in range(4000)] + [
        (0, n, 5) for n in range(2, 4000)
    ]
    assert collect_sorted_rows(
        count_cooccurrences(
            large_baskets_df.union(pair_baskets_df), min_support_df, scratch, 250
        )
    ) == sorted(expected)
    assert sum(generated_pair_counts) < 10_000


def test_empty_input_returns_no_pairs(spark, scratch):
    input_dfs = spark.createDataFrame([], CONTENTS), spark.createDataFrame(
        [(1, 1)], BARS
    )
    assert count_cooccurrences(*input_dfs, scratch, 5).isEmpty()
