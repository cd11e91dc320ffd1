"""Check operators against plain Python, forcing the hot-key and large-table code paths."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.operators import pair_counts
from starloom.operators.components import connected_components
from starloom.operators.itemsets import Baskets
from starloom.operators.joins import (
    as_of_join,
    fits_in_broadcast,
    lookup_join,
    with_group_minimum,
)
from starloom.operators.ordering import (
    SLICE_COLUMN,
    assign_range_slices,
    repartition_by_weight,
    has_hot_key,
    partition_by_range,
    running_totals,
    with_lag_and_lead,
)
from starloom.operators.relational import (
    latest_per_key,
    lowest_per_key,
    top_k,
    top_k_per_group,
)
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark, configure):
    """Return 12,000 rows, half with key 0, and disable AQE partition coalescing."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(12_000, numPartitions=12).withColumn("key", key)


def max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_broadcast_check_measures_join_size_when_estimate_is_too_high(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    ids_df = spark.range(1000)
    assert fits_in_broadcast(ids_df.join(ids_df, "id"))
    parity_df = ids_df.select((F.col("id") % 2).alias("half"), "id")
    assert not fits_in_broadcast(
        parity_df.join(parity_df.toDF("half", "other"), "half")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, no_broadcasts, how):
    df = skewed.withColumn("key", F.when(F.col("id") % 3 > 0, F.col("key")))
    lookup_rows = [(0, "a"), (0, "b"), (1, "c"), (None, "d")]
    lookup_df = spark.createDataFrame(lookup_rows, "key long, name string")
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_joins_and_range_partitioning_distribute_hot_key(spark, skewed, no_broadcasts):
    assert (
        max_partition_size(lookup_join(skewed, spark.range(12_000).toDF("key"), "key"))
        < 4500
    )
    assert max_partition_size(partition_by_range(skewed, ["key"])) < 4500
    group_min_df = with_group_minimum(skewed, ["key"], "id", "least")
    assert max_partition_size(group_min_df) < 6000
    assert (
        group_min_df.where(F.col("least") != F.col("key")).count() == 0
        and group_min_df.count() == 12_000
    )


def test_join_distributes_hot_key_from_single_input_partition(
    spark, no_broadcasts, many_partitions
):
    df = spark.range(10_000, numPartitions=1).withColumn(
        "key", F.floor(F.col("id") / 9_999)
    )
    joined_df = lookup_join(df, spark.range(2).toDF("key"), "key")
    assert joined_df.count() == 10_000 and max_partition_size(joined_df) < 2000


def test_repartition_by_weight_isolates_heavy_rows(spark, scratch):
    df = spark.range(100).withColumn(
        "size", F.when(F.col("id") < 2, 1000).otherwise(10)
    )
    repartitioned_df = repartition_by_weight(df, "id", F.col("size"), scratch)
    stats_df = repartitioned_df.groupBy(F.spark_partition_id()).agg(
        F.max("size").alias("most"), F.count("*")
    )
    assert [row[1:] for row in collect_sorted_rows(stats_df.where("most = 1000"))] == [
        (1000, 1),
        (1000, 1),
    ]
    assert repartitioned_df.count() == 100


def test_top_k_applies_limit_before_shuffle(skewed):
    assert "TakeOrderedAndProject" in get_executed_plan(top_k(skewed, "id", 3))
    top_df = top_k_per_group(skewed, ["key"], [F.desc("id")], 2)
    assert "2, Partial" in get_executed_plan(top_df)
    assert collect_sorted_rows(top_df.where("key = 0"), "position", "id") == [
        (1, 11_998),
        (2, 11_996),
    ]


def test_deduplicates_to_latest_or_lowest_row_per_key(spark):
    df = spark.createDataFrame(
        [(1, None, 5, "a"), (1, 2, 1, None), (1, 2, 0, "b"), (2, None, 0, None)],
        "key int, major int, minor int, note string",
    )
    assert collect_sorted_rows(
        latest_per_key(df, ["key"], ["major", "minor"]), "minor"
    ) == [(0,), (1,)]
    assert collect_sorted_rows(
        lowest_per_key(df, ["key"], ["major", "note"]), "note"
    ) == [(None,), ("b",)]


def test_as_of_join_uses_latest_state_even_if_null(spark):
    events_df = spark.createDataFrame(
        [(1, 1), (1, 5), (1, 9), (2, 1)], "key int, at int"
    )
    states_df = spark.createDataFrame(
        [(1, None, "first"), (1, 5, "moved"), (1, 7, None), (2, 2, "later")],
        "key int, at int, city string",
    )
    expected = [(1, 1, "first"), (1, 5, "moved"), (1, 9, None), (2, 1, None)]
    assert (
        collect_sorted_rows(as_of_join(events_df, states_df, "key", "at")) == expected
    )


def test_running_totals_accumulate_across_slices(spark, scratch, many_partitions):
    df = spark.range(500).withColumn(
        "amount", (F.col("id") % 7 / 4).cast("decimal(38,4)")
    )
    measures = {"position": F.lit(1), "so_far": F.col("amount")}
    cumulative_df, totals = running_totals(
        df, [F.desc("amount"), "id"], measures, scratch
    )
    sorted_rows = sorted(collect_sorted_rows(df), key=lambda row: (-row[1], row[0]))
    prefix_sums = list(accumulate(amount for _, amount in sorted_rows))
    assert_same_rows(
        collect_sorted_rows(cumulative_df),
        [(*row, n + 1, prefix_sums[n]) for n, row in enumerate(sorted_rows)],
    )
    assert totals == {"position": 500, "so_far": prefix_sums[-1]}


def test_lag_and_lead_match_with_and_without_slices(skewed, scratch, many_partitions):
    input_df = skewed.withColumn("at", F.nullif("id", F.lit(0)))
    assert has_hot_key(input_df, "key", 5999) and not has_hot_key(input_df, "key", 6000)
    sliced_df = assign_range_slices(input_df, ["key", "at"], scratch)
    assert (
        sliced_df.groupBy(SLICE_COLUMN).count().agg(F.max("count")).first()[0] <= 1000
    )
    expected_df, actual_df = (
        with_lag_and_lead(df, "key", "at", F.col("id")) for df in (input_df, sliced_df)
    )
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_connected_components_on_path_star_and_random_graphs(spark, scratch):
    rng = random.Random(5)
    path_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5000, n) for n in range(4000, 4500)),
        (7, 7),
    ]
    edges += [(rng.randrange(-99, 100), rng.randrange(-99, 100)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), scratch
    )
    assert_same_rows(
        collect_sorted_rows(actual_df),
        [(n, min(c)) for n, c in components.items() if n != min(c)],
    )


@pytest.mark.parametrize("min_count, long", [(1, 4), (3, 4), (6, 9), (3, 100)])
def test_frequent_itemsets_are_exact_for_any_long_basket_threshold(
    spark, scratch, min_count, long
):
    rng = random.Random(11)
    baskets = [
        rng.sample(range(-3, 15), rng.choice([1, 2, 3, 4, 5])) for _ in range(60)
    ]
    baskets += [rng.sample(range(-3, 15), size) for size in (18, 14, 12, 11)] + baskets[
        :5
    ]
    rows = [
        (f"b{basket_id}", item)
        for basket_id, items in enumerate(baskets)
        for item in items * 2
    ]
    miner = Baskets(
        spark.createDataFrame(rows, "b string, i long"), "b", "i", scratch, long
    )
    support_counts = Counter(
        s for b in baskets for n in (2, 3, 4) for s in combinations(sorted(b), n)
    )
    assert miner.count == len(baskets)
    assert_same_rows(
        collect_sorted_rows(miner.frequent_sets(min_count, 4)),
        [
            (list(items), count)
            for items, count in support_counts.items()
            if count >= min_count
        ],
    )


def test_oversized_basket_is_counted_without_enumerating_pairs(spark, scratch):
    # All 60,000 items in the basket are frequent, so enumeration would produce 1.8 billion pairs.
    items_df = spark.range(60_000).toDF("i")
    small_basket_dfs = [
        items_df.select(F.concat(F.lit(prefix), F.floor(F.col("i") / 2)), "i")
        for prefix in "xy"
    ]
    df = (
        items_df.select(F.lit("giant").alias("b"), "i")
        .union(small_basket_dfs[0])
        .union(small_basket_dfs[1])
    )
    pairs_df = Baskets(df, "b", "i", scratch).frequent_sets(3, 2)
    assert collect_sorted_rows(pairs_df.groupBy("count").agg(F.count("*"))) == [
        (3, 30_000)
    ]


def test_count_pairs_yields_bounded_batches(monkeypatch):
    monkeypatch.setattr(pair_counts, "_COUNTERS", 10)
    input_batch = pa.record_batch(
        {
            "prefix": [[1], [1]],
            "items": [list(range(8)), [0, 7]],
            "leads": [8, 8],
            "weight": [2, 3],
        }
    )
    output_batches = list(pair_counts.count_pairs([input_batch]))
    totals = Counter()
    for row in (row for batch in output_batches for row in batch.to_pylist()):
        totals[row["a"], row["b"]] += row["count"]
    assert len(output_batches) > 1
    assert totals == {**dict.fromkeys(combinations(range(8), 2), 2), (0, 7): 5}
