"""ML model tests: check deterministic columns against SQL and predictions against holdout months."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom.definitions import with_raw_table_ctes
from starloom.learning.forecast import sales_forecast, forecast_total_units
from starloom.learning.recommendations import (
    mine_association_rules,
    product_recommendations,
    repartition_purchases,
)
from starloom.learning.repeat_purchase import repeat_purchase_model
from starloom.learning.segments import customer_segments
from starloom.operators.itemsets import Baskets
from tests import odd_rows
from tests.support import (
    make_order_line,
    run_duckdb_query,
    collect_sorted_rows,
    sample_data_path,
    write_raw_tables,
)


@pytest.fixture(params=["odd", "empty", "one line", "sample"])
def source(request, tmp_path):
    if request.param == "one line":
        return write_raw_tables(tmp_path, sales_2016=[make_order_line()])
    is_sample = request.param == "sample"
    return (
        sample_data_path("sf0.01")
        if is_sample
        else request.getfixturevalue(request.param)
    )


def query_facts(source: str, sql: str) -> list[tuple]:
    return run_duckdb_query(source, with_raw_table_ctes(sql))


def compute_roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = labels.sum()
    return (ranks[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def best_kmeans_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest k-means inertia across multiple random initializations."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(40):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(40):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        inertias.append(distances.min(axis=1).sum())
    return min(inertias)


def test_segments_are_close_to_best_clustering(spark, source):
    rows = collect_sorted_rows(customer_segments(spark, source))
    assert [row[:4] for row in rows] == query_facts(
        source,
        """SELECT customer_key, DATE '2018-01-01' - max(order_day), count(DISTINCT order_day),
            sum(sales_amount)
        FROM facts WHERE order_day < DATE '2018-01-01' GROUP BY customer_key""",
    )
    segments = np.array([row[4] for row in rows])
    assert set(segments) <= set(range(5))
    if len(rows) >= 100:
        log_features = np.log1p(np.array([row[1:4] for row in rows], float).clip(0))
        points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == segments).mean() >= 0.95
        inertia = distances[np.arange(len(rows)), segments].sum()
        assert inertia <= 1.2 * best_kmeans_inertia(points, 5)


def test_repeat_purchase_model_beats_constant_baseline(spark, source):
    rows = collect_sorted_rows(repeat_purchase_model(spark, source))
    assert [row[:3] for row in rows] == query_facts(
        source,
        """SELECT customer_key,
            DATE '2017-07-01' - max(order_day) FILTER (order_day < DATE '2017-07-01') AS recency,
            bool_or(order_day BETWEEN DATE '2017-07-01' AND DATE '2017-12-31')
        FROM facts GROUP BY customer_key HAVING recency IS NOT NULL""",
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    if len(rows) >= 1000:
        _, recency, labels, probability = map(np.array, zip(*rows))
        assert (
            compute_roc_auc(probability, labels)
            >= compute_roc_auc(-recency, labels) - 0.02
        )
        assert ((probability - labels) ** 2).mean() <= 0.8 * labels.var()


def test_forecast_beats_seasonal_naive_baseline(spark, source):
    rows = collect_sorted_rows(sales_forecast(spark, source))
    monthly_sql = (
        "SELECT product_key, month_key, sum(order_quantity) FROM facts GROUP BY ALL"
    )
    units = Counter({row[:2]: row[2] for row in query_facts(source, monthly_sql)})
    assert [row[:4] for row in rows] == [
        (product, month, units[product, month], units[product, month - 100])
        for product in sorted({product for product, month in units if month < 201710})
        for month in (201710, 201711, 201712)
    ]
    assert all(0 <= row[4] < float("inf") for row in rows)
    if len(rows) >= 1000:
        _, _, actual, last_year, forecast = map(np.array, zip(*rows))
        assert abs(forecast - actual).sum() <= 0.95 * abs(last_year - actual).sum()


def test_total_forecast_uses_seasonality_and_growth_or_falls_back_to_recent_level():
    doubling_history = {offset: (10 if offset < -6 else 20) for offset in range(-18, 0)}
    assert forecast_total_units({**doubling_history, -11: 50}, ahead=1) == 100
    assert forecast_total_units({-1: 30, -2: 10}, ahead=0) == 20
    assert forecast_total_units({}, ahead=0) == 0


def test_seasonal_weight_increases_with_history_length():
    def forecast(months: int) -> float:
        return forecast_total_units(
            {offset: 160 if offset == -12 else 100 for offset in range(-months, 0)}, 0
        )

    assert [forecast(months) for months in range(12, 20)] == pytest.approx(
        [100, 110, 120, 130, 140, 150, 160, 160]
    )


def test_recommendations_are_unpurchased_complete_and_beat_popularity_baseline(
    spark, source
):
    purchases_sql = "SELECT DISTINCT customer_key, product_key, order_date < '2017-07-01' FROM facts"
    histories, holdout = defaultdict(set), set()
    for customer, product, is_past in query_facts(source, purchases_sql):
        if is_past:
            histories[customer].add(product)
        else:
            holdout.add((customer, product))
    buyer_counts = Counter(
        product for products in histories.values() for product in products
    )
    recommended = defaultdict(list)
    rows = collect_sorted_rows(product_recommendations(spark, source))
    for customer, position, product, bought_later in rows:
        recommended[customer].append(product)
        assert position == len(recommended[customer]) and bought_later == (
            (customer, product) in holdout
        )
    assert recommended.keys() <= histories.keys()
    for customer, products in histories.items():
        candidates = buyer_counts.keys() - products
        assert set(recommended[customer]) <= candidates
        assert (
            len(set(recommended[customer]))
            == len(recommended[customer])
            == min(5, len(candidates))
        )
    if len(histories) >= 1000:
        popular = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        baseline = {
            c: [p for p in popular if p not in products][:5]
            for c, products in histories.items()
        }
        hits = [
            sum((c, p) in holdout for c in histories for p in recs[c])
            for recs in (recommended, baseline)
        ]
        assert hits[0] >= 1.2 * hits[1]


def test_long_purchase_history_is_split_across_partitions(
    spark, scratch, many_partitions
):
    # Customer 0 has purchased 1,000 products; every other customer has purchased ten.
    customer_key = F.when(F.col("id") < 1000, 0).otherwise(F.floor(F.col("id") / 10))
    purchases_df = spark.range(1500).select(
        customer_key.alias("customer_key"),
        F.col("id").alias("product_key"),
        F.lit(True).alias("owned"),
    )
    regular_counts, skewed_counts = (
        collect_sorted_rows(
            df.groupBy("customer_key", F.spark_partition_id()).count(),
            "customer_key",
            "count",
        )
        for df in repartition_purchases(purchases_df, 250, scratch)
    )
    assert regular_counts == [(key, 10) for key in range(100, 150)]
    assert sum(count for _, count in skewed_counts) == 1000 and max(skewed_counts) < (
        0,
        100,
    )


@pytest.mark.parametrize("min_buyers, min_gain", [(3, 0.1), (1, -0.5), (2, 0.45)])
def test_pruning_preserves_all_association_rules(spark, scratch, min_buyers, min_gain):
    # Every customer has product 99. Most also have a few consecutive products; six have nearly all.
    histories = [{99, *range(n % 9 * 4, n % 9 * 4 + 1 + n % 5)} for n in range(200)]
    histories += [{99, *range(n, 60)} for n in range(6)]
    buyer_counts = Counter(product for history in histories for product in history)
    pair_counts = Counter(
        pair for history in histories for pair in permutations(history, 2)
    )
    gains = {
        (antecedent, consequent): count / (buyer_counts[antecedent] + 10)
        - buyer_counts[consequent] / len(histories)
        for (antecedent, consequent), count in pair_counts.items()
        if count >= min_buyers
    }
    expected = sorted(
        (*pair, int(gain * 1e9)) for pair, gain in gains.items() if gain >= min_gain
    )
    rows = [(n, product) for n, history in enumerate(histories) for product in history]
    baskets = Baskets(
        spark.createDataFrame(rows, "who long, what long"), "who", "what", scratch
    )
    assert (
        collect_sorted_rows(
            mine_association_rules(baskets, min_buyers, min_gain, 10, scratch)
        )
        == expected
        != []
    )


def test_splitting_histories_does_not_change_recommendations(spark, tmp_path):
    # Customer n buys 2 + n % 7 consecutive products so that the data yields association rules.
    lines = [
        make_order_line(customer_key=n, product_key=n % 5 * 6 + offset)
        for n in range(150)
        for offset in range(2 + n % 7)
    ]
    source = write_raw_tables(tmp_path, sales_2016=lines)
    unsplit_rows, split_rows = (
        collect_sorted_rows(product_recommendations(spark, source, long_history=n))
        for n in (250, 4)
    )
    assert len(unsplit_rows) == 150 * 5 and unsplit_rows == split_rows


@pytest.mark.parametrize(
    "job, cutoff, predicted",
    [
        (repeat_purchase_model, "2017-07-01", ["customer_key", "probability"]),
        (sales_forecast, "2017-10-01", ["product_key", "month_key", "forecast_units"]),
        (
            product_recommendations,
            "2017-07-01",
            ["customer_key", "position", "product_key"],
        ),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, tmp_path, job, cutoff, predicted
):
    lines = [
        {**row, "customer_key": i % 90, "product_key": i * i % 37}
        for i, row in enumerate(odd_rows.tables()["sales_2017"] * 2)
    ]
    training_lines = [row for row in lines if (row["order_date"] or "") < cutoff]
    full_predictions, truncated_predictions = (
        collect_sorted_rows(
            job(spark, write_raw_tables(tmp_path / name, sales_2017=rows)), *predicted
        )
        for name, rows in (("whole", lines), ("cut", training_lines))
    )
    assert full_predictions and np.allclose(
        full_predictions, truncated_predictions, atol=1e-6
    )
