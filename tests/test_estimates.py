"""Compare sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from starloom.definitions import with_raw_table_ctes
from starloom.gold import estimates
from tests.support import run_duckdb_query, collect_sorted_rows, sample_data_path


@pytest.fixture(params=["odd", "empty", "sample"])
def source(request):
    is_sample = request.param == "sample"
    return (
        sample_data_path("sf0.1")
        if is_sample
        else request.getfixturevalue(request.param)
    )


def test_distinct_customer_estimates_are_accurate_and_match_stored_sketches(
    spark, source, database
):
    exact = run_duckdb_query(
        source,
        with_raw_table_ctes("""
            SELECT territory_key, period, count(*), count(DISTINCT customer_key)
            FROM (SELECT *, unnest([order_date[:7], order_date[:4], 'all']) AS period FROM facts)
            GROUP BY ALL
        """),
    )
    estimated = collect_sorted_rows(
        estimates.approx_distinct_customers(spark, source, database.address)
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
    assert (
        collect_sorted_rows(
            estimates.estimate_buyers_per_period(database.read(estimates.SKETCH_TABLE))
        )
        == estimated
    )


def test_quantiles_are_observed_order_values_within_rank_tolerance(spark, source):
    order_values = defaultdict(list)
    orders_sql = """
        SELECT year(min(order_day)), quarter(min(order_day)), sum(sales_amount)
        FROM facts WHERE order_number IS NOT NULL GROUP BY order_number
    """
    for year, quarter, value in run_duckdb_query(
        source, with_raw_table_ctes(orders_sql)
    ):
        order_values[year, quarter].append(value)
    estimated = collect_sorted_rows(
        estimates.approx_order_value_quantiles(spark, source)
    )
    assert [row[:3] for row in estimated] == [
        (*period, len(v)) for period, v in order_values.items()
    ]
    for year, quarter, count, *quantiles in estimated:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(order_values[year, quarter], value)
            upper_rank = bisect_right(order_values[year, quarter], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank / count <= probability + 0.002
                and upper_rank / count >= probability - 0.002
            )


def test_finds_all_heavy_hitters_with_counts_within_tolerance(spark, source):
    counts_sql = "SELECT name, value, count(*) FROM ({}) GROUP BY ALL".format(
        "UNPIVOT (SELECT customer_key, product_key, territory_key FROM facts) ON COLUMNS(*)"
    )
    exact = {
        (name, value): count
        for name, value, count in run_duckdb_query(
            source, with_raw_table_ctes(counts_sql)
        )
    }
    total = run_duckdb_query(source, with_raw_table_ctes("SELECT count(*) FROM facts"))[
        0
    ][0]
    estimated = collect_sorted_rows(estimates.approx_heavy_keys(spark, source))
    assert {row[:2] for row in estimated} >= {
        key for key, n in exact.items() if n >= 0.005 * total
    }
    for name, value, estimate, line_count in estimated:
        assert line_count == total and exact[name, value] >= 0.004 * total
        assert abs(estimate - exact[name, value]) <= 0.001 * total
