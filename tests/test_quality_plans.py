"""Verify scans and shuffles in the query plans of the more expensive data quality checks."""

from __future__ import annotations

import re

import pytest

from starloom.quality import checks
from starloom.quality.keys import repeated_keys
from starloom.quality.values import check_order_consistency
from starloom.sources.schemas import LINE_KEY
from starloom.sources.scratch import ScratchDir
from tests.support import (
    make_order_line,
    get_executed_plan,
    collect_sorted_rows,
    write_raw_tables,
)


@pytest.fixture
def held_plans(monkeypatch):
    """Capture the plan of each intermediate DataFrame materialized during a test, in order."""
    plans, original_hold = [], ScratchDir.hold

    def spy_hold(self, df, *args, **kwargs):
        plans.append(get_executed_plan(df))
        return original_hold(self, df, *args, **kwargs)

    monkeypatch.setattr(ScratchDir, "hold", spy_hold)
    return plans


@pytest.fixture
def source(tmp_path):
    """Write 50 valid orders plus order A, whose first line appears with two different dates."""
    valid_lines = [make_order_line(order_number=f"B{n}") for n in range(50)]
    return write_raw_tables(
        tmp_path,
        sales_2016=[
            *valid_lines,
            make_order_line(),
            make_order_line(order_date="2016-03-02"),
        ],
    )


def test_duplicate_key_detection_scans_only_key_columns(
    spark, source, scratch, held_plans
):
    duplicates_df = repeated_keys(
        spark.read.parquet(f"{source}/sales_2016.parquet"), LINE_KEY, scratch
    )
    (detection_plan,) = held_plans
    assert re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*?)>", detection_plan)[1]
    ) == list(LINE_KEY)
    plan = get_executed_plan(duplicates_df)
    assert plan.rindex("Exchange hashpartitioning") < plan.index("LeftSemi")
    assert collect_sorted_rows(duplicates_df) == [("A/1", 2, 2)]


def test_only_lines_of_inconsistent_orders_are_expanded(spark, source, held_plans):
    inconsistent_df = check_order_consistency(spark, source)
    assert held_plans and not any("Expand" in plan for plan in held_plans)
    plan = get_executed_plan(inconsistent_df)
    assert plan.index("Expand") < plan.index("LeftSemi")
    assert collect_sorted_rows(inconsistent_df) == [("A", 2, 2, 1, 1, 1, 0)]


def test_unique_and_not_null_checks_share_one_scan(spark, source, monkeypatch):
    plans = []
    original_key_failures = checks.key_failures

    def spy_key_failures(df, column):
        plans.append(
            get_executed_plan(failures_df := original_key_failures(df, column))
        )
        return failures_df

    monkeypatch.setattr(checks, "key_failures", spy_key_failures)
    key_checks = checks.declare(
        {"sales_2016": {"order_number": ["unique", "not_null"]}}
    )
    report_df = checks.run_checks(
        spark, lambda name: spark.read.parquet(f"{source}/{name}.parquet"), key_checks
    )
    assert collect_sorted_rows(report_df, "check_name", "failures") == [
        ("not_null", 0),
        ("unique", 1),
    ]
    assert [plan.count("FileScan") for plan in plans] == [1]
