"""Tests for the reporting layer, which publishes declared models as views and tables."""

from __future__ import annotations

import pytest

from starloom.definitions import get_job_sql
from starloom.gold.declared import REPORTS, Report
from starloom.jobs import JOBS
from starloom.models.jobs import fact_sales, materialize_view
from starloom.plans.build import BuildError
from starloom.plans.reporting import build_gold, publish_reports
from starloom.sources.database import Database
from tests.support import (
    assert_matches_sql,
    make_order_line,
    collect_sorted_rows,
    sample_data_path,
    write_raw_tables,
)


def test_published_reports_match_corresponding_jobs(spark, database):
    source = sample_data_path("sf0.01")
    summary = {
        row.model_name: row
        for row in build_gold(spark, source, database.address).collect()
    }
    assert set(summary) == set(REPORTS) and summary["bike_products"].total_sales is None
    for name in set(REPORTS) & set(JOBS):
        assert_matches_sql(database.read(name), source, get_job_sql(JOBS[name]))
    q1_rows = database.read("olap_rollup").where("quarter = 1").collect()
    assert summary["first_quarters"][1:] == (
        "view",
        len(q1_rows),
        sum(row.total_sales for row in q1_rows),
    )


def test_nested_view_reflects_rebuilt_fact_table(spark, tmp_path, database):
    calendar = [{"calendar_date": "2016-03-01"}]
    source = write_raw_tables(
        tmp_path / "raw", calendar=calendar, sales_2016=[make_order_line()]
    )
    summary_df = build_gold(spark, source, database.address, select=["first_quarters"])
    assert collect_sorted_rows(summary_df) == [
        ("first_quarters", "view", 1, 10),
        ("olap_rollup", "view", 1, 10),
    ]
    options = {
        "model": "first_quarters",
        "conditions": {"year": 2016},
        "columns": ["total_sales"],
    }
    materialize_view(spark, source, database.address, view="early_2016", **options)
    write_raw_tables(
        tmp_path / "raw",
        calendar=calendar,
        sales_2016=[make_order_line(order_quantity=3)],
    )
    fact_sales(spark, source, database.address)
    assert collect_sorted_rows(database.read("early_2016")) == [(30,)]


def test_report_materialization_can_change_and_failures_are_isolated(spark):
    database = Database(spark, "reporting_test")
    database.replace("numbers", spark.range(3))
    for is_table, min_id in ((True, 0), (False, 1), (True, 2)):
        reports = {
            "large": Report(
                f"SELECT * FROM {{numbers}} WHERE id >= {min_id}", is_table=is_table
            ),
            "broken": Report("SELECT missing FROM {numbers}"),
            "orphan": Report("SELECT * FROM {broken}"),
        }
        with pytest.raises(BuildError):
            publish_reports(database, reports)
        assert spark.table("reporting_test.large").count() == 3 - min_id
        assert database.read("large").count() == 3 - min_id
    statuses = collect_sorted_rows(
        database.reports.read("gold_report"), "table_name", "status"
    )
    assert statuses == [("broken", "failed"), ("large", "built"), ("orphan", "skipped")]
