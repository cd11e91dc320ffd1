"""Tests for the persisted star schema: table contents, builds and report query plans."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import Decimal
from importlib.resources import files
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.definitions import get_job_sql, with_raw_table_ctes
from starloom.gold.estimates import approx_order_value_quantiles
from starloom.ingest.load import LoadError
from starloom.jobs import JOBS
from starloom.models import jobs
from starloom.models.facts import SALES_KEY_COLUMNS, UnreadableDateError
from starloom.models.traces import trace_sales_keys
from starloom.olap import navigation
from starloom.olap.adhoc import ranked_totals
from starloom.olap.reports import olap_cube
from starloom.plans import refresh
from starloom.plans.build import MARTS, BuildError, build_silver, select_tables
from starloom.sources.database import Database
from starloom.warehouse import MODELS, Warehouse
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    connect_duckdb,
    list_data_files,
    make_order_line,
    get_executed_plan,
    collect_sorted_rows,
    sample_data_path,
    crash_at_call,
    write_files,
    write_raw_tables,
)


@pytest.fixture(scope="module")
def built(spark, odd, tmp_path_factory):
    """Build and persist a star schema from the edge-case tables."""
    address = str(tmp_path_factory.mktemp("silver"))
    build_silver(spark, odd, address)
    return Database(spark, address)


def test_facts_match_sql_and_surrogate_keys_map_one_to_one(spark, odd):
    sql = (files("starloom.models") / "sql" / "fact_sales_without_key.sql").read_text()
    for source in (odd, sample_data_path("sf0.01")):
        facts_df = jobs.fact_sales(spark, source)
        assert_matches_sql(facts_df.drop("sales_key"), source, with_raw_table_ctes(sql))
        key_rows = collect_sorted_rows(facts_df, *SALES_KEY_COLUMNS, "sales_key")
        assert key_rows == collect_sorted_rows(trace_sales_keys(spark, source))
        assert all(
            (sales_key is None) == (None in natural_key)
            for *natural_key, sales_key in key_rows
        )
        non_null_rows = {row for row in key_rows if None not in row}
        assert len({row[:-1] for row in non_null_rows}) == len(non_null_rows)
        assert len({row[-1] for row in non_null_rows}) == len(non_null_rows)


@pytest.mark.parametrize("name", MODELS)
def test_models_are_stored_in_key_order_across_files(
    spark, database, many_partitions, name
):
    Warehouse(spark, sample_data_path("sf0.01"), database.address).store(name)
    table_dir = Path(database.location(name).removeprefix("file:"))
    sort_columns = MODELS[name].order_by
    table_df = database.read(name)
    # The fact table is sorted within each source partition.
    for data_dir in sorted(table_dir.glob("*=*")) or [table_dir]:
        parts = [pq.read_table(file) for file in sorted(data_dir.glob("*.parquet"))]
        stored_keys = [
            tuple(row.values())
            for part in parts
            for row in part.select(sort_columns).to_pylist()
        ]
        partition_df = (
            table_df
            if data_dir == table_dir
            else table_df.where("{} = '{}'".format(*data_dir.name.split("=")))
        )
        assert len(parts) > 1 and stored_keys == collect_sorted_rows(
            partition_df, *sort_columns
        )


def test_measures_match_hand_computed_values(spark, tmp_path):
    lines = [
        make_order_line(order_line_item=1, order_quantity=2, discount_amount=1.0),
        make_order_line(order_line_item=2, order_quantity=None, discount_amount=1.5),
        make_order_line(
            order_line_item=3,
            order_quantity=3,
            unit_price=None,
            product_standard_cost=2.0,
        ),
        make_order_line(order_line_item=4, order_quantity=-1),
        make_order_line(order_line_item=5, unit_price=4.0, product_standard_cost=5.0),
    ]
    facts_df = Warehouse(spark, write_raw_tables(tmp_path, sales_2016=lines)).facts()
    amount_columns = ["sales_amount", "total_cost", "profit_amount", "net_sales_amount"]
    assert collect_sorted_rows(
        facts_df, "order_line_item", *amount_columns, "profit_margin_percent"
    ) == [
        (1, 20, 12, 8, 19, 40.0),
        (2, 0, 0, 0, Decimal("-1.5"), 0.0),
        (3, 0, 6, -6, 0, 0.0),
        (4, -10, -6, -4, -10, 0.0),
        (5, 4, 5, -1, 4, -25.0),
    ]


def test_run_time_sets_load_date_and_age(spark, tmp_path):
    source = write_raw_tables(tmp_path, customers=[{"birth_date": "2000-12-31"}])
    customers_df = jobs.dim_customer(spark, source, run_time=datetime(2030, 1, 1, 12))
    assert collect_sorted_rows(customers_df, "age", "load_date") == [
        (30, datetime(2030, 1, 1, 12))
    ]


def test_invalid_dates_are_quarantined_or_fail_strict_build(spark, tmp_path, database):
    source = write_raw_tables(
        tmp_path / "raw",
        sales_2015=[make_order_line(), make_order_line(order_date="pending")],
    )
    with pytest.raises(UnreadableDateError, match="pending"):
        jobs.fact_sales(spark, source, database.address, strict=True)
    assert database.tables() == []
    for _ in range(2):
        assert jobs.fact_sales(spark, source, database.address).count() == 1
    assert collect_sorted_rows(database.read("fact_rejects"), "reasons") == [
        (["bad_order_date"],)
    ]


def test_table_selection_follows_dependencies():
    assert select_tables(["dim_product"], downstream=True) == [
        *("dim_product", "sales_wide", "sales_cube", "gold_daily_sales")
    ]
    assert select_tables(["gold_monthly_growth"], upstream=True) == [
        *("dim_territory", "fact_sales", "gold_monthly_growth")
    ]
    assert select_tables(["fact_sales"], upstream=True) == ["fact_sales"]
    with pytest.raises(ValueError):
        select_tables(["no_such_table"])


def test_each_mart_writes_its_registered_table(spark, odd, built):
    files_before = list_data_files(built.location("fact_sales"))
    build_silver(spark, odd, built.address, select=list(MARTS))
    assert list_data_files(built.location("fact_sales")) == files_before
    for table, mart in MARTS.items():
        assert_matches_sql(built.read(table), odd, get_job_sql(mart.job))


def test_model_failure_skips_only_downstream_tables(spark, tmp_path, database):
    source = write_raw_tables(tmp_path / "raw", sales_2015=[make_order_line()])
    pq.write_table(
        pa.table({"other": [1]}), tmp_path / "raw/territories.parquet/first.parquet"
    )
    selected_tables = [*MODELS, "gold_monthly_growth", "gold_order_summary"]
    with pytest.raises(BuildError, match="dim_territory"):
        build_silver(spark, source, database.address, select=selected_tables)
    statuses = dict(
        collect_sorted_rows(
            database.reports.read("build_report"), "table_name", "status"
        )
    )
    assert statuses == {
        **dict.fromkeys(selected_tables, "built"),
        "dim_territory": "failed",
        "gold_monthly_growth": "skipped",
    }
    write_raw_tables(tmp_path / "raw", sales_2015=[make_order_line()])
    row_counts = dict(
        collect_sorted_rows(
            build_silver(spark, source, database.address), "table_name", "row_count"
        )
    )
    assert row_counts == {**dict.fromkeys(MODELS, 0), "fact_sales": 1}


def test_full_refresh_can_be_rerun_after_crash(spark, tmp_path, monkeypatch):
    header = b"OrderDate,ProductKey,CustomerKey,OrderQuantity,UnitPrice,ProductStandardCost\n"
    exports = {
        "a/Shop_Sales_2015.csv": header
        + b"2015-01-01,1,1,2,10.5,4\n2015-01-01,1,x,1,1,1\n",
        "b/Shop_Sales 2015.csv": header
        + b"2015-01-02,1,2,1,free,3\n2015-02-30,1,1,1,1,1\n",
        "a/Shop_Sales_2016.csv": (
            b"OrderDate,ProductKey,CustomerKey\n2016-01-01,1.5,1\n2016-01-01,2,1\n"
        ),
        "a/Shop_Customers.csv": b"CustomerKey,City\n1,\n1,\n",
        "Shop_Calendar.csv": b"CalendarDate\n2015-01-01\n2015-01-01\nsoon\n",
    }
    locations = (
        write_files(tmp_path / "in", exports),
        f"{tmp_path}/bronze",
        f"{tmp_path}/silver",
    )
    crash_at_call(monkeypatch, refresh, "build_tables", 1)
    with pytest.raises(SimulatedCrash):
        refresh.build_warehouse(spark, *locations)
    assert collect_sorted_rows(refresh.build_warehouse(spark, *locations)) == [
        ("dim_customer", 2, None, None),
        ("dim_date", 1, None, None),
        ("dim_product", 0, None, None),
        ("dim_territory", 0, None, None),
        ("fact_sales", 3, 21, 10),
    ]
    failed_checks_df = (
        Database(spark, locations[2])
        .reports.read("check_report")
        .where(~F.col("passed"))
    )
    assert collect_sorted_rows(
        failed_checks_df, "table_name", "check_name", "failures"
    ) == [
        ("dim_customer", "unique", 1),
        ("fact_sales", "not_null", 3),
    ]


@pytest.mark.parametrize(
    "name", ["olap_rollup", "olap_drilldown", "olap_slice", "olap_dice", "olap_pivot"]
)
def test_reports_on_stored_tables_are_sorted(spark, odd, empty, built, name):
    # The raw tables given here are empty, so every row comes from the stored models.
    rows = [tuple(row) for row in JOBS[name](spark, empty, built.address).collect()]
    assert (
        rows and rows == connect_duckdb(odd).execute(get_job_sql(JOBS[name])).fetchall()
    )


def test_fact_plan_has_no_shuffle_or_python_udfs(spark, odd):
    plan = get_executed_plan(Warehouse(spark, odd).derive("fact_sales"))
    assert "Exchange" not in plan and "Python" not in plan


def test_slice_prunes_scan_and_shuffles_only_aggregates(spark, odd, built, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    for address in (None, built.address):
        plan = get_executed_plan(navigation.olap_slice(spark, odd, address))
        assert (
            "GreaterThanOrEqual(order_date,2016-01-01), LessThan(order_date,2017-01-01)"
            in plan
        )
        assert not re.search("SortMergeJoin|freight|order_number", plan)


def test_dice_handles_fourth_quarter_boundaries(spark, tmp_path):
    days = [date(2016, 9, 30), date(2016, 10, 1), date(2016, 12, 31), date(2017, 1, 1)]
    source = write_raw_tables(
        tmp_path,
        sales_2016=[make_order_line(order_date=str(day)) for day in days],
        calendar=[{"calendar_date": str(day)} for day in days],
        customers=[{"customer_key": 1}],
        products=[{"product_key": 1}],
        territories=[{"sales_territory_key": 1}],
    )
    diced_df = navigation.olap_dice(
        spark, source, quarter=4, category="Unknown", country="Unknown"
    )
    assert collect_sorted_rows(diced_df, "month_name") == [("December",), ("October",)]


def test_refresh_does_not_build_from_stale_raw_tables(
    spark, tmp_path, database, monkeypatch
):
    # The exports are synthetic.
    header = b"OrderDate,ProductKey,CustomerKey,OrderQuantity,UnitPrice\n"
    exports = {
        f"Shop_Sales_{year}.csv": header + b"2016-01-01,1,1,1,10\n"
        for year in (2015, 2016)
    }
    locations = (
        write_files(tmp_path / "in", exports),
        str(tmp_path / "raw"),
        database.address,
    )
    refresh.build_warehouse(spark, *locations)
    original_replace = Database.replace

    def failing_replace(self, table, *args, **kwargs):
        if table == "sales_2016":
            raise OSError("disk full")
        return original_replace(self, table, *args, **kwargs)

    monkeypatch.setattr(Database, "replace", failing_replace)
    with pytest.raises(LoadError):
        refresh.build_warehouse(spark, *locations)
    assert database.read("fact_sales").count() == 2
    write_files(tmp_path / "in", {"Shop_Sales_2016.csv": header})
    assert collect_sorted_rows(refresh.build_warehouse(spark, *locations))[-1] == (
        "fact_sales",
        1,
        10,
        10,
    )


def test_ad_hoc_period_filter_is_pushed_down(spark, odd, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        ranked_totals(spark, odd, where={"year": 2016, "quarter": 4})
    )
    assert (
        "GreaterThanOrEqual(order_date,2016-10-01), LessThan(order_date,2017-01-01)"
        in plan
    )


def test_cube_scans_each_yearly_table_once(spark, odd, monkeypatch):
    monkeypatch.setattr(Database, "replace", lambda self, table, df: df)
    assert (
        get_executed_plan(olap_cube(spark, odd)).count("FileScan parquet [order_date")
        == 3
    )


def test_quantiles_preserve_order_value_precision(spark, tmp_path):
    large_order_line = make_order_line(
        order_quantity=1_000_003, unit_price=12_345_678.9013
    )
    quantiles_df = approx_order_value_quantiles(
        spark, write_raw_tables(tmp_path, sales_2016=[large_order_line])
    )
    assert set(collect_sorted_rows(quantiles_df)[0][3:]) == {
        Decimal("12345715938336.7039")
    }
