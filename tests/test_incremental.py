"""Tests for incremental loads: multiple deliveries, idempotent reruns and crash recovery."""

from __future__ import annotations

import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starloom.definitions import get_job_sql
from starloom.incremental import customers, facts
from starloom.incremental.deliveries import refresh_warehouse
from starloom.incremental.history import CustomerHistory, build_scd2_versions
from starloom.incremental.preview import feed_merge_preview
from starloom.incremental.replay import COMMON_DATE_FORMATS, replay_rejected_sales
from starloom.ingest.load import SALES_EXPORTS
from starloom.jobs import JOBS
from starloom.models.jobs import fact_sales
from starloom.olap.adhoc import ranked_totals
from starloom.sources import schemas
from starloom.sources.database import Database
from starloom.sources.raw import RawTables
from starloom.streaming.exports import stream_csv_ingest
from starloom.streaming.runner import Pace
from starloom.warehouse import FACT_TABLE, Warehouse
from tests import odd_rows, plain_csv
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    list_data_files,
    make_order_line,
    run_duckdb_query,
    collect_sorted_rows,
    crash_at_call,
    write_files,
    write_raw_tables,
    write_table,
)

# (job name, source feed, Database method after which a crash leaves a partial update)
INCREMENTAL_JOBS = [
    ("fact_sales_merge", "sales_feed", "upsert"),
    ("gold_incremental_refresh", "sales_feed", "upsert"),
    ("dim_customer_upsert", "customer_updates", "upsert"),
    ("dim_customer_scd2", "customer_updates", "upsert"),
    ("refresh_warehouse", "sales_feed", "upsert"),
    ("stream_fact_append", "sales_feed", "append"),
    ("stream_fact_upsert", "sales_feed", "upsert"),
    ("stream_daily_sales", "sales_feed", "upsert"),
    ("stream_feed_monitor", "sales_feed", "append"),
    ("stream_feed_monitor", "sales_feed", "_note_pending"),
    ("stream_customer_history", "customer_updates", "upsert"),
]


def list_data_files_by_table(database: Database) -> dict[str, set[str]]:
    return {
        table: list_data_files(database.location(table)) for table in database.tables()
    }


@pytest.mark.parametrize("name, feed, write", INCREMENTAL_JOBS)
def test_recovers_from_crash_with_out_of_order_deliveries(
    spark, tmp_path, database, monkeypatch, name, feed, write
):
    job, tables = JOBS[name], odd_rows.tables(seed=2)
    rows = random.Random(2).sample(tables[feed], len(tables[feed]))
    source = write_raw_tables(tmp_path / "raw", **{**tables, feed: rows[0::3]})
    options = {"pace": Pace(max_files=1)} if name.startswith("stream") else {}
    job(spark, source, database.address, **options)

    for part in (1, 2):
        write_table(
            Path(source, f"{feed}.parquet", f"later_{part}.parquet"),
            feed,
            rows[part::3],
        )
    crash_at_call(monkeypatch, Database, write, 1, after=True)
    with pytest.raises((SimulatedCrash, StreamingQueryException)):
        job(spark, source, database.address, **options)
    assert_matches_sql(
        job(spark, source, database.address, **options), source, get_job_sql(job)
    )

    files_before_rerun = list_data_files_by_table(database)
    job(spark, source, database.address, **options)
    assert list_data_files_by_table(database) == files_before_rerun


def test_moving_line_to_new_month_removes_stale_rows_and_preserves_other_months(
    spark, tmp_path, database
):
    lines = [
        make_order_line(order_date="2017-01-05"),
        make_order_line(order_date="2017-01-05"),
        make_order_line(order_number="B"),
    ]
    source = write_raw_tables(tmp_path / "raw", sales_2017=lines)
    facts.gold_incremental_refresh(spark, source, database.address)
    files_before = list_data_files_by_table(database)
    now = datetime(2018, 1, 1)
    feed = [
        make_order_line(
            feed_id=1,
            received_at=now,
            order_date="2017-02-01",
            product_key=2,
            order_quantity=3,
        ),
        *[make_order_line(feed_id=2, received_at=now, order_line_item=None)] * 2,
    ]
    write_raw_tables(tmp_path / "raw", sales_2017=lines, sales_feed=feed)
    preview = collect_sorted_rows(feed_merge_preview(spark, source, database.address))
    assert (
        preview == [(201701, 0, 2, -20), (201702, 1, 0, 30)]
        and list_data_files_by_table(database) == files_before
    )
    # The summary table already exists, so the regular merge updates it too.
    merged_df = facts.fact_sales_merge(spark, source, database.address)
    assert collect_sorted_rows(merged_df, "order_number", "date_key", "feed_id") == [
        ("A", 20170201, 1),
        ("B", 20160301, None),
    ]
    summary_df = database.read(facts.MONTHLY_PRODUCTS_TABLE)
    units = collect_sorted_rows(summary_df, "month_key", "product_key", "units_sold")
    assert units == [(201603, 1, 1), (201702, 2, 3)]
    rejects = collect_sorted_rows(database.read("feed_rejects"), "feed_id", "reasons")
    assert rejects == [(2, ["null_order_line_item"])]
    for table in (FACT_TABLE, facts.MONTHLY_PRODUCTS_TABLE):
        assert files_before[table] <= list_data_files(database.location(table))
    totals_df = ranked_totals(spark, source, database.address, by=["date_key"])
    assert collect_sorted_rows(totals_df, "date_key", "total_sales") == [
        (20160301, 10),
        (20170201, 30),
    ]


@pytest.mark.parametrize(
    "name, table",
    [
        ("fact_sales_merge", FACT_TABLE),
        ("gold_incremental_refresh", FACT_TABLE),
        ("stream_fact_upsert", "feed_lines"),
        ("stream_daily_sales", "live_daily_sales_lines"),
    ],
)
def test_late_correction_does_not_scan_or_rewrite_base_files(
    spark, tmp_path, database, name, table
):
    now = datetime(2018, 1, 1)
    lines = [make_order_line(order_line_item=line_number) for line_number in range(50)]
    initial_feed = [make_order_line(order_number="B", feed_id=1, received_at=now)]
    source = write_raw_tables(
        tmp_path / "raw", sales_2016=lines, sales_feed=initial_feed
    )
    JOBS[name](spark, source, database.address)
    files_before = list_data_files(database.location(table))
    # Corrupt the table's base files so that any scan of them fails.
    for file in database.unchanged(table).inputFiles():
        Path(file.removeprefix("file://")).write_bytes(b"made-up damage")
    late_feed = [
        make_order_line(feed_id=2, received_at=now, order_line_item=7, order_quantity=5)
    ]
    write_table(
        Path(source, "sales_feed.parquet", "late.parquet"), "sales_feed", late_feed
    )
    JOBS[name](spark, source, database.address)
    assert files_before < list_data_files(database.location(table))
    assert collect_sorted_rows(database.changes(table).rows(), "feed_id") == [
        (1,),
        (2,),
    ]


def test_customer_merges_write_only_changed_customers(spark, tmp_path, database):
    customer_rows = [{"customer_key": key, "city": "Arden"} for key in range(100_000)]
    city_change = {"changed_at": datetime(2017, 1, 1), "city": "Zell"}
    updates = [
        {"customer_key": 2_500 * n, "update_id": n, **city_change} for n in range(40)
    ]
    source = write_raw_tables(
        tmp_path / "raw", customers=customer_rows, customer_updates=updates
    )
    customers.dim_customer_upsert(spark, source, database.address)
    customers.dim_customer_scd2(spark, source, database.address)
    assert database.changes("dim_customer").rows().count() == 40
    assert database.changes(customers.HISTORY_TABLE).rows().count() == 80
    dimension_df = Warehouse(spark, source, database.address).model("dim_customer")
    assert collect_sorted_rows(dimension_df.groupBy("city").count()) == [
        ("Arden", 99_960),
        ("Zell", 40),
    ]


def test_each_refresh_run_reports_data_as_of_its_cutoff(spark, tmp_path):
    customer = {"customer_key": 1, "city": "Arden"}
    source = write_raw_tables(
        tmp_path,
        calendar=[{"calendar_date": "2016-03-01"}],
        customers=[customer, {**customer, "city": "Bree"}],
        sales_2016=[make_order_line()],
        sales_feed=[
            make_order_line(
                feed_id=1, received_at=datetime(2018, 2, 1), order_quantity=7
            )
        ],
        customer_updates=[
            {
                **customer,
                "update_id": 1,
                "changed_at": datetime(2018, 3, 1),
                "city": None,
            }
        ],
    )
    report_df = refresh_warehouse(
        spark, source, cutoffs=[date(2018, 2, 1), date(2018, 3, 1)]
    )
    assert collect_sorted_rows(
        report_df, "run_no", "city", "line_count", "total_sales"
    ) == [
        (1, "Arden", 1, 10),
        (2, "Arden", 1, 70),
        (3, None, 1, 70),
    ]


@pytest.mark.parametrize("write", ["rewrite_partitions", "_note_pending"])
def test_replayed_lines_are_loaded_or_stay_quarantined(
    spark, tmp_path, database, monkeypatch, write
):
    parseable = ["2016-03-02 23:59:59", "2016-03-03T00:00:00", "3/4/2016", "05.03.2016"]
    unparseable = [
        "2016-03-02 24:00:00",
        "2/30/2016",
        " 3/4/2016",
        "1.1.0000",
        "pending",
    ]
    lines = [
        make_order_line(order_date=day)
        for day in ("2016-03-01", *parseable, *unparseable)
    ]
    lines.append(make_order_line(order_date="3/4/2016", customer_key=None))
    source = write_raw_tables(tmp_path / "raw", sales_2016=lines)
    fact_sales(spark, source, database.address)
    crash_at_call(monkeypatch, Database, write, 1, after=True)
    with pytest.raises(SimulatedCrash):
        replay_rejected_sales(spark, source, database.address, date_forms=["M/d/yyyy"])
    replay_rejected_sales(spark, source, database.address)
    assert replay_rejected_sales(spark, source, database.address).isEmpty()
    fact_df = Warehouse(spark, source, database.address).model(FACT_TABLE)
    assert collect_sorted_rows(fact_df, "date_key") == [
        (20160301 + day,) for day in range(5)
    ]
    quarantined = collect_sorted_rows(database.read("fact_rejects"), "order_date")
    assert quarantined == sorted((day,) for day in (*unparseable, "3/4/2016"))
    assert collect_sorted_rows(fact_df) == collect_sorted_rows(
        fact_sales(spark, source, date_forms=COMMON_DATE_FORMATS)
    )
    # Reloading the year parses these dates directly and replaces the replayed rows.
    facts.fact_sales_incremental(
        spark, source, database.address, deliveries=["sales_2016"]
    )
    assert (
        database.read(FACT_TABLE).count(),
        database.read("fact_rejects").count(),
    ) == (5, 6)


def test_yearly_delivery_overwrites_only_its_own_partition(spark, tmp_path, database):
    source = write_raw_tables(
        tmp_path / "raw",
        sales_2016=[make_order_line()],
        sales_2017=[make_order_line(), make_order_line()],
    )
    facts.fact_sales_incremental(spark, source, database.address)
    files_2016 = {
        name
        for name in list_data_files(database.location(FACT_TABLE))
        if "2016" in name[:24]
    }
    write_raw_tables(
        tmp_path / "raw", sales_2016=[make_order_line()], sales_2017=[make_order_line()]
    )
    write_table(
        Path(source, "sales_2018.parquet"),
        "sales_2017",
        [make_order_line(order_date="2018-01-01")],
    )
    totals_df = facts.fact_sales_incremental(
        spark, source, database.address, deliveries=["sales_2017", "sales_2018"]
    )
    assert collect_sorted_rows(
        totals_df, "source_table", "month_key", "line_count"
    ) == [
        ("sales_2016", 201603, 1),
        ("sales_2017", 201603, 1),
        ("sales_2018", 201801, 1),
    ]
    assert files_2016 and files_2016 <= list_data_files(database.location(FACT_TABLE))


def test_late_arriving_change_turns_noop_update_into_scd2_version(
    spark, tmp_path, database
):
    def make_update(update_id: int, year: int, city: str) -> dict:
        return {
            **customer_rows[0],
            "update_id": update_id,
            "changed_at": datetime(year, 1, 1),
            "city": city,
        }

    customer_rows = [{"customer_key": 1, "city": "Arden"}]
    noop_update = make_update(1, 2017, "Arden")
    source = write_raw_tables(
        tmp_path / "raw", customers=customer_rows, customer_updates=[noop_update]
    )
    assert customers.dim_customer_scd2(spark, source, database.address).count() == 1
    write_raw_tables(
        tmp_path / "raw",
        customers=customer_rows,
        customer_updates=[make_update(2, 2016, "Zell")],
    )
    history_df = customers.dim_customer_scd2(spark, source, database.address)
    assert collect_sorted_rows(history_df, "version_no", "city", "valid_to") == [
        (1, "Arden", datetime(2016, 1, 1)),
        (2, "Zell", datetime(2017, 1, 1)),
        (3, "Arden", None),
    ]


def test_splitting_skewed_customer_keys_preserves_scd2_versions(
    spark, odd, database, scratch, many_partitions
):
    raw = RawTables(spark, odd)
    history = CustomerHistory(database, "history")
    history.start_from(raw.read("customers"))
    history.apply(raw.read("customer_updates"))
    versions_df = build_scd2_versions(
        database.read(history.log), scratch, rows_per_task=2
    )
    assert collect_sorted_rows(versions_df) == collect_sorted_rows(
        history.read(), *versions_df.columns
    )


def test_inferred_customers_are_inserted_once(spark, odd, database):
    for _ in range(2):
        inferred_df = customers.inferred_customers(spark, odd, database.address)
    dimension_df = database.read("dim_customer")
    placeholders = collect_sorted_rows(
        dimension_df.where("full_name = 'Unknown'"), "customer_key"
    )
    assert placeholders and placeholders == collect_sorted_rows(
        inferred_df, "customer_key"
    )
    assert dimension_df.count() == len(run_duckdb_query(odd, "FROM customers")) + len(
        placeholders
    )


def test_invalid_stream_messages_are_quarantined_once(spark, odd, database):
    appended_df = JOBS["stream_fact_append"](spark, odd, database.address)
    feed_ids = collect_sorted_rows(appended_df, "feed_id") + collect_sorted_rows(
        database.read("feed_facts_rejects"), "feed_id"
    )
    assert sorted(feed_ids) == run_duckdb_query(
        odd, "SELECT DISTINCT feed_id FROM sales_feed"
    )


def test_arriving_csv_files_are_appended_exactly_once(
    spark, tmp_path, database, monkeypatch
):
    # All files are synthetic, including the malformed ones.
    initial_files = {
        "a b/Shop_Sales_2015.csv": (
            b"OrderDate,OrderQuantity\n2015-03-01,2\n2015-02-30,x\n2015-02-01,3"
        ),
        "a b/Shop_Returns.csv": b"OrderDate\n2015-01-01\n",
    }
    new_files = {
        "c[1]%20/Shop_Sales 2015.csv": b'OrderQuantity,OrderNumber\n1,"\xe9\n"\n1,2,3\n',
        "c[1]%20/Shop_Sales_2016.csv": b"OrderDate\n",
        "d/Shop_Sales_2017.csv": b"OrderDate\n2017-01-01\n2017-01-01\n",
        "d/Shop_Sales_2016.csv": b"",
        "_e/Shop_Sales_2016.csv": b"OrderQuantity\n4\n",
        "f 10:30/Shop_Sales_2016.csv": b"OrderQuantity\n6\n",
    }
    folder = write_files(tmp_path / "in", initial_files)
    stream_options = Pace(max_files=3)
    stream_csv_ingest(spark, folder, database.address, stream_options)
    write_files(tmp_path / "in", new_files)
    crash_at_call(monkeypatch, Database, "replace_partition", 2)
    with pytest.raises(StreamingQueryException):
        stream_csv_ingest(spark, folder, database.address, stream_options)
    result_df = stream_csv_ingest(spark, folder, database.address, stream_options)
    assert [
        (*row[:4], row[4] and str(row[4])) for row in collect_sorted_rows(result_df)
    ] == [
        ("_e/Shop_Sales_2016.csv", "Sales_2016", 1, 4, None),
        ("a b/Shop_Sales_2015.csv", "Sales_2015", 3, 5, "2015-02-01"),
        ("c[1]%20/Shop_Sales 2015.csv", "Sales_2015", 1, 1, None),
        ("d/Shop_Sales_2017.csv", "Sales_2017", 2, 0, "2017-01-01"),
        ("f 10:30/Shop_Sales_2016.csv", "Sales_2016", 1, 6, None),
    ]
    statuses = collect_sorted_rows(
        database.reports.read("arrived_files").groupBy("status").count()
    )
    assert statuses == [("failed", 1), ("loaded", 5), ("skipped", 1)]
    files = plain_csv.read_csv_files({**initial_files, **new_files})
    expected = plain_csv.declared_rows(files, SALES_EXPORTS, schemas.SALES_COLUMNS)
    actual = collect_sorted_rows(
        RawTables(spark, database.address).sales(), *schemas.SALES_COLUMNS
    )
    assert sorted(actual, key=repr) == sorted((row[1:] for row in expected), key=repr)
