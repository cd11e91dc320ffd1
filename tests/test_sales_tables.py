"""Consistency of facts, quarantine and summary across step orders, crashes and compactions."""

from __future__ import annotations

import random
from datetime import date, datetime
from itertools import permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom.definitions import get_job_sql
from starloom.incremental.compaction import compact_warehouse
from starloom.incremental.customers import dim_customer_upsert, inferred_customers
from starloom.incremental.deliveries import refresh_warehouse
from starloom.incremental.facts import (
    fact_sales_incremental,
    fact_sales_merge,
    maintain_sales_tables,
)
from starloom.incremental.monthly import MONTHLY_PRODUCTS_TABLE, monthly_products
from starloom.incremental.replay import replay_rejected_sales
from starloom.jobs import JOBS
from starloom.models.facts import FACT_SORT_COLUMNS
from starloom.models.jobs import dim_customer, fact_rejects, fact_sales
from starloom.olap.navigation import olap_rollup
from starloom.sources.database import Database
from starloom.warehouse import FACT_TABLE
from tests import odd_rows
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    list_data_files,
    make_order_line,
    get_executed_plan,
    collect_sorted_rows,
    crash_at_call,
    write_raw_tables,
    write_table,
)


def make_feed_message(feed_id: int, order_number: str, order_date: str | None) -> dict:
    received_at = datetime(2018, 1, feed_id)
    return make_order_line(
        feed_id=feed_id,
        received_at=received_at,
        order_number=order_number,
        order_date=order_date,
    )


TABLES = {
    "sales_2016": [
        make_order_line(order_number="plain", order_date="2016-01-01"),
        make_order_line(order_number="declared", order_date="2/1/2016"),
        *[make_order_line(order_number="released", order_date="1.3.2016")] * 2,
        make_order_line(order_number="released and corrected", order_date="1.4.2016"),
        make_order_line(
            order_number="keyless", order_date="1.5.2016", customer_key=None
        ),
    ],
    "sales_2017": [
        make_order_line(order_number="corrected", order_date="2017-01-01"),
        make_order_line(order_number="corrected late", order_date="2/1/2017"),
        make_order_line(order_number=None, order_date="1.3.2017"),
        make_order_line(order_number="unreadable", order_date="pending"),
    ],
    "sales_feed": [
        make_feed_message(1, "released and corrected", "2016-06-01"),
        make_feed_message(2, "corrected", "7/1/2017"),
        make_feed_message(3, "corrected late", "2017-08-01"),
        *[make_feed_message(4, "corrected late", "1.9.2017")] * 2,
        make_feed_message(5, "overtaken", "1.10.2017"),
        make_feed_message(6, "overtaken", "2017-11-01"),
        make_feed_message(7, "plain", None),
    ],
}
FINAL_FACTS = [
    (None, 20170301),
    ("corrected", 20170701),
    ("corrected late", 20170901),
    ("declared", 20160201),
    ("overtaken", 20171101),
    ("plain", 20160101),
    *[("released", 20160301)] * 2,
    ("released and corrected", 20160601),
]
STEPS = {
    "deliver": fact_sales_incremental,
    "merge": fact_sales_merge,
    "replay": replay_rejected_sales,
}


@pytest.fixture
def source(spark, tmp_path, database):
    """Write the raw TABLES and build the first year with one additional date format."""
    raw_dir = write_raw_tables(tmp_path / "raw", **TABLES)
    options = {
        "initial": ["sales_2016"],
        "merge_feed": False,
        "date_forms": ["M/d/yyyy"],
    }
    maintain_sales_tables(spark, raw_dir, database.address, **options)
    return raw_dir


def assert_summary_matches_facts(database: Database) -> None:
    assert collect_sorted_rows(
        database.read(MONTHLY_PRODUCTS_TABLE)
    ) == collect_sorted_rows(monthly_products(database.read(FACT_TABLE)))


def assert_final_state(database: Database) -> None:
    assert (
        collect_sorted_rows(database.read(FACT_TABLE), "order_number", "date_key")
        == FINAL_FACTS
    )
    assert collect_sorted_rows(
        database.read("fact_rejects"), "order_date", "reasons"
    ) == [
        ("1.5.2016", ["null_customer_key"]),
        ("pending", ["bad_order_date"]),
    ]
    assert collect_sorted_rows(database.read("feed_rejects"), "feed_id") == [(7,)]
    assert_summary_matches_facts(database)


@pytest.mark.parametrize("order", list(permutations(STEPS)), ids="-".join)
def test_tables_stay_consistent_in_any_step_order(spark, source, database, order):
    def list_first_year_files() -> list[set[str]]:
        tables = (FACT_TABLE, f"{MONTHLY_PRODUCTS_TABLE}_index")
        return [
            list_data_files(f"{database.location(table)}/source_table=sales_2016")
            for table in tables
        ]

    initial_files = list_first_year_files()
    for step in order:
        STEPS[step](spark, source, database.address)
        assert_summary_matches_facts(database)
        quarantined_rows = collect_sorted_rows(database.read("fact_rejects"))
        fact_rejects(spark, source, database.address)
        assert collect_sorted_rows(database.read("fact_rejects")) == quarantined_rows
    assert_final_state(database)
    assert all(initial_files) and list_first_year_files() == initial_files


def test_compacted_corrections_still_override_loaded_and_replayed_lines(
    spark, source, database
):
    for step in ("merge", "deliver", "replay", "merge", "deliver"):
        STEPS[step](spark, source, database.address)
        compact_warehouse(spark, database.address)
        assert_summary_matches_facts(database)
    assert_final_state(database)


@pytest.mark.parametrize(
    "write, number",
    [("_note_pending", n) for n in (1, 2, 4, 7, 9, 13)] + [("upsert", 1)],
)
def test_crash_causes_no_data_loss_or_duplicates(
    spark, source, database, monkeypatch, write, number
):
    options = {"deliveries": ["sales_2017"], "date_forms": ["d.M.yyyy"]}
    crash_at_call(monkeypatch, Database, write, number, after=True)
    with pytest.raises(SimulatedCrash):
        maintain_sales_tables(spark, source, database.address, **options)
    fact_rejects(spark, source, database.address)
    reconciliation_df = maintain_sales_tables(
        spark, source, database.address, **options
    )
    assert_final_state(database)
    totals_df = reconciliation_df.groupBy("store").sum("line_count")
    assert collect_sorted_rows(totals_df) == [
        ("facts", 9),
        ("quarantine", 3),
        ("summary", 9),
    ]


def test_rebuild_refreshes_summary_and_discards_compacted_corrections(
    spark, source, database
):
    maintain_sales_tables(spark, source, database.address)
    compact_warehouse(spark, database.address)
    assert (
        fact_sales(spark, source, database.address, date_forms=["d.M.yyyy"]).count()
        == 8
    )
    assert_summary_matches_facts(database)
    fact_sales_merge(spark, source, database.address)
    assert_final_state(database)


def test_replay_after_quarantine_rebuild_does_not_duplicate_sales(
    spark, tmp_path, database
):
    raw_dir = write_raw_tables(
        tmp_path / "raw",
        sales_2016=[make_order_line(), make_order_line(order_date="3/4/2016")],
    )
    fact_sales(spark, raw_dir, database.address, strict=True, date_forms=["M/d/yyyy"])
    assert fact_rejects(spark, raw_dir, database.address).isEmpty()
    assert replay_rejected_sales(spark, raw_dir, database.address).isEmpty()
    assert (
        database.read(FACT_TABLE).count()
        == fact_sales(spark, raw_dir, database.address).count()
        == 2
    )


def test_date_formats_are_shared_by_sales_customers_and_streams(
    spark, tmp_path, database
):
    update = {
        "update_id": 1,
        "changed_at": datetime(2017, 1, 1),
        "birth_date": "2.1.1990",
    }
    raw_dir = write_raw_tables(
        tmp_path / "raw",
        customers=[{"customer_key": 1, "birth_date": "31.12.1980"}],
        customer_updates=[{"customer_key": 2, **update}],
        sales_2016=[make_order_line(order_date="1.3.2016")],
        sales_feed=[make_feed_message(1, "B", "2.3.2016")],
    )
    assert fact_sales(spark, raw_dir, database.address).isEmpty()
    with pytest.raises(ValueError):
        dim_customer(spark, raw_dir, database.address, date_forms=["M.d.yyyy", "yy"])
    dim_customer(spark, raw_dir, database.address, date_forms=["d.M.yyyy"])
    assert fact_rejects(spark, raw_dir, database.address).count() == 1
    dim_customer_upsert(spark, raw_dir, database.address)
    birth_dates = collect_sorted_rows(database.read("dim_customer"), "birth_date")
    assert birth_dates == [(date(1980, 12, 31),), (date(1990, 1, 2),)]
    merged_df = fact_sales_merge(spark, raw_dir, database.address)
    assert collect_sorted_rows(merged_df, "date_key") == [(20160301,), (20160302,)]
    for stream_job in ("stream_fact_append", "stream_fact_upsert"):
        assert collect_sorted_rows(
            JOBS[stream_job](spark, raw_dir, database.address), "date_key"
        ) == [(20160302,)]


@pytest.mark.parametrize(
    "name",
    [
        *(
            "fact_sales_merge",
            "gold_incremental_refresh",
            "dim_customer_upsert",
            "dim_customer_scd2",
        ),
        *("stream_fact_upsert", "stream_daily_sales", "stream_customer_history"),
    ],
)
def test_merges_and_streams_resume_after_compaction(spark, tmp_path, database, name):
    feed_table = "customer_updates" if "customer" in name else "sales_feed"
    tables = odd_rows.tables(seed=3)
    rows = random.Random(3).sample(tables[feed_table], len(tables[feed_table]))
    raw_dir = write_raw_tables(tmp_path / "raw", **{**tables, feed_table: rows[::2]})
    JOBS[name](spark, raw_dir, database.address)
    # Some messages are redelivered, and many others are older than the compacted changes.
    for batch_id, batch_rows in enumerate([rows[::3], rows]):
        compact_warehouse(spark, database.address, small_files=1)
        assert not any(database.changes(table) for table in database.tables())
        write_table(
            Path(raw_dir, f"{feed_table}.parquet", f"later_{batch_id}.parquet"),
            feed_table,
            batch_rows,
        )
        result_df = JOBS[name](spark, raw_dir, database.address)
    assert_matches_sql(result_df, raw_dir, get_job_sql(JOBS[name]))


@pytest.mark.parametrize("address", ["compaction_test", None])
def test_compacted_tables_behave_like_freshly_built_tables(
    spark, odd, database, no_broadcasts, address
):
    db = Database(spark, address) if address else database
    tables = (FACT_TABLE, "dim_customer")

    def snapshot_tables() -> list:
        dfs = [
            spark.table(f"{address}.{table}") if address else db.read(table)
            for table in tables
        ]
        return [(df.dtypes, collect_sorted_rows(df)) for df in dfs]

    refresh_warehouse(spark, odd, db.address)
    before = snapshot_tables()
    assert "LeftAnti" in get_executed_plan(olap_rollup(spark, odd, db.address))
    assert collect_sorted_rows(compact_warehouse(spark, db.address, FACT_TABLE)) == [
        (FACT_TABLE, 1, 0)
    ]
    assert db.changes("dim_customer")
    compact_warehouse(spark, db.address)
    assert snapshot_tables() == before and "LeftAnti" not in get_executed_plan(
        olap_rollup(spark, odd, db.address)
    )
    for table, (_, rows), sort_columns in zip(
        tables, before, (FACT_SORT_COLUMNS, ["customer_key"])
    ):
        table_dir = Path(db.location(table).removeprefix("file:"))
        parts = [
            pq.read_table(table_dir / name, columns=list(sort_columns))
            for name in list_data_files(str(table_dir))
        ]
        assert sum(map(len, parts)) == len(rows)
        sort_keys = [(name, "ascending") for name in sort_columns]
        assert all(
            part == part.sort_by(sort_keys, null_placement="at_start") for part in parts
        )
    compacted_files = list_data_files(db.folder.path)
    compact_warehouse(spark, db.address)
    refresh_warehouse(spark, odd, db.address)
    assert list_data_files(db.folder.path) == compacted_files
    inferred_customers(spark, odd, db.address)
    assert len(snapshot_tables()[1][1]) > len(before[1][1])


@pytest.mark.parametrize(
    "write, number",
    [
        ("replace", 1),
        ("_note_pending", 1),
        ("_overwrite_with_nothing", 1),
        ("_note_pending", 2),
    ],
)
def test_interrupted_compaction_loses_no_data(
    spark, source, database, monkeypatch, write, number
):
    maintain_sales_tables(spark, source, database.address, deliveries=["sales_2017"])
    rows_before = collect_sorted_rows(database.read(FACT_TABLE))
    crash_at_call(monkeypatch, Database, write, number, after=True)
    with pytest.raises(SimulatedCrash):
        compact_warehouse(spark, database.address)
    assert collect_sorted_rows(database.read(FACT_TABLE)) == rows_before
    maintain_sales_tables(spark, source, database.address, date_forms=["d.M.yyyy"])
    compact_warehouse(spark, database.address)
    assert_final_state(database)
