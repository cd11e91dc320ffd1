"""Tests for shuffle volume when merging a delivery and reading the updated tables."""

from __future__ import annotations

from datetime import datetime

import pytest

from starloom.incremental.customers import DIMENSION_TABLE, upsert_customers
from starloom.incremental.sales_tables import SalesTables
from starloom.sources.scratch import ScratchDir
from starloom.warehouse import FACT_TABLE, Warehouse
from tests.support import make_order_line, collect_sorted_rows, write_raw_tables
from tests.work import count_shuffled_rows

NEW_YEAR = datetime(2018, 1, 1)


@pytest.mark.parametrize("batches", [1, 3])
def test_read_shuffles_only_keys_of_last_batch(spark, database, no_broadcasts, batches):
    schema = "key int, value int, _deleted boolean"
    database.replace(
        "t", spark.createDataFrame([(0, 0), (None, 0)], "key int, value int"), ["key"]
    )
    earlier_batches = [
        [
            (-1, 1, False),
            (-2, 1, False),
            (-3, 1, False),
            (-3, 1, False),
            (None, 1, False),
        ],
        [(-1, 2, False), (-2, 2, True), (-4, 2, False), (5, 2, False)],
    ][: batches - 1]
    last_batch = [(key, 3, key == 0) for key in [None, 1, *range(1_000)]]
    for batch in [*earlier_batches, last_batch]:
        database.upsert("t", spark.createDataFrame(batch, schema), ["key"])
    df = database.read("t")
    retained_rows = [(-4, 2), (-3, 1), (-3, 1), (-1, 2)] if earlier_batches else []
    assert collect_sorted_rows(df) == [
        (None, 0),
        *retained_rows,
        (1, 3),
        *((key, 3) for key in range(1, 1_000)),
    ]
    df.collect()
    assert count_shuffled_rows(df) < (2_100 if earlier_batches else 1_100)


def test_duplicate_customer_detection_shuffles_only_keys(
    spark, tmp_path, configure, monkeypatch
):
    customers = [{"customer_key": key, "city": "B"} for key in range(2_000)]
    customers += [{"customer_key": key, "city": "A"} for key in (1, 2)]
    updates = [{"update_id": 1, "changed_at": NEW_YEAR, "customer_key": 2, "city": "C"}]
    warehouse = Warehouse(
        spark, write_raw_tables(tmp_path, customers=customers, customer_updates=updates)
    )
    warehouse.store(DIMENSION_TABLE)
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    original_hold = ScratchDir.hold
    shuffled_row_counts = []

    def spy_hold(scratch, df):
        df.collect()
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_hold(scratch, df)

    monkeypatch.setattr(ScratchDir, "hold", spy_hold)
    upsert_customers(warehouse, warehouse.raw.read("customer_updates"))
    expected = [(key, {1: "A", 2: "C"}.get(key, "B")) for key in range(2_000)]
    assert (
        collect_sorted_rows(
            warehouse.database.read(DIMENSION_TABLE), "customer_key", "city"
        )
        == expected
    )
    assert sum(shuffled_row_counts) < 2_100


def test_messages_are_range_partitioned_before_pricing(spark, tmp_path, monkeypatch):
    feed = [
        make_order_line(feed_id=n, received_at=NEW_YEAR, order_quantity=n)
        for n in (2, 3)
    ]
    warehouse = Warehouse(
        spark,
        write_raw_tables(tmp_path, sales_2016=[make_order_line()], sales_feed=feed),
    )
    warehouse.store(FACT_TABLE)
    messages_df = warehouse.raw.read("sales_feed")
    shuffled_columns = set()
    original_repartition_by_range = type(messages_df).repartitionByRange

    def spy_repartition_by_range(df, *keys):
        shuffled_columns.update(df.columns)
        return original_repartition_by_range(df, *keys)

    monkeypatch.setattr(
        type(messages_df), "repartitionByRange", spy_repartition_by_range
    )
    SalesTables(warehouse).merge(messages_df)
    assert collect_sorted_rows(
        warehouse.database.read(FACT_TABLE), "order_quantity", "sales_amount"
    ) == [(3, 30)]
    assert "order_number" in shuffled_columns and "sales_amount" not in shuffled_columns
