"""Compaction and sorted writes when the change set is too large to broadcast."""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from starloom.incremental.compaction import compact_warehouse
from starloom.incremental.facts import fact_sales_merge
from starloom.models.facts import FACT_SORT_COLUMNS
from starloom.operators.ordering import partition_by_range
from starloom.sources.layout import TableLayout
from starloom.warehouse import FACT_TABLE
from tests.support import (
    list_data_files,
    make_order_line,
    collect_sorted_rows,
    write_raw_tables,
)

LINES, CORRECTED = 20_000, range(0, 20_000, 97)


def write_corrected_sales(directory) -> str:
    """Write order lines and corrections, with one duplicated corrected line and one null order number."""
    lines = [
        make_order_line(order_number=f"N{n}", customer_key=n * 7 % 1000)
        for n in range(LINES)
    ]
    received_at = datetime(2018, 1, 1)
    feed = [
        make_order_line(
            feed_id=n, received_at=received_at, order_number=f"N{n}", order_quantity=2
        )
        for n in CORRECTED
    ]
    lines += [lines[0], make_order_line(order_number=None)]
    return write_raw_tables(directory, sales_2016=lines, sales_feed=feed)


@pytest.mark.parametrize("ranges", [2, 24])
def test_delete_only_partition_is_compacted_without_shuffle(
    spark, tmp_path, database, configure, monkeypatch, ranges
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": str(ranges),
        }
    )
    fact_sales_merge(spark, write_corrected_sales(tmp_path / "raw"), database.address)
    merged_df = database.read(FACT_TABLE, extras=True)
    rows_before = collect_sorted_rows(merged_df)
    shuffled_counts = []
    original_in_ranges = TableLayout.in_ranges

    def spy_in_ranges(layout, df):
        shuffled_counts.append(df.count())
        return original_in_ranges(layout, df)

    monkeypatch.setattr(TableLayout, "in_ranges", spy_in_ranges)
    compact_warehouse(spark, database.address, FACT_TABLE, small_files=100)
    assert shuffled_counts == [len(CORRECTED)] and not database.changes(FACT_TABLE)
    assert len(rows_before) == LINES + 1
    assert (
        collect_sorted_rows(database.read(FACT_TABLE, extras=True), *merged_df.columns)
        == rows_before
    )

    partition_dir = (
        f"{database.location(FACT_TABLE).removeprefix('file:')}/source_table=sales_2016"
    )
    files = [
        pq.ParquetFile(f"{partition_dir}/{name}").read(list(FACT_SORT_COLUMNS))
        for name in list_data_files(partition_dir)
    ]
    keys_per_file = sorted(
        [tuple(row.values()) for row in file.to_pylist()] for file in files if len(file)
    )
    assert len(keys_per_file) == ranges and all(
        keys == sorted(keys) for keys in keys_per_file
    )
    assert all(
        prev_keys[-1] <= next_keys[0]
        for prev_keys, next_keys in pairwise(keys_per_file)
    )


def test_range_partition_count_scales_with_row_count(spark, scratch, monkeypatch):
    monkeypatch.setattr("starloom.operators.sizing._UNCOUNTED_BYTES", 0)
    monkeypatch.setattr("starloom.operators.sizing._SORTED_BYTES", 8_000)
    for thousands in (10, 30):
        df = scratch.hold(spark.range(1000 * thousands))
        assert partition_by_range(df, ["id"]).rdd.getNumPartitions() == thousands
