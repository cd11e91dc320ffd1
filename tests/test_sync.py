"""Compare incremental export folder syncs with a full build of each state. Files are synthetic."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from starloom.incremental.facts import maintain_sales_tables
from starloom.incremental.sales_tables import SalesTables
from starloom.ingest import mirror
from starloom.ingest.digests import file_digests
from starloom.ingest.lines import CsvFolder
from starloom.ingest.mirror import FolderSync
from starloom.plans.refresh import build_warehouse
from starloom.plans.sync import sync_export_folder
from starloom.sources.database import Database
from starloom.warehouse import FACT_TABLE, MODELS, SOURCE_COLUMN
from tests.support import (
    SimulatedCrash,
    list_data_files,
    collect_sorted_rows,
    crash_at_call,
    write_files,
)


def sales(*order_numbers: str, day: str = "2016-01-01") -> bytes:
    header = "OrderDate,OrderNumber,ProductKey,CustomerKey,OrderQuantity,UnitPrice\n"
    return (
        header
        + "".join(f"{day},{order_number},1,1,1,10\n" for order_number in order_numbers)
    ).encode()


INITIAL_FILES = {
    "a/Shop_Sales_2016.csv": sales("007", "007"),
    "b/Shop_Sales_2016.csv": sales("8") + b"pending,9,1,1,1,10\n",
    "c/Shop_Sales_2016.csv": sales("10", "11", "12"),
    "a/Shop_Sales_2015.csv": sales("1", day="2015-01-01"),
    "a/Shop_Customers.csv": b"CustomerKey,City\n1,Arden\n",
    "Shop_Territories.csv": b"SalesTerritoryKey,Region\n1,West\n",
    "Shop_Notes.csv": b"_lot,_source_file\n1,2\n",
}


class SyncHarness:
    def __init__(self, spark, tmp_path: Path):
        self.spark, self.folder = spark, tmp_path / "in"
        self.raw, self.star = (
            Database(spark, str(tmp_path / name)) for name in ("raw", "star")
        )
        self.change(INITIAL_FILES)

    def change(self, contents: dict[str, bytes | None]) -> None:
        write_files(
            self.folder,
            {path: data for path, data in contents.items() if data is not None},
        )
        for path in (path for path, data in contents.items() if data is None):
            (self.folder / path).unlink()

    def sync(self, **options) -> dict[str, tuple]:
        locations = str(self.folder), self.raw.address, self.star.address
        report_df = sync_export_folder(
            self.spark, *locations, **{"lot_bytes": 100, **options}
        )
        return {row[0]: row[1:] for row in collect_sorted_rows(report_df)}

    def stored_files(self) -> dict[str, set[str]]:
        return {
            t: list_data_files(db.location(t))
            for db in (self.raw, self.star)
            for t in db.tables()
        }

    def assert_equals_a_first_build(self, **options) -> None:
        expected_raw = Database.open(self.spark, None)
        expected_star = Database.open(self.spark, None)
        build_warehouse(
            self.spark,
            str(self.folder),
            expected_raw.address,
            expected_star.address,
            **options,
        )
        for table in self.raw.tables():
            actual_df = self.raw.read(table)
            expected_df = (
                expected_raw.read(table)
                if expected_raw.has(table)
                else actual_df.limit(0)
            )
            assert (actual_df.dtypes, collect_sorted_rows(actual_df)) == (
                expected_df.dtypes,
                collect_sorted_rows(expected_df),
            )
        assert set(expected_raw.tables()) <= set(self.raw.tables())
        for table in (*MODELS, "fact_rejects"):
            assert collect_sorted_rows(
                self.star.read(table).drop(SOURCE_COLUMN)
            ) == collect_sorted_rows(expected_star.read(table).drop(SOURCE_COLUMN))


@pytest.fixture
def scene(spark, tmp_path):
    return SyncHarness(spark, tmp_path)


@pytest.fixture
def loaded(monkeypatch):
    """Record the path of every file that gets parsed."""
    parsed_paths = []
    original_parse = mirror.parse_once

    def parse_spy(exports, scratch):
        parsed_paths.extend(
            path for (path,) in collect_sorted_rows(exports.files, "file_path")
        )
        return original_parse(exports, scratch)

    monkeypatch.setattr(mirror, "parse_once", parse_spy)
    return parsed_paths


def test_sync_loads_and_rewrites_only_changed_data(scene, loaded):
    assert scene.sync()["b/Shop_Sales_2016.csv"] == ("added", 2, 1, 10)
    files_before = scene.stored_files()
    file = scene.folder / "b/Shop_Sales_2016.csv"
    original_stat = file.stat()
    changes = {
        "b/Shop_Sales_2016.csv": file.read_bytes().replace(
            b"8,1,1,1,10", b"8,1,1,3,10"
        ),
        "d/Shop_Sales_2017.csv": sales("20", day="2017-01-01"),
        "d/Shop_Sales_2016.csv": b'OrderDate\n"never closed\n',
    }
    scene.change({**INITIAL_FILES, **changes, "c/Shop_Sales_2016.csv": None})
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    loaded.clear()
    report = scene.sync()
    assert {path: row for path, row in report.items() if row[0] != "unchanged"} == {
        "b/Shop_Sales_2016.csv": ("changed", 2, 1, 30),
        "c/Shop_Sales_2016.csv": ("removed", 0, 0, 0),
        "d/Shop_Sales_2016.csv": ("added", 0, 0, 0),
        "d/Shop_Sales_2017.csv": ("added", 1, 1, 10),
    }
    assert report["a/Shop_Sales_2016.csv"] == (
        "unchanged",
        2,
        2,
        20,
    ) and loaded == sorted(changes)
    failed_df = scene.raw.reports.read("load_report").where("status = 'failed'")
    assert collect_sorted_rows(failed_df, "file_path") == [("d/Shop_Sales_2016.csv",)]
    files_after = scene.stored_files()
    assert {t for t in files_before if files_before[t] != files_after[t]} == {
        "sales_2016",
        FACT_TABLE,
        "fact_rejects",
    }
    for table, first_partition in (
        ("sales_2016", "_lot=0/"),
        (FACT_TABLE, "source_table=sales_2016/"),
    ):
        assert any(
            name.startswith(first_partition)
            for name in files_before[table] & files_after[table]
        )
    scene.assert_equals_a_first_build()

    synced_files = list_data_files(str(scene.folder.parent))
    assert {row[0] for row in scene.sync().values()} == {"unchanged"}
    assert list_data_files(str(scene.folder.parent)) == synced_files


def test_inferred_type_change_applies_to_rows_from_unchanged_files(scene, loaded):
    def read_order_numbers() -> set[str]:
        return {
            number
            for (number,) in collect_sorted_rows(
                scene.star.read(FACT_TABLE), "order_number"
            )
        }

    scene.sync()
    assert "7" in read_order_numbers()
    scene.change({"z/Shop_Sales_2016.csv": sales("SO1")})
    loaded.clear()
    scene.sync()
    assert "007" in read_order_numbers() and loaded == ["z/Shop_Sales_2016.csv"]
    scene.change(
        {
            "z/Shop_Sales_2016.csv": None,
            "a/Shop_Sales_2015.csv": None,
            "Shop_Territories.csv": None,
        }
    )
    scene.sync()
    assert "7" in read_order_numbers() and loaded == ["z/Shop_Sales_2016.csv"]
    scene.assert_equals_a_first_build()


@pytest.mark.parametrize(
    "owner, step",
    [(FolderSync, "_store_texts"), (FolderSync, "update"), (SalesTables, "deliver")],
)
def test_sync_recovers_from_crash_even_if_files_are_reverted(
    scene, monkeypatch, owner, step
):
    scene.sync()
    changes = {"a/Shop_Sales_2016.csv": sales("SO1"), "a/Shop_Customers.csv": None}
    scene.change(
        {
            **changes,
            "e/Shop_Sales_2015.csv": sales("2"),
            "f/Shop_Sales_2016.csv": sales("3"),
        }
    )
    crash_at_call(monkeypatch, owner, step, 1, after=True)
    with pytest.raises(SimulatedCrash):
        scene.sync()
    scene.change({**INITIAL_FILES, "e/Shop_Sales_2015.csv": None})
    report = scene.sync()
    assert report.pop("f/Shop_Sales_2016.csv") == ("added", 1, 1, 10)
    assert {row[0] for row in report.values()} == {
        "unchanged"
    } and report.keys() == INITIAL_FILES.keys()
    scene.assert_equals_a_first_build()


def test_trusting_mtimes_skips_hashing_and_failed_table_is_retried(scene, monkeypatch):
    hashed_paths = []
    original_replace = Database.replace

    def file_digests_spy(folder, listing_df):
        hashed_paths[:] = [
            path for (path,) in collect_sorted_rows(listing_df, "file_path")
        ]
        return file_digests(folder, listing_df)

    def failing_replace(self, table, *args, **kwargs):
        if table == "notes":
            raise OSError("disk full")
        return original_replace(self, table, *args, **kwargs)

    monkeypatch.setattr(mirror, "file_digests", file_digests_spy)
    monkeypatch.setattr(Database, "replace", failing_replace)
    assert scene.sync(trust_times=True)["Shop_Notes.csv"] == ("added", 0, 0, 0)
    monkeypatch.setattr(Database, "replace", original_replace)
    assert (
        scene.sync(trust_times=True)["Shop_Notes.csv"] == ("unchanged", 1, 0, 0)
        and hashed_paths == []
    )
    os.utime(scene.folder / "Shop_Notes.csv", (1, 1))
    for expected in (["Shop_Notes.csv"], []):
        assert (
            scene.sync(trust_times=True)["Shop_Notes.csv"][0] == "unchanged"
            and hashed_paths == expected
        )


def test_replayed_lines_and_summary_reflect_source_file_changes(scene):
    scene.change({"c/Shop_Sales_2016.csv": sales("10", "11", day="1.2.2016")})
    scene.sync()
    options = {"merge_feed": False, "date_forms": ["d.M.yyyy"]}
    maintain_sales_tables(scene.spark, scene.raw.address, scene.star.address, **options)
    assert scene.sync()["c/Shop_Sales_2016.csv"] == ("unchanged", 2, 2, 20)
    scene.change({"c/Shop_Sales_2016.csv": sales("10", day="1.3.2016")})
    assert scene.sync()["c/Shop_Sales_2016.csv"] == ("changed", 1, 1, 10)
    summary = collect_sorted_rows(
        scene.star.read("gold_monthly_products"), "month_key", "line_count"
    )
    assert summary == [(201501, 1), (201601, 3), (201603, 1)]
    scene.assert_equals_a_first_build(date_forms=["d.M.yyyy"])


def test_sync_continues_from_empty_folder_and_after_full_refresh(scene):
    scene.change(dict.fromkeys(INITIAL_FILES))
    assert scene.sync() == {} and scene.star.read(FACT_TABLE).isEmpty()
    scene.change(INITIAL_FILES)
    scene.sync(lot_bytes=1 << 30)
    assert scene.star.partitions(FACT_TABLE) == ["sales_2015", "sales_2016"]
    build_warehouse(
        scene.spark, str(scene.folder), scene.raw.address, scene.star.address
    )
    assert scene.sync()["c/Shop_Sales_2016.csv"] == ("unchanged", 3, 3, 30)


def test_digests_depend_on_content_and_position_of_every_block(spark, tmp_path):
    block_a = b"a" * (4 << 20)
    block_b = b"b" * (4 << 20)
    contents = [
        block_a + block_b,
        block_b + block_a,
        block_a + block_a,
        block_b + block_b,
        block_a + block_b + b"c",
        block_a + block_b,
    ]
    folder = CsvFolder(
        spark, write_files(tmp_path, {f"{n}.csv": c for n, c in enumerate(contents)})
    )
    digests = [
        digest
        for _, digest in collect_sorted_rows(file_digests(folder, folder.listing()))
    ]
    assert len(set(digests)) == 5 and digests[0] == digests[5]
