from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.cli import main
from starloom.incremental.compaction import compact, fold_changes
from starloom.sources.database import (
    Database,
    encode_identifier,
    require_shared_warehouse,
)
from starloom.sources.filesystem import Folder
from starloom.sources.layout import TableLayout
from starloom.sources.raw import RawTables, SourceError
from starloom.sources.scratch import ScratchDir, get_checkpoint_dir
from starloom.sources.views import build_filter_sql
from starloom.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    list_data_files,
    collect_sorted_rows,
    crash_at_call,
    write_files,
)


@pytest.fixture
def numbers(spark, database):
    """Create a table with ids 0 to 8 spread across partitions 0, 1 and 2."""
    df = spark.range(9).withColumn("part", (F.col("id") % 3).cast("int"))
    return database.replace("numbers", df, ["id"], "part")


def test_encode_identifier_returns_safe_distinct_directory_names():
    assert encode_identifier("Sales_2015") == "sales_2015"
    names = [
        encode_identifier(name)
        for name in ("", "..", "a/b", "_pending", "Größe", "a b", "a_b")
    ]
    assert len(set(names)) == len(names)
    assert all(
        name.isascii() and name.isidentifier() and name[0] != "_" for name in names
    )


def test_files_are_range_partitioned_by_sort_key(spark, database, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).select(
        F.nullif(F.col("id") * 7919 % 1000, F.lit(5)).alias("key")
    )
    database.replace("keys", df, ["key"])
    files = sorted(
        Path(database.location("keys").removeprefix("file:")).glob("*.parquet")
    )
    stored_keys = [
        (key,) for file in files for key in pq.read_table(file)["key"].to_pylist()
    ]
    assert len(files) > 1 and stored_keys == collect_sorted_rows(df)


def test_partially_written_table_is_treated_as_missing(spark, database, monkeypatch):
    crash_at_call(monkeypatch, TableLayout, "save", 1)
    with pytest.raises(SimulatedCrash):
        database.replace("numbers", spark.range(2))
    assert database.tables() == []
    assert collect_sorted_rows(database.replace("numbers", spark.range(2))) == [
        (0,),
        (1,),
    ]


def test_rebuild_keeps_old_data_on_query_failure_and_new_data_on_commit_crash(
    spark, database, numbers, monkeypatch
):
    rows_before = collect_sorted_rows(numbers)
    with pytest.raises(Exception, match="broken"):
        database.replace(
            "numbers", spark.range(2).where(F.raise_error("broken").isNull())
        )
    assert collect_sorted_rows(database.read("numbers")) == rows_before
    crash_at_call(monkeypatch, TableLayout, "save", 2)
    with pytest.raises(SimulatedCrash):
        database.replace("numbers", spark.range(2))
    assert (
        collect_sorted_rows(database.read("numbers"))
        == collect_sorted_rows(database.resume("numbers"))
        == [(0,), (1,)]
    )


@pytest.mark.parametrize("named", [False, True])
def test_upserts_replace_rows_by_key_until_table_is_rebuilt(spark, database, named):
    database = Database(spark, "changes_test") if named else database

    def make_df(*rows):
        return spark.createDataFrame(rows, "id int, name string")

    def read_rows() -> list[tuple]:
        return collect_sorted_rows(
            spark.table("changes_test.names") if named else database.read("names")
        )

    database.replace("names", make_df((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    database.upsert("names", make_df((1, "e"), (3, "f")), ["id"])
    database.upsert("names", make_df((3, "g"), (3, "h")), ["id"])
    database.upsert(
        "names", make_df((2, "c")).withColumn("_deleted", F.lit(True)), ["id"]
    )
    expected = [(None, "d"), (1, "e"), (3, "g"), (3, "h")]
    assert read_rows() == expected
    assert fold_changes(database, "names") == 3 and read_rows() == expected
    assert (
        not database.changes("names")
        and collect_sorted_rows(database.unchanged("names")) == expected
    )
    database.replace("names", make_df((3, "i")))
    assert read_rows() == [(3, "i")]


def test_cluster_requires_shared_warehouse_dir():
    require_shared_warehouse("file:/home/me/spark-warehouse", "local[4]")
    require_shared_warehouse("hdfs:///warehouse", "yarn")
    with pytest.raises(RuntimeError):
        require_shared_warehouse("file:/home/me/spark-warehouse", "yarn")


def test_publish_removes_intermediate_files(spark, odd, database):
    warehouse = Warehouse(spark, odd, database.address)
    materialized_df = warehouse.scratch.hold(spark.range(3))
    files = [Path(uri.removeprefix("file://")) for uri in materialized_df.inputFiles()]
    assert warehouse.publish("three", materialized_df).count() == 3
    assert files and not any(file.exists() for file in files)


def test_rewrite_affects_only_target_partitions_and_can_empty_one(database, numbers):
    files_before = list_data_files(database.location("numbers"))
    moved_df = numbers.where("part < 2").withColumn("part", F.lit(1))
    database.rewrite_partitions("numbers", [0, 1], moved_df)
    assert collect_sorted_rows(database.read("numbers")) == [
        (n, max(n % 3, 1)) for n in range(9)
    ]
    unchanged_files = files_before & list_data_files(database.location("numbers"))
    assert unchanged_files == {
        name for name in files_before if name.startswith("part=2")
    }


def test_resume_completes_rewrite_interrupted_after_delete(
    spark, database, numbers, monkeypatch
):
    crash_at_call(monkeypatch, Database, "_note_pending", 1, after=True)
    with pytest.raises(SimulatedCrash):
        database.rewrite_partitions("numbers", [1], numbers.where("id in (1, 4)"))
    # Simulate an interrupted overwrite: old rows are deleted but new rows are not yet written.
    location = database.location("numbers")
    spark.range(0).write.mode("overwrite").parquet(f"{location}/part=1")
    files_after_crash = list_data_files(location)
    expected = [(n, n % 3) for n in range(9) if n != 7]

    restarted_db = Database(spark, database.address)
    assert (
        collect_sorted_rows(restarted_db.read("numbers")) == expected
        and list_data_files(location) == files_after_crash
    )
    assert collect_sorted_rows(restarted_db.resume("numbers")) == expected
    assert collect_sorted_rows(spark.read.parquet(location)) == expected


def test_orphan_files_from_killed_append_are_not_committed(spark, database, numbers):
    df = spark.range(20, 21).withColumn("part", F.lit(0))
    task_output_dir = "_temporary/0/task_202001010000_0001_m_000000/part=0"
    df.drop("part").write.parquet(f"{database.location('numbers')}/{task_output_dir}")
    database.append("numbers", df)
    assert database.read("numbers").where("id = 20").count() == 1


def test_compaction_rewrites_only_partitions_with_too_many_small_files(
    spark, database, numbers
):
    for row_id in (10, 13):
        database.append(
            "numbers", spark.range(row_id, row_id + 1).withColumn("part", F.lit(1))
        )
    rows = collect_sorted_rows(database.read("numbers"))
    files_before = list_data_files(database.location("numbers"))
    assert main(["compact", database.address, "--small-files", "2"], spark) == 0
    files_after = list_data_files(database.location("numbers"))
    assert (
        collect_sorted_rows(database.read("numbers")) == rows and len(files_after) == 3
    )
    assert files_before & files_after == {
        name for name in files_before if not name.startswith("part=1")
    }


def test_append_after_interrupted_compaction_is_preserved(
    spark, database, numbers, monkeypatch
):
    crash_at_call(monkeypatch, Database, "_note_pending", 1, after=True)
    with pytest.raises(SimulatedCrash):
        compact(database, "numbers", small_files=0)
    incoming_df = spark.range(8, 11).withColumn("part", F.lit(1))
    database.append(
        "numbers", incoming_df.join(database.read("numbers"), "id", "left_anti")
    )
    assert collect_sorted_rows(database.resume("numbers"), "id") == [
        (n,) for n in range(11)
    ]


def test_replace_partition_rejects_path_traversal(spark, database, numbers):
    with pytest.raises(ValueError):
        database.replace_partition("numbers", "1/../..", spark.range(1))


def test_catalog_database_is_queryable_with_sql(spark):
    catalog_db = Database(spark, "storage_test")
    df = spark.range(4).withColumn("part", (F.col("id") % 2).cast("int"))
    catalog_db.replace("numbers", df, partition="part")
    assert (
        spark.sql("SELECT sum(id) FROM storage_test.numbers WHERE part = 1").first()[0]
        == 4
    )
    catalog_db.replace_partition("numbers", 2, spark.range(10, 11))
    assert spark.sql("SELECT sum(id) FROM storage_test.numbers").first()[0] == 16


def test_replace_does_not_overwrite_managed_table(spark):
    catalog_db = Database(spark, "shared_test")
    spark.range(3).write.saveAsTable("shared_test.theirs")
    with pytest.raises(ValueError):
        catalog_db.replace("theirs", spark.range(1))
    assert spark.table("shared_test.theirs").count() == 3


def test_replace_does_not_overwrite_unrelated_directory(spark, tmp_path):
    write_files(tmp_path, {"customers/letter.txt": b"keep"})
    with pytest.raises(ValueError):
        Database(spark, str(tmp_path)).replace("customers", spark.range(1))
    assert (tmp_path / "customers/letter.txt").read_bytes() == b"keep"


@pytest.mark.parametrize("named", [False, True])
def test_view_reflects_base_table_rebuilds(spark, database, named):
    database = Database(spark, "view_test") if named else database
    text = "it's a \\ ${x}"
    database.replace(
        "notes", spark.createDataFrame([(1, text), (2, "x")], "id int, note string")
    )
    database.replace_by_view(
        "picked", build_filter_sql("notes", {"note": text}, ["id"]), ["notes"]
    )

    def read_view() -> list[tuple]:
        return collect_sorted_rows(
            spark.table("view_test.picked") if named else database.read("picked")
        )

    assert read_view() == [(1,)]
    database.replace(
        "notes", spark.createDataFrame([(3, text), (4, text)], "id int, note string")
    )
    assert read_view() == [(3,), (4,)]
    assert spark.read.parquet(database.location("picked")).isEmpty()


def test_scratch_dir_is_under_checkpoint_dir_and_removed_on_exit(spark):
    with ScratchDir(spark) as scratch:
        file = Path(
            scratch.hold(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            file.is_relative_to(get_checkpoint_dir(spark).removeprefix("file:"))
            and file.exists()
        )
    assert not file.parent.parent.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_loaded_tables_are_cast_to_declared_schema(spark, database):
    loaded_df = spark.createDataFrame(
        [(2.0, "7", True, 10), (2.5, "x", None, None)],
        "ProductKey double, ProductSubcategoryKey string, ProductPrice boolean, ProductSize bigint",
    )
    database.replace("Products", loaded_df)
    assert collect_sorted_rows(RawTables(spark, database.address).read("products")) == [
        (None, None, None, None, None, None, None),
        (2, None, 7, None, "10", None, None),
    ]


def test_source_with_schema_mismatch_is_rejected(spark, tmp_path):
    invalid_table = pa.table({"product_category_key": ["1"]})
    pq.write_table(invalid_table, tmp_path / "product_categories.parquet")
    raw_tables = RawTables(spark, str(tmp_path))
    with pytest.raises(
        SourceError, match="is string, not bigint; category_name is missing"
    ):
        raw_tables.validate("product_categories")
    with pytest.raises(SourceError, match="no table calendar"):
        raw_tables.read("calendar")


@pytest.mark.parametrize("partition", [None, "part"])
def test_replace_writes_once_and_moves_staged_files(
    spark, database, numbers, monkeypatch, partition
):
    moved_files = set()
    original_move = Folder.move_entries

    def move_spy(staging_dir: Folder, target_dir: Folder) -> None:
        moved_files.update(list_data_files(staging_dir.path))
        original_move(staging_dir, target_dir)

    monkeypatch.setattr(Folder, "move_entries", move_spy)
    database.replace("numbers", numbers.where("id < 5"), ["id"], partition)
    assert moved_files and list_data_files(database.location("numbers")) == moved_files
    assert not list_data_files(database.folder / "_staged")
    assert collect_sorted_rows(database.read("numbers")) == [
        (n, n % 3) for n in range(5)
    ]


@pytest.mark.parametrize("whole", [True, False])
def test_read_and_resume_return_all_rows_after_interrupted_move(
    database, numbers, monkeypatch, whole
):
    original_names = Folder.names
    original_move = Folder.move_entries

    def move_one_then_crash(staging_dir: Folder, target_dir: Folder) -> None:
        monkeypatch.setattr(Folder, "move_entries", original_move)
        monkeypatch.setattr(Folder, "names", lambda folder: original_names(folder)[:1])
        original_move(staging_dir, target_dir)
        monkeypatch.undo()
        raise SimulatedCrash

    monkeypatch.setattr(Folder, "move_entries", move_one_then_crash)
    df = numbers.where("id > 2")
    metadata = {"_mine.json": 7}
    with pytest.raises(SimulatedCrash):
        if whole:
            database.replace("numbers", df, ["id"], "part", notes=metadata)
        else:
            database.rewrite_partitions("numbers", [0, 1, 2], df, notes=metadata)
    for read in (database.read, database.resume):
        assert collect_sorted_rows(read("numbers")) == [(n, n % 3) for n in range(3, 9)]
        assert database.note("numbers", "_mine.json") == 7
