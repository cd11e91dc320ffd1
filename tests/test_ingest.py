"""Test the CSV jobs against Python's `csv` module. All files, even malformed ones, are synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom.cli import main
from starloom.ingest import audits, load, traces
from starloom.ingest.detection import detect_file_encoding
from starloom.ingest.exports import CsvDataset
from starloom.ingest.lines import CsvFolder
from starloom.ingest.names import MISSING_MARKERS
from starloom.ingest.transcode import convert_detected_encoding, transcode_utf8
from starloom.sources import schemas
from starloom.sources.database import Database
from tests import plain_csv
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    sample_data_path,
    write_files,
)

BOM = b"\xef\xbb\xbf"

EDGE_CASE_FILES = {
    "a/Shop_Sales_2015.csv": (
        b"OrderDate,OrderQuantity,UnitPrice,OrderNumber\r\n"
        b'2015-01-02, 3 ,1e2,"x\r\n\r\ny"\r\n\r\n2015-01-03,+4,.5\r\n'
        b"junk,9223372036854775808,5F,NA\r\n1,2,3,4,\r\n \r\n"
        b"OrderDate,OrderQuantity,UnitPrice,OrderNumber\r\n"
        b'"",2.0,NaN,"N/A"'
    ),
    "a b+c%/Shop_Sales 2015.csv": BOM
    + b'\n\n" OrderNumber ",Till No.,OrderDate\nS\xc3\xa9,7,x\n',
    "b [1]/Shop_Sales_2015.csv": b"OrderNumber,OrderDate,OrderQuantity,UnitPrice\nJOS\xc9,,1,2\n",
    "b [1]/Shop_Sales_2016.csv": b"OrderDate,orderdate\n1,2\n1,2,3\n",
    "c/Shop_Sales_2016.csv": b"OrderDate\n1,2\n",
    "c/Shop_Sales_2017.csv": b"",
    "c/Shop_Customers.csv": BOM + b"CustomerKey,City\n1,Z\xf6ll\n",
    "d/Shop_Customers.csv": b'CustomerKey,City,"Two\nLines"\n2," a, ""b"" ",26" wheel\n3,5" x,y\n',
    "d/e/Shop_Customers.csv": b'CustomerKey,Occupation\n4,"'
    + b'long ""note"",\n' * 400
    + b'"\n',
    "Shop_Shop_Types (v1.2).csv": (
        b"i,n,f,b,d,y,none,short\n1,NA,1.5,True,2016-01-02,Y,\n-2,3,2,fALSE,2016-01-03,N,null\n"
    ),
    "Umsätze.csv": "Größe,a`b,_source_file\n1,2,3\n".encode(),
    "mark_only.csv": BOM,
    "blank.csv": b"\n\r\n",
    "notes.txt": b"a,b\n1,2\n",
    "_b/Shop_Sales_2015.csv": b"OrderDate,OrderQuantity\n2015-05-05,7\n",
    ".c/x.csv": b"k\n1\n",
    "_Notes.csv": b"k\n\xe9\n",
    "export 10:30.csv": b"k\n\xe9\n",
    "folder.csv/inside.csv": b"k\n1\n",
    "upper.CSV": b"a,b\n1,2\n",
}


def generate_random_files(count: int) -> dict[str, bytes]:
    """Generate small CSV files with many quotes, line breaks and ragged records."""
    rng, files = random.Random(7), {}
    tokens = ["a", "12", ",", '"', '""', "\n", "\r\n", "\n\n", " ", "é", "x" * 40]
    for file_index in range(count):
        buffer, num_columns = io.StringIO(), rng.randint(1, 4)
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writerow([f"c{i}" for i in range(num_columns)])
        for _ in range(rng.randint(0, 25)):
            sizes = [
                rng.choice([0, 1, 1, 3, 12])
                for _ in range(num_columns + rng.randint(-1, 1))
            ]
            writer.writerow(["".join(rng.choices(tokens, k=size)) for size in sizes])
        text = buffer.getvalue().rstrip("\r\n") if file_index % 3 else buffer.getvalue()
        files[f"{file_index}/Notes.csv"] = text.encode(
            rng.choice(["utf-8", "utf-8-sig", "latin-1"])
        )
    return files


def sample_files() -> dict[str, bytes]:
    table = pq.read_table(f"{sample_data_path('sf0.01')}/csv_files.parquet")
    return dict(zip(*(column.to_pylist() for column in table.columns)))


@pytest.fixture(scope="module", params=["awkward", "sample"])
def exports(request, tmp_path_factory):
    """Write the test files and return their folder and their reference-parsed contents."""
    contents = EDGE_CASE_FILES if request.param == "awkward" else sample_files()
    folder = write_files(tmp_path_factory.mktemp("exports") / "in {1}", contents)
    return folder, plain_csv.read_csv_files(contents)


@pytest.fixture
def tiny_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "96",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


def test_every_file_is_reported_and_every_value_is_stored(spark, exports, database):
    folder, files = exports
    report_df = load.ingest_directory(spark, folder, database.address)
    assert_same_rows(collect_sorted_rows(report_df), plain_csv.load_report(files))
    types = {
        (table, column): data_type
        for table, column, data_type, *_ in plain_csv.expected_column_types(files)
    }
    for table in {table for table, _ in types}:
        table_df = database.read(table)
        assert {
            (table, name): data_type for name, data_type in table_df.dtypes[1:]
        } == {key: data_type for key, data_type in types.items() if key[0] == table}
        expected = [
            (
                f.path,
                *(
                    plain_csv.parse_field(row.get(name), data_type)
                    for name, data_type in table_df.dtypes[1:]
                ),
            )
            for f in files
            if f.table == table
            for row in f.kept
        ]
        assert_same_rows(collect_sorted_rows(table_df), expected)


def test_infers_column_types(spark, exports):
    folder, files = exports
    inferred_df = audits.infer_column_types(spark, folder)
    assert_same_rows(
        collect_sorted_rows(inferred_df), plain_csv.expected_column_types(files)
    )


def test_loads_sales_and_customers_with_declared_schemas(spark, exports):
    folder, files = exports
    sales = plain_csv.declared_rows(files, load.SALES_EXPORTS, schemas.SALES_COLUMNS)
    assert_same_rows(collect_sorted_rows(load.load_bronze_sales(spark, folder)), sales)
    customers = plain_csv.declared_rows(files, ["Customers"], schemas.CUSTOMER_COLUMNS)
    assert_same_rows(
        collect_sorted_rows(load.load_bronze_customers(spark, folder)), customers
    )


def test_reports_bad_lines_and_quarantines_dropped_records(spark, exports, database):
    folder, files = exports
    bad_lines_df = audits.csv_bad_lines(spark, folder, database.address)
    assert_same_rows(
        collect_sorted_rows(bad_lines_df), plain_csv.expected_bad_lines(files)
    )
    dropped = [
        (f.path, record_number, row)
        for f in files
        for record_number, row in enumerate(f.records, 1)
        if len(row) > len(f.header)
    ]
    quarantined = collect_sorted_rows(
        database.read("csv_quarantine"), "file_path", "record_number", "fields"
    )
    assert_same_rows(quarantined, dropped)


def test_schema_drift(spark, exports):
    folder, files = exports
    assert_same_rows(
        collect_sorted_rows(audits.csv_schema_drift(spark, folder)),
        plain_csv.expected_schema_drift(files),
    )


def test_encoding_audit(spark, exports):
    folder, files = exports
    assert_same_rows(
        collect_sorted_rows(audits.encoding_audit(spark, folder)),
        plain_csv.expected_encoding_audit(files),
    )


def test_transcoding_changes_only_the_encoding(spark, exports, tmp_path):
    folder, files = exports
    write_files(tmp_path, {files[0].path: b"left by an earlier run"})
    report_df = transcode_utf8(spark, folder, str(tmp_path))
    expected = {f.path: f.text.encode() for f in files}
    output_files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(tmp_path)): path.read_bytes() for path in output_files
    } == expected
    assert all(Path(folder, f.path).read_bytes() == f.content for f in files)
    digests = {
        path: hashlib.sha256(content).hexdigest() for path, content in expected.items()
    }
    assert_same_rows(
        collect_sorted_rows(report_df),
        [
            (f.path, f.encoding, len(expected[f.path]), len(f.text), digests[f.path])
            for f in files
        ],
    )


def test_loader_traces_match_reference_parser(spark, tmp_path):
    folder = write_files(tmp_path, EDGE_CASE_FILES)
    files = plain_csv.read_csv_files(EDGE_CASE_FILES)

    def count_occurrences(rows) -> list[tuple]:
        return [(*row, count) for row, count in Counter(rows).items()]

    def summarize_ragged_records(f: plain_csv.CsvFile) -> tuple:
        field_count_diffs = [len(row) - len(f.header) for row in f.records]
        dropped = sum(n > 0 for n in field_count_diffs)
        return (
            f.path,
            len(field_count_diffs) - dropped,
            sum(n < 0 for n in field_count_diffs),
            dropped,
        )

    expected = {
        traces.trace_records: [(f.path, row) for f in files for row in f.records],
        traces.trace_ragged_files: [
            summarize_ragged_records(f) for f in files if f.header
        ],
        traces.trace_decoding: count_occurrences(
            (f.table, f.encoding, value)
            for f in files
            for row in f.records
            for value in row
            if not value.isascii()
        ),
        traces.trace_markers: count_occurrences(
            (f.table, name, value)
            for f in files
            for row in f.kept
            for name, value in row.items()
            if value in MISSING_MARKERS
        ),
        traces.trace_column_names: count_occurrences(
            (f.table, *names) for f in files for names in zip(f.header, f.columns)
        ),
    }
    for trace, rows in expected.items():
        assert_same_rows(collect_sorted_rows(trace(spark, folder)), rows)
    unloaded = collect_sorted_rows(
        traces.trace_unloaded_files(spark, folder), "file_path", "status"
    )
    assert_same_rows(
        unloaded, [(f.path, f.status) for f in files if f.status != "loaded"]
    )


def test_records_and_record_numbers_are_preserved_across_splits(
    spark, tmp_path, scratch, tiny_splits
):
    contents = {**generate_random_files(30), **EDGE_CASE_FILES}
    folder = write_files(tmp_path, contents)
    files = plain_csv.read_csv_files(contents)
    dataset = CsvDataset.read(CsvFolder(spark, folder), scratch)
    records_df = dataset.records()
    assert records_df.select("file_id", "start").distinct().count() > 3 * len(files)
    assert_same_rows(
        collect_sorted_rows(records_df, "file_path", "fields"),
        [(f.path, row) for f in files for row in f.records],
    )
    ragged_df = audits.find_ragged_records(dataset, scratch).drop("fields")
    assert_same_rows(
        collect_sorted_rows(ragged_df), plain_csv.expected_bad_lines(files)
    )
    assert_same_rows(
        collect_sorted_rows(audits.encoding_audit(spark, folder)),
        plain_csv.expected_encoding_audit(files),
    )


def test_rereading_records_is_deterministic_without_cache_or_shuffle(
    spark, tmp_path, scratch, tiny_splits, no_broadcasts, configure
):
    contents = generate_random_files(8)
    dataset = CsvDataset.read(
        CsvFolder(spark, write_files(tmp_path, contents)), scratch
    )
    # Simulate having fewer executors, where a new scan would use different split boundaries.
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    assert_same_rows(
        collect_sorted_rows(dataset.records(), "file_path", "fields"),
        [
            (f.path, row)
            for f in plain_csv.read_csv_files(contents)
            for row in f.records
        ],
    )
    downstream_plan, _, _ = get_executed_plan(
        dataset.declared_rows(schemas.SALES_COLUMNS)
    ).partition("MapInArrow")
    assert "Generate" in downstream_plan
    assert not any(
        operator in downstream_plan for operator in ("Exchange", "Join", "InMemory")
    )


def test_reload_overwrites_only_loaded_tables(spark, tmp_path, database):
    folder = write_files(tmp_path / "in", {"a.csv": b"k\n1\n2\n", "b.csv": b"k\n3\n"})
    load.ingest_directory(spark, folder, database.address)
    write_files(
        tmp_path / "in", {"a.csv": b"j\nx\n", "b.csv": b"k\n", "x/a.csv": b"J\ny\n"}
    )
    load.ingest_directory(spark, folder, database.address)
    assert database.tables() == ["a", "b"]
    assert collect_sorted_rows(database.read("a")) == [("a.csv", "x"), ("x/a.csv", "y")]
    assert collect_sorted_rows(database.read("b")) == [("b.csv", 3)]


def test_ingest_continues_after_file_and_table_failures(
    spark, tmp_path, database, monkeypatch
):
    contents = {
        "good.csv": b"k,\n1,2\n",
        "unclosed.csv": b'k\n"1\n2\n',
        "unwritable.csv": b"k\n1\n",
        "Shop_.csv": b"k\n1\n",
    }
    original_replace = Database.replace

    def failing_replace(self, table, *args, **kwargs):
        if table == "unwritable":
            raise OSError("disk full")
        return original_replace(self, table, *args, **kwargs)

    monkeypatch.setattr(Database, "replace", failing_replace)
    folder = write_files(tmp_path / "in", contents)
    # Simulate a file that is deleted after being listed but before being read.
    original_paths = CsvFolder.paths
    deleted_file_df = spark.sql("SELECT 'unreadable.csv'")
    monkeypatch.setattr(
        CsvFolder, "paths", lambda self: original_paths(self).union(deleted_file_df)
    )
    load.ingest_directory(spark, folder, database.address)
    assert collect_sorted_rows(
        database.reports.read("load_report"), "file_path", "status", "problem"
    ) == [
        ("Shop_.csv", "loaded", None),
        ("good.csv", "loaded", None),
        ("unclosed.csv", "failed", "a quote is never closed"),
        ("unreadable.csv", "failed", "cannot be opened: it is gone"),
        ("unwritable.csv", "failed", "table not written: disk full"),
    ]
    assert database.read("good").columns == ["_source_file", "k", "Unnamed_1"]
    assert (
        main(["ingest_directory", folder, "--database", database.address], spark) == 1
    )


def test_declared_schema_load_reports_every_failed_file(spark, tmp_path, database):
    folder = write_files(
        tmp_path / "in", {f"{n}/Shop_Customers.csv": b"" for n in range(30)}
    )
    load.load_bronze_customers(spark, folder, database.address)
    report_df = database.reports.read("customers_files")
    assert (
        collect_sorted_rows(report_df, "status", "problem")
        == [("failed", "no header")] * 30
    )


def test_tables_differing_only_in_case_are_stored_separately(spark, tmp_path, database):
    folder = write_files(
        tmp_path / "in", {"x/Notes.csv": b"k\n1\n", "y/notes.csv": b"k\nb\n"}
    )
    load.ingest_directory(spark, folder, database.address)
    actual = [
        collect_sorted_rows(database.read(table), "k") for table in database.tables()
    ]
    assert actual == [[(1,)], [("b",)]]


def test_converts_files_from_detected_encoding(spark, tmp_path):
    russian = "имя\r\nПривет, это проверка кодировки\n"
    ascii_prefix = "a\n" * 80_000
    texts = {"utf-16": russian, "windows-1251": russian, "utf-8-sig": "é"}
    texts |= {
        "windows-1252": ascii_prefix + "D’Arc",
        "cp1251": ascii_prefix + "Иван Петров",
    }
    contents = {
        f"_{encoding}/x.csv": text.encode(encoding) for encoding, text in texts.items()
    }
    folder = write_files(tmp_path / "in", {**contents, "none.csv": b""})
    target = tmp_path / "out"
    report_df = convert_detected_encoding(spark, folder, str(target))
    expected = {
        "none.csv": "",
        **{f"_{encoding}/x.csv": text for encoding, text in texts.items()},
    }
    assert {
        path: (target / path).read_bytes().decode() for path in expected
    } == expected
    assert_same_rows(
        collect_sorted_rows(report_df, "file_path", "char_count", "sha256"),
        [
            (p, len(text), hashlib.sha256(text.encode()).hexdigest())
            for p, text in expected.items()
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        load.ingest_directory,
        load.load_bronze_sales,
        audits.csv_bad_lines,
        audits.encoding_audit,
        detect_file_encoding,
        transcode_utf8,
    ],
)
def test_folder_without_csv_files_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_files(tmp_path, {"notes.txt": b"x"})).count() == 0


def test_transcoding_continues_after_failure_and_rejects_target_inside_source(
    spark, tmp_path
):
    folder = write_files(tmp_path / "in", {"a.csv": b"\xe9", "b.csv": b"b"})
    target = write_files(tmp_path / "out", {"b.csv/in_the_way": b""})
    assert collect_sorted_rows(
        transcode_utf8(spark, folder, target), "file_path", "byte_count"
    ) == [
        ("a.csv", 2),
        ("b.csv", None),
    ]
    with pytest.raises(ValueError):
        transcode_utf8(spark, folder, f"{folder}/copies")


def test_detects_file_encodings(spark, tmp_path):
    french = "nom\nRené Côté, très âgé\n"
    russian = "имя\nПривет, это проверка кодировки\n"
    texts = {
        "ascii": "a,b\n1,2\n",
        "utf-8": french,
        "iso-8859-1": french,
        "windows-1252": "nom\nD’Arc, café €\n",
        "cp850": french,
        "windows-1251": russian,
        "koi8-r": russian,
        "utf-16le": "\ufeff" + russian,
        "utf-16be": french,
    }
    contents = {
        f"{encoding}.csv": text.encode(encoding) for encoding, text in texts.items()
    }
    # The sample ends in the middle of a multibyte character; bytes past the sample are ignored.
    contents["cut.csv"] = ("a" + "é" * 60).encode() + b"\xff"
    detected_df = detect_file_encoding(
        spark, write_files(tmp_path, {**contents, "none.csv": b""}), 100
    )
    expected = [
        ("cut.csv", "utf-8"),
        ("none.csv", None),
        *((f"{encoding}.csv", encoding) for encoding in texts),
    ]
    assert_same_rows(
        collect_sorted_rows(detected_df, "file_path", "encoding"), expected
    )
    assert all(0 < row.confidence <= 1 for row in detected_df.collect() if row.encoding)
