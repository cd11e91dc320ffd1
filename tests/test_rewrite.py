"""Verify exports rewritten as standard CSV using Python's `csv` module. All data is synthetic."""

from __future__ import annotations

import csv
import gzip
import json
from collections import defaultdict
from pathlib import Path

import pytest

from starloom.ingest import rewrite
from starloom.ingest.load import LoadError
from starloom.ingest.rewrite import CSV_OPTIONS, standardize_exports, verify_parts
from tests import plain_csv
from tests.support import collect_sorted_rows, write_files
from tests.test_ingest import EDGE_CASE_FILES, generate_random_files, sample_files


def read_part_files(output_dir: Path) -> list[list[list[str]]]:
    def read_part(path: Path) -> list[list[str]]:
        opener = gzip.open if path.suffix == ".gz" else open
        with opener(path, "rt", encoding="utf-8", newline="") as file:
            return list(csv.reader(file, strict=True))

    return [read_part(path) for path in output_dir.glob("*/part-*")]


def read_written_records(output_dir: Path) -> dict[str, list[tuple]]:
    """Return each source file's records in order, as (non-empty fields by name, extra fields)."""
    records_by_source = defaultdict(dict)
    for header, *rows in read_part_files(output_dir):
        for source, position, *values, extra_fields in rows:
            assert (
                int(position) not in records_by_source[source]
                and len(values) == len(header) - 3
            )
            records_by_source[source][int(position)] = non_empty_fields(
                header[2:], values
            ), json.loads(extra_fields or "[]")
    return {
        source: [rows[position] for position in sorted(rows)]
        for source, rows in records_by_source.items()
    }


def non_empty_fields(names: list[str], values: list[str]) -> dict[str, str]:
    return {name.lower(): value for name, value in zip(names, values) if value}


def hard_files() -> dict[str, bytes]:
    edge_case_csv = (
        '_order,_Surplus,x\n#1,\\,"\\"""\n" a ","\x00","\r"\nNULL,\ufeff,\t\n'
    )
    return {
        **EDGE_CASE_FILES,
        **generate_random_files(24),
        "Odd.csv": edge_case_csv.encode(),
        "b/Odd.csv": b"X\n1\n",
    }


@pytest.mark.parametrize("make, split", [(hard_files, "4096"), (sample_files, "128m")])
def test_rewrite_preserves_every_record(spark, tmp_path, configure, make, split):
    configure({"spark.sql.files.maxPartitionBytes": split})
    files = plain_csv.read_csv_files(make())
    output_dir = tmp_path / "out {1}"
    encodings = ["utf-8", "utf-16", "utf-8-sig"]
    contents = {f.path: f.text.encode(encodings[n % 3]) for n, f in enumerate(files)}
    report_df = standardize_exports(
        spark, write_files(tmp_path / "in", contents), str(output_dir)
    )

    def build_expected_row(f: plain_csv.CsvFile) -> tuple:
        width_diffs = [
            len(row) - len(f.header) for row in f.records if f.status != "failed"
        ]
        counts = (
            len(width_diffs),
            sum(n < 0 for n in width_diffs),
            sum(n > 0 for n in width_diffs),
        )
        return f.path, "loaded" if width_diffs else f.status, *counts

    report_rows = collect_sorted_rows(
        report_df, "file_path", "status", "row_count", "narrow_rows", "wide_rows"
    )
    assert report_rows == sorted(map(build_expected_row, files))
    assert read_written_records(output_dir) == {
        f.path: [
            (non_empty_fields(f.columns, row), row[len(f.columns) :])
            for row in f.records
        ]
        for f in files
        if f.records and f.status != "failed"
    }


def test_large_file_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure({"spark.sql.files.openCostInBytes": "1"})
    text = "n,note\n" + "".join(
        f'{n},"Иван Петров,\r\n{"я" * 200}"\n' for n in range(40_000)
    )
    input_dir = write_files(tmp_path / "in", {"Notes.csv": text.encode("windows-1251")})
    report_df = standardize_exports(
        spark, input_dir, str(tmp_path / "out"), compression="gzip"
    )
    assert collect_sorted_rows(report_df, "encoding", "row_count") == [
        ("windows-1251", 40_000)
    ]
    part_sizes = [len(part) for part in read_part_files(tmp_path / "out")]
    assert max(part_sizes) <= 3 * 40_000 / min(spark.sparkContext.defaultParallelism, 8)
    expected = plain_csv.CsvFile("Notes.csv", text.encode()).kept
    assert read_written_records(tmp_path / "out") == {
        "Notes.csv": [(row, []) for row in expected]
    }


def test_verify_parts_detects_changed_missing_and_duplicate_rows(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(rows, "a string, b string")

    path = str(tmp_path / "parts")
    make_df(("x", ""), ("x", ""), ("", "")).write.options(
        **CSV_OPTIONS, quoteAll=True
    ).csv(path)
    verify_parts(make_df(("", ""), ("x", ""), ("x", "")), path)
    for mismatched_rows in (
        [("x", ""), ("", "x"), ("", "")],
        [("", "")],
        [("", "")] * 3,
    ):
        with pytest.raises(LoadError):
            verify_parts(make_df(*mismatched_rows), path)


def test_failed_table_does_not_block_other_tables(spark, tmp_path, monkeypatch):
    def fake_verify_parts(df, path):
        if path.endswith("/bad"):
            raise LoadError("damaged")

    monkeypatch.setattr(rewrite, "verify_parts", fake_verify_parts)
    input_dir = write_files(tmp_path, {"bad.csv": b"k\n1\n", "good.csv": b"k\n1\n"})
    assert collect_sorted_rows(
        standardize_exports(spark, input_dir), "file_path", "status", "row_count"
    ) == [
        ("bad.csv", "failed", 0),
        ("good.csv", "loaded", 1),
    ]


def test_rejects_unsafe_output_paths_and_returns_no_rows_without_csv_files(
    spark, tmp_path
):
    input_dir = write_files(tmp_path / "in", {"notes.txt": b"x"})
    with pytest.raises(FileExistsError):
        standardize_exports(
            spark, input_dir, write_files(tmp_path / "out", {"mine.txt": b"x"})
        )
    with pytest.raises(ValueError):
        standardize_exports(spark, input_dir, f"{input_dir}/copies")
    assert standardize_exports(spark, input_dir).isEmpty()
