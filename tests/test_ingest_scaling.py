"""Tests for loader parallelism and whole-file type and encoding inference, on synthetic data."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions.numbers import narrowest_type
from starloom.ingest import audits, listing, load, traces
from starloom.ingest.byte_counts import count_bytes
from starloom.ingest.detection import high_byte_profile
from starloom.ingest.exports import CsvDataset
from starloom.ingest.lines import CsvFolder
from starloom.ingest.packing import SplitPlan
from starloom.ingest.records import get_file_splits
from starloom.sources.schemas import CUSTOMER_COLUMNS
from tests import plain_csv
from tests.support import assert_same_rows, collect_sorted_rows, write_files
from tests.test_ingest import EDGE_CASE_FILES, generate_random_files


def sum_per_partition(df, column) -> list[int]:
    return [
        row[1]
        for row in df.groupBy(F.spark_partition_id()).agg(F.sum(column)).collect()
    ]


def test_files_under_one_folder_are_listed_and_opened_in_parallel(
    spark, tmp_path, scratch
):
    contents = {
        f"exports/2017/shop_{n // 4}/day_{n % 4}.csv": b"k\n1\n" for n in range(400)
    }
    folder = CsvFolder(spark, write_files(tmp_path, contents))
    cores = spark.sparkContext.defaultParallelism
    # Each task writes its results to a separate file, so rows per file equal rows per task.
    for listing_df in (
        listing.find_files(spark, folder.root.uri, scratch),
        folder.listing(),
    ):
        assert collect_sorted_rows(listing_df, "file_path") == sorted(
            (path,) for path in contents
        )
        task_output_df = spark.read.parquet(*listing_df.inputFiles()).where(
            "file_path LIKE '%.csv'"
        )
        files_per_task = [
            row[1]
            for row in task_output_df.groupBy(F.input_file_name()).count().collect()
        ]
        assert len(files_per_task) >= min(cores, 8) and max(
            files_per_task
        ) <= 2 * 400 / min(cores, 8)


def test_results_are_independent_of_directory_depth(spark, tmp_path):
    inner_folder = write_files(tmp_path / "deep" / "a" / "_b" / "c", EDGE_CASE_FILES)
    (tmp_path / "deep" / "nothing" / "here").mkdir(parents=True)
    jobs = [
        traces.trace_decoding,
        traces.trace_ragged_files,
        traces.trace_unloaded_files,
    ]
    for job in [
        *jobs,
        traces.trace_markers,
        traces.trace_column_names,
        audits.encoding_audit,
    ]:
        nested_df = job(spark, str(tmp_path / "deep"))
        if "file_path" in nested_df.columns:
            nested_df = nested_df.withColumn(
                "file_path", F.regexp_extract("file_path", "^a/_b/c/(.*)", 1)
            )
        assert (
            collect_sorted_rows(nested_df)
            == collect_sorted_rows(job(spark, inner_folder))
            != []
        )


@pytest.mark.parametrize(
    "sizes", [[200_000] + [3] * 300, [2**power for power in range(18)]]
)
def test_tasks_read_at_most_twice_the_mean_with_skewed_file_sizes(
    spark, tmp_path, scratch, sizes
):
    record = b'1,"a\nb",' + b"x" * 30 + b"\n"
    contents = {
        f"{n}/t.csv": b"k,q,x\n" + record * size for n, size in enumerate(sizes)
    }
    folder = CsvFolder(spark, write_files(tmp_path, contents))
    split_plan = SplitPlan.of(folder.listing())
    dataset = CsvDataset.locate(folder, scratch)
    blocks_df = split_plan.blocks(
        split_plan.files.withColumn("origin", F.lit(0).cast("long"))
    )
    for ranges_df in (blocks_df, dataset.packing.deal(get_file_splits(dataset.files))):
        bytes_per_task = sum_per_partition(ranges_df, F.expr("end - start"))
        assert (
            len(bytes_per_task) == split_plan.tasks
            and max(bytes_per_task) <= 2 * sum(bytes_per_task) / split_plan.tasks
        )
    assert split_plan.tasks >= min(spark.sparkContext.defaultParallelism, 8)
    assert dataset.records().count() == sum(sizes)


def test_ingest_parses_records_only_once(spark, tmp_path, database, monkeypatch):
    folder = write_files(tmp_path / "in", EDGE_CASE_FILES)
    original_records = CsvDataset.records
    calls = []
    original_table_schemas = load.table_schemas

    def spy_records(self, *args):
        calls.append(self)
        return original_records(self, *args)

    def truncate_files_and_infer_schemas(files):
        write_files(Path(folder), dict.fromkeys(EDGE_CASE_FILES, b""))
        return original_table_schemas(files)

    monkeypatch.setattr(CsvDataset, "records", spy_records)
    monkeypatch.setattr(load, "table_schemas", truncate_files_and_infer_schemas)
    report_df = load.ingest_directory(
        spark, folder, database.address, require_written=True
    )
    assert_same_rows(
        collect_sorted_rows(report_df),
        plain_csv.load_report(plain_csv.read_csv_files(EDGE_CASE_FILES)),
    )
    assert len(calls) == 1


def test_type_inference_fast_paths_match_reference_parser(spark):
    tokens = [
        "",
        "0",
        "9" * 18,
        ".",
        "-",
        "+",
        " ",
        "e",
        "E",
        ":",
        "True",
        "FALSE",
        "é",
        "\t",
    ]
    texts = sorted(
        {"".join(combination) for combination in product(tokens, repeat=4)} - {""}
    )
    data_types = ["bigint", "double", "boolean", "string"]
    inferred_type = narrowest_type(
        F.col("value"), {data_type: code for code, data_type in enumerate(data_types)}
    )
    parseable_flags = [
        [plain_csv.parse_field(text, data_type) is not None for data_type in data_types]
        for text in texts
    ]
    inferred_df = spark.createDataFrame(texts, "string").select("value", inferred_type)
    assert collect_sorted_rows(inferred_df) == [
        (text, flags.index(True)) for text, flags in zip(texts, parseable_flags)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.binary(max_size=8), st.text(max_size=8).map(str.encode)),
        max_size=8,
    )
)
def test_block_byte_counts_sum_to_file_byte_counts(parts):
    def get_byte_counts(data: bytes, offset: int) -> Counter:
        return +Counter(
            {(kind, code): count for kind, code, count in count_bytes(data, offset)}
        )

    total, content = Counter(), b""
    for block in (part + b"\n" for part in parts):
        total, content = total + get_byte_counts(block, len(content)), content + block
    assert total == get_byte_counts(content, 0)
    high_byte_count = sum(
        count for (kind, _), count in total.items() if kind in ("apart", "beside_latin")
    )
    assert high_byte_count == sum(byte > 127 for byte in content)


def test_profile_counts_all_high_bytes_across_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    texts = {
        "windows-1251": "a\n" * 80_000 + "Иван Петров\n" * 900,
        "iso-8859-1": "René é\n",
    }
    contents = {
        f"{n}.csv": text.encode(encoding)
        for n, (encoding, text) in enumerate(texts.items())
    }
    profile_df = high_byte_profile(
        spark, write_files(tmp_path, {**contents, "u.csv": "é".encode()})
    )
    expected = [
        (
            f"{n}.csv",
            encoding,
            character.encode(encoding)[0],
            character,
            count,
            int(character == "é"),
        )
        for n, (encoding, text) in enumerate(texts.items())
        for character, count in Counter(text).items()
        if not character.isascii()
    ]
    assert_same_rows(collect_sorted_rows(profile_df), expected)


def test_trailing_non_ascii_text_is_decoded_using_whole_file_detection(
    spark, tmp_path, database, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "10000"})
    ascii_prefix = "CustomerKey,City\n" + "".join(
        f'{n},"Arden,\n{n}"\r\n' for n in range(7000)
    )
    city_by_encoding = {
        "windows-1251": "Тверь",
        "windows-1252": "D’Été",
        "koi8-r": "великие луки",
    }
    city_by_encoding |= dict.fromkeys(["utf-8", "utf-16le", "utf-16be"], "Ċ上∊🚲")
    texts = {
        f"{n}/Shop_Customers.csv": f"{ascii_prefix}-1,{city}"
        for n, city in enumerate(city_by_encoding.values())
    }
    contents = {
        path: text.encode(encoding)
        for (path, text), encoding in zip(texts.items(), city_by_encoding)
    }
    malformed_files = {
        "x/Shop_Customers.csv": ("City\n" + "é\n" * 30).encode() + b"\xff\xfe",
        "y/Shop_Customers.csv": "City\nZell\n".encode("utf-16") + b"\x00\xd8\n\x00!",
        "z/Shop_Customers.csv": 'City\n"open\n'.encode("utf-16"),
    }
    folder = write_files(tmp_path / "in", contents | malformed_files)
    loaded_df = load.ingest_detected_encodings(spark, folder, database.address)
    texts["x/Shop_Customers.csv"] = "City\n" + "é\n" * 30 + "\ufffd\ufffd"
    texts["y/Shop_Customers.csv"] = "City\nZell\n\ufffd\n\ufffd"
    files = plain_csv.read_csv_files(
        {path: text.encode() for path, text in texts.items()}
    )
    assert_same_rows(
        collect_sorted_rows(loaded_df),
        plain_csv.declared_rows(files, ["Customers"], CUSTOMER_COLUMNS),
    )
    report_df = database.reports.read("customers_files").orderBy("file_path")
    assert report_df.select(
        "encoding", "status", "row_count", "undecodable_bytes"
    ).collect() == [
        *((encoding, "loaded", 7001, 0) for encoding in city_by_encoding),
        ("utf-8", "loaded", 31, 2),
        ("utf-16le", "loaded", 3, 3),
        ("utf-16le", "failed", 0, 0),
    ]


def test_utf16_and_utf32_records_are_preserved_across_splits(
    spark, tmp_path, scratch, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "98"})
    files = plain_csv.read_csv_files(generate_random_files(24))
    rng = random.Random(1)
    encodings = ["utf-16le", "utf-16be", "utf-32le", "utf-32be"]
    contents = {f.path: f"\ufeff{f.text}".encode(rng.choice(encodings)) for f in files}
    dataset = CsvDataset.locate(
        CsvFolder(spark, write_files(tmp_path, contents)), scratch, detect=True
    )
    expected = [(f.path, row) for f in files for row in f.records]
    assert_same_rows(
        collect_sorted_rows(dataset.records(), "file_path", "fields"), expected
    )
    assert_same_rows(
        collect_sorted_rows(dataset.files, "file_path", "header"),
        [(f.path, f.header) for f in files],
    )


def test_schema_inference_works_with_encoding_detection(spark, tmp_path, database):
    contents = {
        "a/t.csv": "Имя,n\nИван,1\n".encode("cp1251"),
        "b/t.csv": "n\n2\n".encode("utf-16"),
    }
    folder = write_files(tmp_path / "in", contents)
    load.ingest_directory(spark, folder, database.address, detect_encodings=True)
    assert collect_sorted_rows(database.read("t"), "n", "Имя") == [
        (1, "Иван"),
        (2, None),
    ]
