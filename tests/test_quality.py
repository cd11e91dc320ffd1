"""Check data quality jobs with no SQL definition against plain Python. Personal data is synthetic."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom.quality.checks import declare, run_checks
from starloom.quality.identity import (
    customer_golden_records,
    customer_identity_clusters,
)
from starloom.quality.inventory import column_profile, table_preview, table_row_counts
from starloom.sources.schemas import RAW_TABLES
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    sample_data_path,
    write_raw_tables,
)


@pytest.fixture(params=["odd", "empty", "sample"])
def source(request):
    is_sample = request.param == "sample"
    return (
        sample_data_path("sf0.01")
        if is_sample
        else request.getfixturevalue(request.param)
    )


def read_table_rows(source: str, table: str) -> list[dict]:
    return pq.read_table(Path(source, f"{table}.parquet")).to_pylist()


def test_unique_counts_values_and_not_null_counts_rows(spark):
    tables = {
        "ids": spark.createDataFrame([(n,) for n in (1, 1, 1, 2, None, None)], "id int")
    }
    tables["clean"] = tables["ids"].where("id = 2")
    key_checks = {"id": ["unique", "not_null"]}
    checks = declare(
        {"missing": {"id": ["unique"]}, "ids": key_checks, "clean": key_checks}
    )
    assert collect_sorted_rows(
        run_checks(spark, tables.__getitem__, checks).drop("column_name")
    ) == [
        ("clean", "not_null", 0, True),
        ("clean", "unique", 0, True),
        ("ids", "not_null", 2, False),
        ("ids", "unique", 1, False),
        ("missing", "unique", None, False),
    ]


def test_column_profile(spark, source):
    expected = []
    for table, columns in RAW_TABLES.items():
        rows = read_table_rows(source, table)
        for name, dtype in columns.items():
            values = [
                row[name]
                for row in rows
                if row[name] is not None and row[name] == row[name]
            ]
            counts = Counter(values)
            numbers = [float(value) for value in values if dtype != "string"]
            lengths = [len(value) for value in values if dtype == "string"]
            expected.append(
                (table, name, len(rows), len(rows) - len(values), len(counts))
                + (max(counts.values(), default=0), min(numbers, default=None))
                + (max(numbers, default=None), max(lengths, default=None))
            )
    assert_same_rows(collect_sorted_rows(column_profile(spark, source)), expected)


def test_distinct_count_preserves_bigint_precision(spark, tmp_path):
    source = write_raw_tables(
        tmp_path, customers=[{"customer_key": 2**62 + n} for n in range(3)]
    )
    profile_df = column_profile(spark, source).where(
        "table_name = 'customers' AND null_count = 0"
    )
    assert collect_sorted_rows(profile_df, "distinct_count") == [(3,)]


def test_table_preview_returns_source_rows(spark, source):
    def normalize_row(row: dict) -> str:
        non_null = {name: value for name, value in row.items() if value is not None}
        return json.dumps(
            {name: v if v == v else "NaN" for name, v in non_null.items()}
        )

    previews = defaultdict(list)
    for table, row_number, first_columns, row in collect_sorted_rows(
        table_preview(spark, source)
    ):
        columns = list(RAW_TABLES[table])
        assert first_columns == ", ".join(columns[:5]) + "..." * (len(columns) > 5)
        assert row_number == len(previews[table]) + 1
        previews[table].append(normalize_row(json.loads(row)))
    for table in RAW_TABLES:
        source_rows = Counter(map(normalize_row, read_table_rows(source, table)))
        assert (
            len(previews[table]) == min(3, source_rows.total())
            and Counter(previews[table]) <= source_rows
        )


def test_row_counts_optionally_include_undeclared_tables(spark, database):
    database.replace("returns", spark.range(2))
    database.replace("calendar", spark.range(3))
    assert collect_sorted_rows(table_row_counts(spark, database.address)) == [
        ("calendar", 3)
    ]
    all_counts_df = table_row_counts(spark, database.address, declared_only=False)
    assert collect_sorted_rows(all_counts_df) == [("calendar", 3), ("returns", 2)]


def get_clusters(source: str) -> dict[int, set[int]]:
    def normalize_text(text: str | None) -> bytes:
        return (text or "").strip(" ").encode().lower()

    def is_valid_birth_date(text: str | None) -> bool:
        try:
            return date.fromisoformat(text).isoformat() == text != "1900-01-01"
        except (TypeError, ValueError):
            return False

    customers_by_match_key = defaultdict(set)
    clusters = {}
    for row in read_table_rows(source, "customers"):
        if (key := row["customer_key"]) is not None:
            clusters[key] = {key}
            names = normalize_text(row["first_name"]), normalize_text(row["last_name"])
            if normalize_text(row["email_address"]):
                customers_by_match_key[normalize_text(row["email_address"])].add(key)
            if all(names) and is_valid_birth_date(row["birth_date"]):
                customers_by_match_key[names, row["birth_date"]].add(key)
    for keys in customers_by_match_key.values():
        merged = set().union(*(clusters[key] for key in keys))
        clusters.update(dict.fromkeys(merged, merged))
    return clusters


def test_identity_clusters(spark, source):
    expected = [
        (key, min(cluster), len(cluster))
        for key, cluster in get_clusters(source).items()
    ]
    assert_same_rows(
        collect_sorted_rows(customer_identity_clusters(spark, source)), expected
    )


def test_golden_records_use_latest_non_empty_values(spark, source):
    clusters = get_clusters(source)
    rows_by_entity = defaultdict(list)
    for row in read_table_rows(source, "customers"):
        if cluster := clusters.get(row["customer_key"]):
            rows_by_entity[min(cluster), len(cluster)].append(row)

    def get_latest_value(rows: list[dict], column: str):
        candidates = [
            (row["customer_key"], row[column])
            for row in rows
            if row[column] not in (None, "")
        ]
        return max(candidates)[1] if candidates else None

    columns = list(RAW_TABLES["customers"])[1:]
    expected = [
        (*entity, *(get_latest_value(rows, c) for c in columns))
        for entity, rows in rows_by_entity.items()
    ]
    assert_same_rows(
        collect_sorted_rows(customer_golden_records(spark, source)), expected
    )


def test_different_names_with_same_concatenation_do_not_match(spark, tmp_path):
    names = [("Ann", "Aroy"), ("Anna", "Roy"), (" ANNA", "roy ")]
    customers = [
        {
            "customer_key": key,
            "first_name": first,
            "last_name": last,
            "birth_date": "1980-01-01",
        }
        for key, (first, last) in enumerate(names)
    ]
    clusters_df = customer_identity_clusters(
        spark, write_raw_tables(tmp_path, customers=customers)
    )
    assert collect_sorted_rows(clusters_df) == [(0, 0, 1), (1, 1, 2), (2, 1, 2)]
