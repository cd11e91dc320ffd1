"""Tests for values that cannot be parsed as a column's declared or dominant type. All data is synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from starloom.ingest import load
from starloom.ingest.outliers import csv_unfit_values, type_outliers
from starloom.sources.schemas import RAW_TABLES, camel_case
from tests import plain_csv
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    write_files,
)
from tests.test_ingest import EDGE_CASE_FILES, sample_files

MIXED_TYPE_FILES = {
    **EDGE_CASE_FILES,
    "x/Shop_Products.csv": (
        b"ProductKey,ProductPrice,Sold\n"
        + b"1,2.5,true\n" * 16
        + b'x,"1,5",NA\nx,n/a\n'
    ),
    "y/Shop_Products.csv": b"Sold,ProductPrice,ProductKey\nmaybe,3,7\nFALSE,4,8\nno,no,no,wide\n",
    "z/Shop_Products.csv": b"ProductKey,productkey\nfailed,failed\n",
    # The same header in another table, where numeric values are the minority.
    "x/Shop_Notes.csv": b"ProductKey,ProductPrice,Sold\n"
    + b"a,b,c\n" * 30
    + b"1,2,3\n",
    "x/Shop_Calendar.csv": b"CalendarDate,ProductKey\nsoon,undeclared\n",
    "x/Shop_Counts.csv": b"n\n" + b"1\n" * 30 + b"9223372036854775808\n1.5\n",
}


def get_non_null_values(file: plain_csv.CsvFile, column: str) -> list[str]:
    return [
        value
        for row in file.kept
        if (value := plain_csv.parse_field(row.get(column), "string"))
    ]


def expected_unparseable_values(files: list[plain_csv.CsvFile]) -> list[tuple]:
    schemas = {name.title(): columns for name, columns in RAW_TABLES.items()}
    unparseable_counts = Counter(
        (f.path, f.table, column, data_type, value)
        for f in files
        for column, data_type in schemas.get(f.table, {}).items()
        for value in get_non_null_values(f, camel_case(column))
        if plain_csv.parse_field(value, data_type) is None
    )
    return [(*key, count) for key, count in unparseable_counts.items()]


def expected_type_outliers(
    files: list[plain_csv.CsvFile], min_percent: int
) -> list[tuple]:
    values, expected_rows = defaultdict(list), []
    for f in files:
        for column in f.columns:
            values[f.table, column] += [
                (f.path, value) for value in get_non_null_values(f, column)
            ]
    for table, column, inferred, count, _ in plain_csv.expected_column_types(files):
        for data_type in ("bigint", "double", "boolean"):
            outliers = Counter(
                v
                for v in values[table, column]
                if plain_csv.parse_field(v[1], data_type) is None
            )
            if 100 * (count - outliers.total()) >= min_percent * count:
                expected_rows += [
                    (table, column, inferred, data_type, count, *v, n)
                    for v, n in outliers.items()
                ]
                break
    return expected_rows


@pytest.fixture(scope="module", params=["mixed", "sample"])
def exports(request, tmp_path_factory):
    contents = MIXED_TYPE_FILES if request.param == "mixed" else sample_files()
    return write_files(
        tmp_path_factory.mktemp("exports"), contents
    ), plain_csv.read_csv_files(contents)


def test_reports_all_unparseable_values(spark, exports):
    folder, files = exports
    assert_same_rows(
        collect_sorted_rows(csv_unfit_values(spark, folder)),
        expected_unparseable_values(files),
    )


def test_reports_all_type_outliers(spark, exports):
    folder, files = exports
    actual_rows = collect_sorted_rows(type_outliers(spark, folder))
    assert_same_rows(actual_rows, expected_type_outliers(files, 90))
    assert actual_rows


def test_min_percent_determines_dominant_type_without_broadcast_joins(
    spark, tmp_path, no_broadcasts
):
    files = plain_csv.read_csv_files(MIXED_TYPE_FILES)
    boundary_row = (
        "Products",
        "ProductKey",
        "string",
        "bigint",
        20,
        "x/Shop_Products.csv",
        "x",
        2,
    )
    actual_rows = collect_sorted_rows(
        type_outliers(spark, write_files(tmp_path, MIXED_TYPE_FILES), min_percent=91)
    )
    assert_same_rows([*actual_rows, boundary_row], expected_type_outliers(files, 90))
    with pytest.raises(ValueError, match="percent"):
        type_outliers(spark, str(tmp_path), min_percent=50)


@pytest.mark.parametrize("job", [csv_unfit_values, type_outliers])
def test_empty_folder_returns_no_rows(spark, tmp_path, job):
    assert collect_sorted_rows(job(spark, str(tmp_path))) == []


def test_unparseable_values_query_splits_each_record_once(spark, tmp_path):
    plan = get_executed_plan(
        csv_unfit_values(spark, write_files(tmp_path, MIXED_TYPE_FILES))
    )
    assert plan.count("regexp_extract_all") == plan.count("MapInArrow") == 1


def test_strict_load_reports_all_unparseable_values(spark, tmp_path, database):
    with pytest.raises(load.LoadError, match="5 values do not fit"):
        load.load_bronze_sales(
            spark,
            write_files(tmp_path / "in", MIXED_TYPE_FILES),
            database.address,
            strict=True,
        )
    files = [
        f
        for f in plain_csv.read_csv_files(MIXED_TYPE_FILES)
        if f.table in load.SALES_EXPORTS
    ]
    assert_same_rows(
        collect_sorted_rows(database.reports.read("sales_unfit_values")),
        expected_unparseable_values(files),
    )
    assert not database.has("sales")


def test_failed_strict_load_leaves_table_unchanged(spark, tmp_path, database):
    folder = write_files(
        tmp_path / "in", {"Customers.csv": b"CustomerKey\n1\nNA\nx,wide\n"}
    )
    load.load_bronze_customers(spark, folder, database.address, strict=True)
    write_files(tmp_path / "in", {"Customers.csv": b"CustomerKey\n2\nthree\nthree\n"})
    with pytest.raises(load.LoadError, match="2 values do not fit"):
        load.load_bronze_customers(spark, folder, database.address, strict=True)
    assert_same_rows(
        collect_sorted_rows(database.read("customers"), "customer_key"), [(1,), (None,)]
    )
    assert collect_sorted_rows(
        database.reports.read("customers_files"), "row_count"
    ) == [(2,)]
    assert collect_sorted_rows(
        database.reports.read("customers_unfit_values"), "value"
    ) == [("three",)]
