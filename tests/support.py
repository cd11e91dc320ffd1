"""Shared test helpers for building raw tables and comparing results with reference SQL."""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from starloom.sources.schemas import SOURCES

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def sample_data_path(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet with the declared schema of `table`, filling missing columns with null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in SOURCES[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_raw_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables and feeds to `folder` and return its path. Omitted tables are empty."""
    for table in SOURCES:
        write_table(
            folder / f"{table}.parquet" / "first.parquet", table, tables.get(table, [])
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def make_order_line(**overrides) -> dict:
    """Return an order line with valid defaults and the given column overrides."""
    return {
        "order_date": "2016-03-01",
        "order_number": "A",
        "order_line_item": 1,
        "product_key": 1,
        "customer_key": 1,
        "territory_key": 1,
        "order_quantity": 1,
        "unit_price": 10.0,
        "product_standard_cost": 6.0,
        **overrides,
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return _sort_rows(
        _arrow_to_tuples((df.select(*columns) if columns else df).toArrow())
    )


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SOURCES:
        path = Path(source, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def run_duckdb_query(source: str, sql: str) -> list[tuple]:
    with connect_duckdb(source) as connection:
        return _sort_rows(connection.execute(sql).fetchall())


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    """Assert that `df` has the same columns, types and rows as the SQL result, ignoring row order."""
    with connect_duckdb(source) as connection:
        duckdb_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    expected_dtypes = [
        (name, SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert [
        (name, dtype.removesuffix("_ntz")) for name, dtype in df.dtypes
    ] == expected_dtypes
    assert_same_rows(collect_sorted_rows(df), run_duckdb_query(source, sql))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(c.to_pylist() for c in table.columns))
    ]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (
            (0,)
            if value is None
            else (1, repr(value) if isinstance(value, list) else value)
        )

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def crash_at_call(
    monkeypatch, target: type, method: str, call_number: int, after: bool = False
) -> None:
    """Patch `method` to raise `SimulatedCrash` on call `call_number`, before or `after` it runs."""
    original = getattr(target, method)
    call_counter = itertools.count(1)

    def crashing_wrapper(*args, **kwargs):
        should_crash = next(call_counter) == call_number
        if should_crash and not after:
            raise SimulatedCrash
        result = original(*args, **kwargs)
        if should_crash:
            raise SimulatedCrash
        return result

    monkeypatch.setattr(target, method, crashing_wrapper)


def list_data_files(location: str) -> set[str]:
    """List a table's Parquet files. Spark uses new names on each write, so rewrites are detectable."""
    folder = Path(location.removeprefix("file:"))
    return {str(path.relative_to(folder)) for path in folder.rglob("*.parquet")}
