"""Column-level data quality checks and their runner."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_all_settled
from starloom.operators.relational import drop_null_keys

log = logging.getLogger(__name__)

_REPORT_SCHEMA = pa.schema(
    [
        ("table_name", pa.string()),
        ("column_name", pa.string()),
        ("check_name", pa.string()),
        ("failures", pa.int64()),
        ("passed", pa.bool_()),
    ]
)


def repeated_values(rows: DataFrame, column: str) -> DataFrame:
    """Return one row per duplicated non-null value, with its `count`."""
    return (
        drop_null_keys(rows, [column]).groupBy(column).count().where(F.col("count") > 1)
    )


def null_rows(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return rows.where(F.isnull(column))


def key_failures(rows: DataFrame, column: str) -> DataFrame:
    """Count the failures of both `unique` and `not_null` using a single group-by."""
    value_counts_df = rows.groupBy(F.col(column).alias("value")).count()
    return value_counts_df.agg(
        F.expr("count_if(value IS NOT NULL AND count > 1) AS unique"),
        F.expr("coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS not_null"),
    )


# A check takes a DataFrame and a column name and returns the failures. Register new checks here.
CHECKS: Mapping[str, Callable[[DataFrame, str], DataFrame]] = {
    "unique": repeated_values,
    "not_null": null_rows,
}


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    name: str


def declare(check_config: Mapping[str, Mapping[str, Sequence[str]]]) -> list[Check]:
    """Build a list of checks from a `{table: {column: [check names]}}` mapping."""
    return [
        Check(table, column, check_name)
        for table, column_checks in check_config.items()
        for column, check_names in column_checks.items()
        for check_name in check_names
    ]


def run_checks(
    spark: SparkSession, read: Callable[[str], DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Run the checks concurrently and count their failures. A check passes with zero failures.

    A check that cannot run, for example because its table is missing, gets a null failure count
    and does not pass. The remaining checks still run.
    """
    table_names = dict.fromkeys(check.table for check in checks)
    table_futures = run_all_settled(
        spark, {name: partial(read, name) for name in table_names}
    )

    def count_failures(checks: tuple[Check, ...]) -> dict[str, int]:
        df = table_futures[checks[0].table].result()
        column = checks[0].column
        if len(checks) > 1:
            return key_failures(df, column).first().asDict()
        return {checks[0].name: CHECKS[checks[0].name](df, column).count()}

    def get_check_group(check: Check) -> tuple[Check, ...]:
        key_checks = tuple(
            Check(check.table, check.column, name) for name in ("unique", "not_null")
        )
        return (
            key_checks
            if check in key_checks and set(key_checks) <= set(checks)
            else (check,)
        )

    groups = {check: get_check_group(check) for check in checks}
    count_futures = run_all_settled(
        spark, {group: partial(count_failures, group) for group in groups.values()}
    )
    report_rows = []
    for check, group in groups.items():
        if error := count_futures[group].exception():
            log.error("%s could not run: %s", check, error)
        failure_count = None if error else count_futures[group].result()[check.name]
        values = (
            check.table,
            check.column,
            check.name,
            failure_count,
            failure_count == 0,
        )
        report_rows.append(dict(zip(_REPORT_SCHEMA.names, values)))
    return spark.createDataFrame(pa.Table.from_pylist(report_rows, _REPORT_SCHEMA))
