"""Parameterised jobs for ad hoc queries that have no dedicated report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.relational import (
    filter_equals,
    project_rename,
    sort_result,
    top_k,
)
from starloom.operators.star import LINE_COUNT
from starloom.warehouse import Warehouse

MEASURES = {
    "line_count": LINE_COUNT,
    "units_sold": "order_quantity",
    "total_sales": "sales_amount",
    "total_profit": "profit_amount",
}

_CONTACT_RENAMES = {
    "customer_key": "id",
    "full_name": "name",
    "email_address": "email",
    "city": "city",
}
_MARRIED_RENTERS = {"marital_status": "M", "home_owner": "N"}


def export_columns(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    model: str = "dim_customer",
    names: Mapping[str, str] = _CONTACT_RENAMES,
) -> DataFrame:
    """Select and rename a model's columns for export. Defaults to customer contact details."""
    return project_rename(Warehouse(spark, source, database).model(model), names)


def matching_rows(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    model: str = "dim_customer",
    conditions: Mapping[str, Any] = _MARRIED_RENTERS,
) -> DataFrame:
    """Return the rows of a model that match all equality `conditions`."""
    return filter_equals(Warehouse(spark, source, database).model(model), conditions)


def ranked_totals(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    by: Sequence[str] = ("year", "country"),
    where: Mapping[str, Any] | None = None,
    measure: str = "total_sales",
) -> DataFrame:
    """Aggregate line count, units, sales and profit per group, sorted by `measure` descending."""
    totals = _aggregate_totals(Warehouse(spark, source, database), by, where)
    return sort_result(totals, [measure], by)


def top_totals(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    by: Sequence[str] = ("customer_key",),
    where: Mapping[str, Any] | None = None,
    measure: str = "total_sales",
    k: int = 10,
) -> DataFrame:
    """Return the top `k` groups by `measure`. Groups by customer by default."""
    totals = _aggregate_totals(Warehouse(spark, source, database), by, where)
    return top_k(totals, measure, k, ties=by)


def store_totals(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    table: str = "customer_months",
    by: Sequence[str] = ("customer_key", "month_key"),
    where: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Overwrite `table` with per-group totals, sorted by the grouping columns for fast lookups."""
    warehouse = Warehouse(spark, source, database)
    return warehouse.database.replace(
        table, _aggregate_totals(warehouse, by, where), by
    )


def _aggregate_totals(
    warehouse: Warehouse, by: Sequence[str], where: Mapping[str, Any] | None
) -> DataFrame:
    return warehouse.star(*_date_bounds(where or {})).summarise(by, MEASURES, where)


def _date_bounds(where: Mapping[str, Any]) -> tuple[date | None, date | None]:
    """Derive the [start, end) dates to scan from a year filter and optional quarter or month."""
    year, quarter, month = (where.get(name) for name in ("year", "quarter", "month"))
    if year not in range(1, 9999):
        return None, None
    start, num_months = 0, 12
    if month in range(1, 13):
        start, num_months = int(month) - 1, 1
    elif quarter in range(1, 5):
        start, num_months = 3 * int(quarter) - 3, 3
    return tuple(
        date(int(year) + offset // 12, offset % 12 + 1, 1)
        for offset in (start, start + num_months)
    )
