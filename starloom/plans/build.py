"""Build and persist the star schema and its downstream marts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_all_settled, summarize_error
from starloom.gold import customers, orders, periods, products
from starloom.models.jobs import store_facts
from starloom.olap import reports
from starloom.operators.relational import union_shards
from starloom.sources.database import Database
from starloom.sources.raw import empty_table
from starloom.warehouse import FACT_TABLE, MODELS, YEAR_END, Warehouse

log = logging.getLogger(__name__)

BUILT = "built"
FAILED = "failed"
SKIPPED = "skipped"

_SUMMARY_COLUMNS = {
    "table_name": "string",
    **dict.fromkeys(("row_count", "null_keys", "first_key", "last_key"), "bigint"),
}


@dataclass(frozen=True)
class Mart:
    """A materialized table downstream of the star schema, with its job and model dependencies."""

    job: Callable[..., DataFrame]
    reads: Sequence[str]


MARTS: Mapping[str, Mart] = {
    "sales_wide": Mart(reports.star_join, list(MODELS)),
    "sales_cube": Mart(
        reports.olap_cube, [FACT_TABLE, "dim_date", "dim_product", "dim_territory"]
    ),
    "gold_daily_sales": Mart(
        periods.gold_daily_sales, [FACT_TABLE, "dim_date", "dim_product"]
    ),
    "gold_monthly_growth": Mart(
        periods.gold_monthly_growth, [FACT_TABLE, "dim_territory"]
    ),
    "gold_dashboard_kpis": Mart(periods.gold_dashboard_kpis, [FACT_TABLE]),
    "gold_order_summary": Mart(orders.gold_order_summary, [FACT_TABLE]),
    "gold_customer_rfm": Mart(customers.gold_customer_rfm, [FACT_TABLE]),
    "gold_cohort_retention": Mart(customers.gold_cohort_retention, [FACT_TABLE]),
    "gold_product_abc": Mart(products.gold_product_abc, [FACT_TABLE]),
    "gold_product_pairs": Mart(products.gold_product_pairs, [FACT_TABLE]),
}


class BuildResult(NamedTuple):
    table_name: str
    status: str
    problem: str | None = None


class BuildError(RuntimeError):
    """Raised when some tables were not built. Tables that do not depend on them are still built."""


def build_silver(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    run_time: datetime = YEAR_END,
    select: Sequence[str] = tuple(MODELS),
    upstream: bool = False,
    downstream: bool = False,
    date_forms: Sequence[str] = (),
) -> DataFrame:
    """Rebuild the star schema from the raw tables and return each table's row count and key range.

    `select` names the models or marts to build. `upstream` adds the models that the selected marts
    depend on, and `downstream` adds the marts that depend on the selected models. Each table is
    fully overwritten, so earlier or partial writes do not affect the result. `date_forms` lists
    additional formats for order and birth dates, such as 'M/d/yyyy'. These formats are persisted
    and apply to all later jobs on the database.
    """
    warehouse = Warehouse(spark, source, database, run_time, date_forms)
    build_tables(warehouse, select_tables(select, upstream, downstream))
    summaries = {
        name: warehouse.database.read(name).agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(model.order_by[0])).alias("null_keys"),
            F.min(model.order_by[0]).cast("bigint").alias("first_key"),
            F.max(model.order_by[0]).cast("bigint").alias("last_key"),
        )
        for name, model in MODELS.items()
        if warehouse.database.has(name)
    }
    if not summaries:
        return empty_table(spark, _SUMMARY_COLUMNS)
    return union_shards(summaries, "table_name").select(*_SUMMARY_COLUMNS)


def select_tables(
    select: Sequence[str], upstream: bool = False, downstream: bool = False
) -> list[str]:
    """Return the selected tables plus any requested upstream or downstream tables, models first."""
    unknown = set(select) - {*MODELS, *MARTS}
    if unknown:
        raise ValueError(
            f"unknown tables {sorted(unknown)}; there are {[*MODELS, *MARTS]}"
        )
    selected = set(select)
    for name, mart in MARTS.items():
        if upstream and name in select:
            selected.update(mart.reads)
        if downstream and set(mart.reads) & set(select):
            selected.add(name)
    return [name for name in (*MODELS, *MARTS) if name in selected]


def build_tables(warehouse: Warehouse, names: Sequence[str]) -> None:
    """Build the models concurrently, then the marts that have no failed dependencies.

    Results are logged and written to `build_report`. Raises `BuildError` if any table is not built.
    """
    spark = warehouse.spark
    database = warehouse.database

    def build_model(name: str) -> DataFrame:
        return store_facts(warehouse) if name == FACT_TABLE else warehouse.store(name)

    model_builds = {
        name: partial(build_model, name) for name in names if name in MODELS
    }
    results = run_builds(spark, model_builds)
    failed_models = {result.table_name for result in results if result.status == FAILED}
    mart_builds = {}
    for name in (name for name in names if name in MARTS):
        if failed_deps := sorted(failed_models & set(MARTS[name].reads)):
            results.append(
                BuildResult(name, SKIPPED, f"{', '.join(failed_deps)} failed")
            )
        else:
            mart_builds[name] = partial(
                MARTS[name].job, spark, warehouse.raw, database.address
            )
    results += run_builds(spark, mart_builds)
    report_build_results(database, "build_report", results)


def report_build_results(
    database: Database, report_name: str, results: Sequence[BuildResult]
) -> None:
    """Log and persist the build results, and raise `BuildError` unless all tables were built."""
    for result in results:
        log.info("%s: %s", result.table_name, result.status)
    schema = pa.schema([(column, pa.string()) for column in BuildResult._fields])
    report = pa.Table.from_pylist([result._asdict() for result in results], schema)
    database.reports.replace(
        report_name, database.spark.createDataFrame(report).coalesce(1)
    )
    errors = [f"{name}: {error}" for name, status, error in results if status != BUILT]
    if errors:
        raise BuildError("; ".join(errors))


def run_builds(
    spark: SparkSession, builds: Mapping[str, Callable]
) -> list[BuildResult]:
    errors = {
        name: future.exception()
        for name, future in run_all_settled(spark, builds).items()
    }
    return [
        (
            BuildResult(name, FAILED, summarize_error(error))
            if error
            else BuildResult(name, BUILT)
        )
        for name, error in errors.items()
    ]
