"""Publish the reporting layer on top of the persisted star schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import AMOUNT_TYPE, zero_if_null
from starloom.gold.declared import REPORTS, Report
from starloom.operators.relational import union_all
from starloom.plans.build import (
    BUILT,
    SKIPPED,
    BuildResult,
    run_builds,
    build_tables,
    report_build_results,
)
from starloom.sources.database import Database
from starloom.warehouse import MODELS, YEAR_END, Warehouse


def build_gold(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    run_time: datetime = YEAR_END,
    select: Sequence[str] = tuple(REPORTS),
) -> DataFrame:
    """Publish reports as views and tables, and return each one's row count and total sales.

    `select` names the reports to publish. Their upstream reports are published first, and any
    missing star schema models they need are built. Reports are defined in `gold/declared.py`.
    """
    warehouse = Warehouse(spark, source, database, run_time)
    target_db = warehouse.database
    reports = select_with_ancestors(select, REPORTS)
    dependencies = {parent for report in reports.values() for parent in report.parents}
    if missing_models := [
        name for name in MODELS if name in dependencies and not target_db.has(name)
    ]:
        build_tables(warehouse, missing_models)
    publish_reports(target_db, reports)

    def summarize_report(name: str, report: Report) -> DataFrame:
        total_sales = (
            zero_if_null(F.sum(F.expr(report.sales))) if report.sales else F.lit(None)
        )
        return target_db.read(name).agg(
            F.lit(name).alias("model_name"),
            F.lit("table" if report.is_table else "view").alias("stored_as"),
            F.count("*").alias("row_count"),
            total_sales.cast(AMOUNT_TYPE).alias("total_sales"),
        )

    return union_all(
        [summarize_report(name, report) for name, report in reports.items()]
    )


def select_with_ancestors(
    select: Sequence[str], reports: Mapping[str, Report]
) -> dict[str, Report]:
    """Return the selected reports and their transitive dependencies within `reports`."""
    if unknown := set(select) - set(reports):
        raise ValueError(
            f"unknown reports {sorted(unknown)}; there are {list(reports)}"
        )
    selected, queue = {}, list(select)
    for name in queue:
        if name in reports and name not in selected:
            selected[name] = reports[name]
            queue += reports[name].parents
    return selected


def publish_reports(database: Database, reports: Mapping[str, Report]) -> None:
    """Replace each report in dependency order. A failure skips only its downstream reports.

    Results are written to `gold_report`. Raises `BuildError` if any report is not built.
    """
    sorter = TopologicalSorter(
        {name: reports.keys() & r.parents for name, r in reports.items()}
    )
    sorter.prepare()
    results: list[BuildResult] = []
    while ready := sorter.get_ready():
        failed_or_skipped = {
            result.table_name for result in results if result.status != BUILT
        }
        builds = {}
        for name in ready:
            if failed_deps := sorted(
                failed_or_skipped.intersection(reports[name].parents)
            ):
                results.append(
                    BuildResult(name, SKIPPED, f"{', '.join(failed_deps)} failed")
                )
            else:
                builds[name] = partial(_publish, database, name, reports[name])
        results += run_builds(database.spark, builds)
        sorter.done(*ready)
    report_build_results(database, "gold_report", results)


def _publish(database: Database, name: str, report: Report) -> None:
    if report.is_table:
        parent_dfs = {parent: database.read(parent) for parent in report.parents}
        database.replace(name, database.spark.sql(report.sql, **parent_dfs))
    else:
        database.replace_by_view(name, report.sql, report.parents)
