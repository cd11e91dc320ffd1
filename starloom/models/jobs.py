"""Jobs that write one star schema table or view and return it as a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.incremental.monthly import open_fact_table
from starloom.models.date_forms import DateFormats
from starloom.models.dimensions import (
    generate_date_spine,
    derive_date_attributes,
    household_attributes,
)
from starloom.models.facts import rejected_lines, require_valid_dates
from starloom.sources.schemas import (
    SALES_COLUMNS,
    SALES_TABLES,
    SOURCE_FILE_COLUMN,
    yearly_table,
)
from starloom.sources.views import build_filter_sql
from starloom.warehouse import FACT_TABLE, MODELS, SOURCE_COLUMN, YEAR_END, Warehouse

MARRIED_HOME_OWNERS = {"marital_status": "M", "home_owner": "Y"}
_CUSTOMER_COLUMNS = ("customer_key", "first_name", "last_name", "occupation", "city")

REJECTS_TABLE = "fact_rejects"


def dim_customer(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    run_time: datetime = YEAR_END,
    date_forms: Sequence[str] = (),
) -> DataFrame:
    """Write the customer dimension: full names, defaults, birth dates, ages and decoded codes.

    `date_forms` lists additional birth date formats, such as 'd.M.yyyy'. They remain registered
    for all later jobs on the database.
    """
    return Warehouse(spark, source, database, run_time, date_forms).store(
        "dim_customer"
    )


def dim_product(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    run_time: datetime = YEAR_END,
) -> DataFrame:
    """Write the product dimension: each product with its subcategory and category."""
    return Warehouse(spark, source, database, run_time).store("dim_product")


def dim_territory(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    run_time: datetime = YEAR_END,
) -> DataFrame:
    """Write the territory dimension: continent, country, region and the hierarchy path."""
    return Warehouse(spark, source, database, run_time).store("dim_territory")


def dim_date(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Write the date dimension: year, quarter and month of every valid date in the calendar."""
    return Warehouse(spark, source, database).store("dim_date")


def dim_date_from_sales(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Write `dim_date` from a date spine covering the first sale to the last.

    Use this when the source calendar is missing or has gaps, so date-based reports drop no sales.
    """
    warehouse = Warehouse(spark, source, database)
    date_spine = generate_date_spine(warehouse.facts(), F.col("order_day"))
    return warehouse.database.replace(
        "dim_date", derive_date_attributes(date_spine), ["date_key"]
    )


def fact_sales(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    run_time: datetime = YEAR_END,
    strict: bool = False,
    date_forms: Sequence[str] = (),
) -> DataFrame:
    """Write the sales fact table and quarantine invalid order lines in `fact_rejects`.

    With `strict`, an unparseable order date fails the job before anything is overwritten.
    `date_forms` lists additional order date formats, such as 'yyyy-MM-dd HH:mm:ss'. They remain
    registered for all later jobs on the database.
    """
    return store_facts(Warehouse(spark, source, database, run_time, date_forms), strict)


def fact_rejects(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Quarantine the order lines excluded from the fact table, with their rejection reasons.

    If the fact table exists, its yearly source tables and date formats are reused, so no line
    appears in both tables.
    """
    return rebuild_rejects(Warehouse(spark, source, database))


def store_facts(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Overwrite the fact and rejects tables, which together contain every order line exactly once.

    The monthly summary is recomputed if it exists.
    """
    warehouse.validate(FACT_TABLE)
    if strict:
        require_valid_dates(warehouse.date_forms.apply(warehouse.raw.sales()))
    fact_df, _ = run_concurrently(
        warehouse.spark,
        partial(warehouse.store, FACT_TABLE),
        partial(store_rejects, warehouse),
    )
    open_fact_table(warehouse.database).prepare_summary()
    return fact_df


def store_rejects(
    warehouse: Warehouse,
    tables: Sequence[str] = SALES_TABLES,
    forms: DateFormats | None = None,
) -> DataFrame:
    forms = warehouse.date_forms if forms is None else forms
    rejects_df = rejected_lines(warehouse.raw.sales_by_origin(tables), date_forms=forms)
    stored_df = warehouse.database.replace(
        REJECTS_TABLE,
        rejects_df,
        partition=SOURCE_COLUMN,
        extras=[SOURCE_FILE_COLUMN],
        notes=forms.note,
    )
    return stored_df.select(SOURCE_COLUMN, "reasons", *SALES_COLUMNS)


def rebuild_rejects(
    warehouse: Warehouse, default_tables: Sequence[str] = SALES_TABLES
) -> DataFrame:
    """Overwrite the rejects table with the lines excluded from the stored fact table.

    A yearly table may have produced only rejects. If there is no rejects table to identify such
    tables, `default_tables` are assumed to have been loaded.
    """
    database = warehouse.database
    if not database.has(FACT_TABLE):
        return store_rejects(warehouse, default_tables)
    reject_partitions = (
        database.partitions(REJECTS_TABLE)
        if database.has(REJECTS_TABLE)
        else default_tables
    )
    loaded_tables = sorted(
        set(map(yearly_table, [*database.partitions(FACT_TABLE), *reject_partitions]))
        - {""}
    )
    return store_rejects(
        warehouse,
        loaded_tables or default_tables,
        warehouse.date_forms.used_for(database, FACT_TABLE),
    )


def customer_income_bands(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's numeric income, income group (Low to Very High) and child count."""
    return household_attributes(Warehouse(spark, source).raw.read("customers"))


def materialize_view(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    run_time: datetime = YEAR_END,
    view: str = "married_home_owners",
    conditions: Mapping[str, Any] = MARRIED_HOME_OWNERS,
    model: str = "dim_customer",
    columns: Sequence[str] = _CUSTOMER_COLUMNS,
) -> DataFrame:
    """Publish a view that selects `columns` from `model`, filtered by `conditions`.

    `model` can be any stored table or view. A missing star schema table is built first.
    """
    warehouse = Warehouse(spark, source, database, run_time)
    db = warehouse.database
    if model in MODELS and not db.has(model):
        warehouse.store(model)
    db.replace_by_view(view, build_filter_sql(model, conditions, columns), [model])
    return db.read(view)
