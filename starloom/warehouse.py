"""Job context: the raw tables, the models derived from them, and the output database."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.dates import month_key
from starloom.models import dimensions, facts
from starloom.models.date_forms import DateFormats
from starloom.operators.relational import union_all
from starloom.operators.star import Dimension, Star
from starloom.sources.database import Database
from starloom.sources.raw import RawTables
from starloom.sources.schemas import SALES_TABLES, SOURCE_FILE_COLUMN
from starloom.sources.scratch import ScratchDir

# End of the period covered by the last yearly sales table. Jobs use it as the default run time so
# that results are reproducible; the CLI passes the current time instead.
YEAR_END = datetime(2018, 1, 1, tzinfo=timezone.utc)

FACT_TABLE = "fact_sales"

# The fact table is partitioned by source, so that each load overwrites only its own rows.
SOURCE_COLUMN = "source_table"


@dataclass(frozen=True)
class Model:
    """Definition of a star schema table: its raw sources, transformation and sort order."""

    sources: tuple[str, ...]
    derive: Callable[..., DataFrame]
    order_by: tuple[str, ...]


def _build_date_dimension(calendar: DataFrame, run_time: datetime) -> DataFrame:
    return dimensions.date_dimension(calendar)


def _build_sales_fact(*years: DataFrame, run_time: datetime) -> DataFrame:
    return facts.sales_fact(union_all(years), run_time)


MODELS: Mapping[str, Model] = {
    "dim_customer": Model(
        ("customers",), dimensions.customer_dimension, ("customer_key",)
    ),
    "dim_product": Model(
        ("products", "product_subcategories", "product_categories"),
        dimensions.product_dimension,
        ("product_key",),
    ),
    "dim_territory": Model(
        ("territories",), dimensions.territory_dimension, ("territory_key",)
    ),
    "dim_date": Model(("calendar",), _build_date_dimension, ("date_key",)),
    FACT_TABLE: Model(SALES_TABLES, _build_sales_fact, facts.FACT_SORT_COLUMNS),
}

# Maps each dimension to its join key with the fact table and the attributes available to reports.
DIMENSION_ATTRIBUTES = {
    "dim_date": ("date_key", ("year", "quarter", "month", "month_name")),
    "dim_product": (
        "product_key",
        (
            "product_name",
            "color",
            "size",
            "product_subcategory_name",
            "product_category_name",
        ),
    ),
    "dim_territory": (
        "territory_key",
        (*dimensions.GEOGRAPHY_COLUMNS, "geography_path"),
    ),
    "dim_customer": (
        "customer_key",
        ("full_name", "age", "gender_desc", "marital_status_desc", "education", "city"),
    ),
}


class Warehouse:
    """Provides access to a job's input tables and output database.

    `source` holds the raw tables. A model is read from `database` if it is stored there, and is
    otherwise derived from the raw tables as part of the job's query plan. Without a `database`,
    results are written to a temporary one that lasts until the application ends.

    Order and birth dates are parsed with all date formats registered for the database, plus any
    given in `date_forms`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | RawTables,
        database: str | None = None,
        run_time: datetime = YEAR_END,
        date_forms: Sequence[str] = (),
    ):
        self.spark = spark
        self.raw = source if isinstance(source, RawTables) else RawTables(spark, source)
        self.run_time = run_time
        self._database = None if database is None else Database(spark, database)
        self._opening = threading.Lock()
        self.date_forms = (
            DateFormats.of(self._database) if self._database else DateFormats()
        )
        self.declare(date_forms)

    def declare(self, date_forms: Sequence[str]) -> None:
        """Register additional date formats for this job and all later jobs on the database."""
        if date_forms:
            self.date_forms = self.date_forms.declare(self.database, date_forms)

    @property
    def database(self) -> Database:
        with self._opening:
            self._database = self._database or Database.open(self.spark, None)
        return self._database

    @cached_property
    def scratch(self) -> ScratchDir:
        return ScratchDir(self.spark)

    def publish(
        self, table: str, df: DataFrame, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite `table` with a job's result and clean up its intermediate results."""
        with self.__dict__.pop("scratch", None) or nullcontext():
            return self.database.replace(table, df, order_by)

    def derive(self, name: str) -> DataFrame:
        """Build the model from the current raw tables."""
        model = MODELS[name]
        source_dfs = [
            self.date_forms.apply(self.raw.read(table)) for table in model.sources
        ]
        return model.derive(*source_dfs, run_time=self.run_time)

    def model(self, name: str) -> DataFrame:
        """Read the stored model, including merged changes, or derive it if it is not stored."""
        if self._database and self._database.has(name):
            df = self._database.read(name)
            return df.drop(SOURCE_COLUMN) if name == FACT_TABLE else df
        return self.derive(name)

    def validate(self, name: str) -> None:
        """Raise `SourceError` if any of the model's sources does not match its declared schema."""
        run_concurrently(
            self.spark,
            *[partial(self.raw.validate, table) for table in MODELS[name].sources],
        )

    def store(self, name: str) -> DataFrame:
        """Validate the model's sources and overwrite its table, sorted by key."""
        self.validate(name)
        if name == FACT_TABLE:
            return self.store_facts_of(SALES_TABLES).drop(SOURCE_COLUMN)
        return self.database.replace(name, self.derive(name), MODELS[name].order_by)

    def facts_of(self, lines_df: DataFrame) -> DataFrame:
        """Convert raw order lines to facts with lineage columns, range-partitioned for writing."""
        lineage_cols = [
            name
            for name in (SOURCE_COLUMN, SOURCE_FILE_COLUMN)
            if name in lines_df.columns
        ]
        return facts.sales_fact(
            self.date_forms.apply(lines_df), self.run_time, lineage_cols, ranged=True
        )

    def store_facts_of(self, tables: Sequence[str]) -> DataFrame:
        facts_df = self.facts_of(self.raw.sales_by_origin(tables))
        metadata = self.date_forms.note
        return self.database.replace(
            FACT_TABLE,
            facts_df,
            facts.FACT_SORT_COLUMNS,
            SOURCE_COLUMN,
            ranged=True,
            extras=[SOURCE_FILE_COLUMN],
            notes=metadata,
        )

    def facts(self, since: date | None = None, before: date | None = None) -> DataFrame:
        """Return the facts in a date range, adding `order_day` (date) and `month_key` (yyyyMM).

        The filters use the `order_date` string, which exists in both the raw tables and the stored
        fact table, so they are pushed down to the Parquet scan in either case.
        """
        facts_df = self.model(FACT_TABLE)
        order_date_str = F.col("order_date")
        if since:
            facts_df = facts_df.where(order_date_str >= since.isoformat())
        if before:
            facts_df = facts_df.where(order_date_str < before.isoformat())
        return facts_df.withColumns(
            {
                "order_day": order_date_str.try_cast("date"),
                "month_key": month_key(F.col("date_key")),
            }
        )

    def star(self, since: date | None = None, before: date | None = None) -> Star:
        """Return a star schema of the facts in a date range and all four dimensions."""
        return Star(
            self.facts(since, before),
            [
                Dimension(
                    partial(self.model, name),
                    join_key,
                    attributes,
                    large=name == "dim_customer",
                )
                for name, (join_key, attributes) in DIMENSION_ATTRIBUTES.items()
            ],
        )
