"""Read raw tables by name and conform them to their declared schemas."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import parse_as
from starloom.operators.relational import union_all, union_shards
from starloom.sources.database import Database, locate
from starloom.sources.filesystem import escape_glob
from starloom.sources.layout import TableLayout, quoted
from starloom.sources.schemas import (
    SALES_COLUMNS,
    SALES_TABLES,
    SOURCE_FILE_COLUMN,
    Columns,
    camel_case,
    to_ddl,
    declared_columns,
)

# By default, a stream ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"

# Partition column of a raw table that is synced with its files. A lot is a numbered group of files.
LOT_COLUMN = "_lot"


class SourceError(ValueError):
    """Raised when a raw table is missing or does not match its declared schema."""


class RawTables:
    """Reader for the raw tables in a directory or catalog database.

    A table is either Parquet named `<table>.parquet` (a file or a directory) with the declared
    schema, or output of the CSV loader. The latter has the CSV column names and inferred types,
    and is conformed to the declared schema on read.

    If `only` is set, all other tables are treated as empty, regardless of what is stored.
    """

    def __init__(
        self, spark: SparkSession, source: str, only: Collection[str] | None = None
    ):
        self.spark = spark
        self.folder = locate(spark, str(source))
        self._only = only
        self._validated: set[str] = set()

    def names(self) -> list[str]:
        """List all existing tables, including those without a declared schema."""
        return sorted({name.removesuffix(".parquet") for name in self.folder.names()})

    def stored(self, table: str) -> DataFrame:
        """Read the table with its stored schema."""
        path, layout = self._find(table)
        if layout:
            return Database(self.spark, self.folder.path).read(table)
        return self.spark.read.parquet(escape_glob(path))

    def read(self, table: str) -> DataFrame:
        """Read the table with exactly its declared schema."""
        if self._is_missing(table):
            return self.empty(table)
        (path, layout), schema = self._find(table), declared_columns(table)
        if layout:
            return conform_to_schema(layout.scan(self.spark, path), schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(escape_glob(path))

    def empty(self, table: str) -> DataFrame:
        return empty_table(self.spark, declared_columns(table))

    def sales(self, tables: Sequence[str] = SALES_TABLES) -> DataFrame:
        """Union the order lines of the yearly tables, adding the table name as `source_table`."""
        return union_shards(
            {table: self.read(table) for table in tables}, "source_table"
        )

    def sales_by_origin(
        self, tables: Sequence[str], lot_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Union the order lines, with `source_table` identifying the unit that is overwritten.

        This is the table name, or the `lot_name` for a table partitioned by lot. Partitioned
        tables can be filtered with `lot_ids`, and their rows also include `_source_file`.
        """

        def read_order_lines(table: str) -> DataFrame:
            path, layout = (
                (None, None) if self._is_missing(table) else self._find(table)
            )
            if layout is None or not layout.extras:
                return self.sales([table])
            df = layout.scan(self.spark, path)
            lot_id = F.col(layout.partition)
            source_name = F.when(lot_id == 0, table).otherwise(
                F.format_string(lot_name(table, "%d"), lot_id)
            )
            lineage_cols = source_name.alias("source_table"), df[0].alias(
                SOURCE_FILE_COLUMN
            )
            return conform_to_schema(
                df if lot_ids is None else df.where(lot_id.isin(*lot_ids)),
                SALES_COLUMNS,
                *lineage_cols,
            )

        return union_all(map(read_order_lines, tables), pad=True)

    def lots(self, table: str) -> list[int]:
        """Return the table's lot IDs, or `[0]` if it is not partitioned by lot."""
        layout = None if self._is_missing(table) else self._find(table)[1]
        if layout is None or not layout.extras:
            return [0]
        return [
            int(lot_id)
            for lot_id in Database(self.spark, self.folder.path).partitions(table)
        ]

    def stream(self, table: str, max_files: int) -> DataFrame:
        """Read a feed as a stream of the Parquet files arriving in its directory."""
        reader = self.spark.readStream.schema(to_ddl(declared_columns(table)))
        reader = reader.options(maxFilesPerTrigger=max_files, maxFileAge=MAX_FILE_AGE)
        # The file source requires a directory or a glob. Using a glob also supports a single file.
        parent, _, name = escape_glob(self._find(table)[0]).rpartition("/")
        return reader.parquet(f"{parent}/{{{name}}}")

    def validate(self, table: str) -> None:
        """Raise `SourceError` if the table cannot be read with its declared schema.

        Spark would silently read missing columns as null. Tables written by the CSV loader are
        exempt, since exports may omit columns and their types are cast on read.
        """
        if table in self._validated or self._is_missing(table) or self._find(table)[1]:
            return
        actual_types = {
            name.lower(): type_name for name, type_name in self.stored(table).dtypes
        }
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')}, not {type_name}"
            for name, type_name in declared_columns(table).items()
            if actual_types.get(name) != type_name
        ]
        if mismatches:
            raise SourceError(f"{table}: {'; '.join(mismatches)}")
        self._validated.add(table)

    def _is_missing(self, table: str) -> bool:
        return self._only is not None and table not in self._only

    def _find(self, table: str) -> tuple[str, TableLayout | None]:
        """Return the table's path, and its layout if it was written by this library."""
        if self.folder.exists(f"{table}.parquet"):
            return self.folder / f"{table}.parquet", None
        layout = TableLayout.load(self.folder, table)
        if layout is None:
            raise SourceError(f"there is no table {table} in {self.folder.path}")
        return self.folder / table, layout


def lot_name(table: str, lot_id: int | str) -> str:
    """Return a lot's `source_table` value. Lot 0, often the only one, uses the table name."""
    return f"{table}_lot_{lot_id}" if lot_id else table


def empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with these columns, which the planner can optimize away."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {type_name}) AS {name}" for name, type_name in columns.items()
    )
    return spark.sql(f"SELECT {null_exprs} LIMIT 0")


def conform_to_schema(
    df: DataFrame, schema: Columns, *passthrough_cols: Column
) -> DataFrame:
    """Select and cast `df` to `schema`. Missing columns and unparseable values become null."""
    source_fields = {name.lower(): (name, type_name) for name, type_name in df.dtypes}

    def resolve_column(name: str, target_type: str) -> Column:
        match = source_fields.get(camel_case(name).lower()) or source_fields.get(name)
        if match is None:
            return F.lit(None).cast(target_type)
        return _cast_column(F.col(quoted(match[0])), match[1], target_type)

    columns = [
        resolve_column(name, target_type).alias(name)
        for name, target_type in schema.items()
    ]
    return df.select(*columns, *passthrough_cols)


def _cast_column(column: Column, source_type: str, target_type: str) -> Column:
    if source_type == target_type or target_type == "string":
        return column.cast(target_type)
    if source_type in ("string", "boolean") and target_type in ("bigint", "double"):
        return parse_as(column.cast("string"), target_type)
    if source_type == "double" and target_type == "bigint":
        return F.when(column == F.rint(column), column.try_cast(target_type))
    return column.try_cast(target_type)
