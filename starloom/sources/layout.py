"""Physical table layout and the JSON metadata files stored alongside a table's data."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from starloom.operators.ordering import partition_by_range
from starloom.sources.filesystem import Folder, escape_glob


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, optional partition column and sort order.

    `extras` are stored columns that are hidden from readers unless requested, such as a row version.
    """

    schema: StructType
    partition: str | None
    order_by: tuple[str, ...]
    extras: tuple[str, ...] = ()

    FILE = "_layout.json"

    @classmethod
    def of(
        cls,
        df: DataFrame,
        partition: str | None,
        order_by: Sequence[str],
        extras: Sequence[str] = (),
    ) -> TableLayout:
        fields = sorted(
            df.schema.toNullable(), key=lambda field: field.name == partition
        )
        schema = StructType(
            [StructField(field.name, field.dataType) for field in fields]
        )
        existing_extras = tuple(name for name in extras if name in schema.names)
        return cls(schema, partition, tuple(order_by), existing_extras)

    @classmethod
    def load(cls, folder: Folder, table: str) -> TableLayout | None:
        metadata = read_metadata_file(folder, f"{table}/{cls.FILE}")
        if metadata is None:
            return None
        order_by = tuple(metadata["order_by"])
        extras = tuple(metadata.get("extras", ()))
        return cls(
            StructType.fromJson(metadata["schema"]),
            metadata["partition"],
            order_by,
            extras,
        )

    @property
    def shown(self) -> list[StructField]:
        return [field for field in self.schema if field.name not in self.extras]

    def save(self, folder: Folder, table: str) -> None:
        metadata = {**vars(self), "schema": self.schema.jsonValue()}
        write_metadata_file(folder, f"{table}/{self.FILE}", metadata)

    def writer(self, df: DataFrame, ranged: bool = False) -> DataFrameWriter:
        """Return a writer for sorted files; `ranged` skips the shuffle for pre-partitioned data."""
        partition_columns = [self.partition] if self.partition else []
        df = df.to(self.schema)
        if partition_columns and not ranged:
            # Unlike a plain repartition, a rebalance splits skewed partitions.
            df = df.hint("rebalance", *partition_columns)
        elif self.order_by and not ranged:
            df = partition_by_range(df, self.order_by)
        if partition_columns or self.order_by:
            df = df.sortWithinPartitions(*partition_columns, *self.order_by)
        return df.write.option("compression", "zstd").partitionBy(*partition_columns)

    def in_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition `df` so that each table partition's files cover consecutive ranges."""
        return partition_by_range(df, [*filter(None, [self.partition]), *self.order_by])

    def scan(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(escape_glob(path))


def quoted(name: str) -> str:
    """Backtick-quote an identifier for use in SQL and column expressions."""
    return "`" + name.replace("`", "``") + "`"


def read_metadata_file(folder: Folder, name: str) -> dict | None:
    """Read a small JSON file; return None if it is missing, empty or only partially written."""
    try:
        return json.loads(folder.read_text(name))
    except json.JSONDecodeError:
        return None


def write_metadata_file(
    folder: Folder, name: str, value: dict | list | str | bool | None
) -> None:
    folder.write_text(name, json.dumps(value))
