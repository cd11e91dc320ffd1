"""Merge-on-read change log that stores row changes as small batches instead of rewriting a table.

A batch contains all new rows for the keys it changes. It is stored in the table's directory, so
replacing the table discards it. A batch is committed once its layout file exists.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.filesystem import Folder, escape_glob
from starloom.sources.layout import TableLayout, quoted

BATCH_COLUMN = "_batch"

# Tombstone flag: a row with this set deletes its key from the table.
DELETED_COLUMN = "_deleted"

CHANGES_FOLDER = "_changes"


class ChangeLog:
    """Change batches of the table at `location`, optionally only those numbered below `before`."""

    def __init__(self, spark: SparkSession, location: str, before: int | None = None):
        self._spark, self._before = spark, before
        self._folder = Folder(spark, f"{location}/{CHANGES_FOLDER}")

    def __len__(self) -> int:
        return len(self._names)

    @property
    def next_number(self) -> int:
        return _parse_batch_number(self._names[-1]) + 1 if self else 1

    @cached_property
    def layout(self) -> TableLayout:
        """The layout of the latest batch. Batches are sorted by key, so `order_by` is the key."""
        return TableLayout.load(self._folder, self._names[-1])

    @property
    def pattern(self) -> str:
        """A glob pattern that matches all batch directories."""
        return f"{escape_glob(self._folder.path)}/{{{','.join(self._names)}}}"

    def rows(self) -> DataFrame:
        """Read all rows of all batches, including rows superseded by later batches."""
        return self._spark.read.schema(self.layout.schema).parquet(self.pattern)

    def add(self, df: DataFrame, key: Sequence[str], ranged: bool = False) -> None:
        """Write the next batch, or batch `before`, overwriting any output of an interrupted run."""
        batch_number = self._before or self.next_number
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else F.lit(False)
        )
        name = f"{batch_number:09d}"
        df = df.withColumns(
            {DELETED_COLUMN: is_deleted, BATCH_COLUMN: F.lit(batch_number)}
        )
        layout = TableLayout.of(df, None, key)
        layout.writer(df, ranged).mode("overwrite").parquet(self._folder / name)
        layout.save(self._folder, name)

    def applied_sql(
        self, base_table: str, changes_table: str, columns: Sequence[str]
    ) -> str:
        """Build the SQL that merges the change batches into the base table's rows.

        `base_table` and `changes_table` are SQL references to the base rows and to `rows()`. The
        last batch is never superseded, so its rows need no join. The first supersedes no other batch.
        """
        key_columns = [quoted(name) for name in self.layout.order_by]
        select_list = ", ".join(map(quoted, columns))
        key_list = ", ".join(key_columns)
        first_batch = _parse_batch_number(self._names[0])
        last_batch = _parse_batch_number(self._names[-1])
        is_live = " AND ".join(
            [
                f"NOT {DELETED_COLUMN}",
                *(f"{column} IS NOT NULL" for column in key_columns),
            ]
        )
        merged_sql = f"""
            SELECT {select_list} FROM {base_table} AS stored LEFT ANTI JOIN {changes_table} AS changed USING ({key_list})
            UNION ALL
            SELECT {select_list} FROM {changes_table} WHERE {BATCH_COLUMN} = {last_batch} AND {is_live}
        """
        if first_batch == last_batch:
            return merged_sql
        join_condition = " AND ".join(
            f"earlier.{column} = later.{column}" for column in key_columns
        )
        return f"""
            {merged_sql}
            UNION ALL
            SELECT {select_list}
            FROM (SELECT * FROM {changes_table} WHERE {BATCH_COLUMN} < {last_batch} AND {is_live}) AS earlier
            LEFT ANTI JOIN (
                SELECT {key_list}, max({BATCH_COLUMN}) AS {BATCH_COLUMN} FROM {changes_table} WHERE {BATCH_COLUMN} > {first_batch}
                GROUP BY {key_list}
            ) AS later
            ON {join_condition} AND earlier.{BATCH_COLUMN} < later.{BATCH_COLUMN}
        """

    @cached_property
    def _names(self) -> list[str]:
        names = self._folder.names() if self._folder.exists() else []
        candidates = [
            name
            for name in names
            if self._before is None or _parse_batch_number(name) < self._before
        ]
        return [name for name in candidates if TableLayout.load(self._folder, name)]


def latest_changes(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest batch that contains it."""
    latest_batch_df = changes_df.groupBy(*key).agg(
        F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
    )
    return changes_df.join(latest_batch_df, [*key, BATCH_COLUMN]).select(
        *changes_df.columns
    )


def _parse_batch_number(name: str) -> int:
    return int(name[:9])
