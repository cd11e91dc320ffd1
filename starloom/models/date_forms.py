"""Additional date formats that a warehouse uses to parse order and birth dates.

The formats are stored in the database so that every job parses dates consistently. The list is
append-only and earlier formats take precedence, so a value that has parsed once always parses to
the same date. A table's progress can therefore be tracked as the number of formats that its rows
were processed with.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import iso_day
from starloom.sources.database import Database
from starloom.sources.layout import read_metadata_file, write_metadata_file

_DATE_COLUMNS = ("order_date", "birth_date")


class DateFormats(tuple[str, ...]):
    """Date formats such as 'M/d/yyyy', in registration order. yyyy-MM-dd is always accepted."""

    @classmethod
    def of(cls, database: Database) -> DateFormats:
        stored_formats = (
            read_metadata_file(database.folder, _format_file(index))
            for index in count()
        )
        return cls(takewhile(bool, stored_formats))

    def declare(self, database: Database, formats: Sequence[str]) -> DateFormats:
        """Register any new formats and return the combined list.

        Each format is written to its own file, so an interrupted run cannot lose earlier ones.
        """
        new_formats = [
            fmt for fmt in dict.fromkeys(formats) if fmt not in (*self, "yyyy-MM-dd")
        ]
        # Validate first: an invalid format raises here, before anything is written.
        iso_day(F.lit(""), new_formats)
        for index, fmt in enumerate(new_formats, len(self)):
            write_metadata_file(database.folder, _format_file(index), fmt)
        return DateFormats((*self, *new_formats))

    @property
    def note(self) -> dict[str, bool]:
        """The metadata marker for a table whose rows were all processed with these formats."""
        return {f"_date_forms_{len(self)}.json": True} if self else {}

    def used_for(self, database: Database, table: str) -> DateFormats:
        """Return the formats that were registered when the table's rows were last processed."""
        prefixes = (
            DateFormats(self[:length]) for length in reversed(range(len(self) + 1))
        )
        return next(
            formats
            for formats in prefixes
            if all(database.note(table, marker) for marker in formats.note)
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Normalise dates that match a format to yyyy-MM-dd, leaving other values unchanged."""
        for name in (name for name in _DATE_COLUMNS if self and name in df.columns):
            df = df.withColumn(name, F.coalesce(iso_day(F.col(name), self), name))
        return df


def _format_file(index: int) -> str:
    return f"_date_forms/{index}.json"
