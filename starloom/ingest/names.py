"""Normalize the table names, column names and missing-value markers found in exports."""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix that precedes the table name in export file names.
FILE_PREFIX = "Shop_"

# Missing-value markers written by spreadsheets and DataFrame libraries. Case-sensitive.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def clean_name(name: Column) -> Column:
    """Trim a name, remove parentheses, and replace spaces, hyphens, slashes and dots with `_`."""
    return F.translate(
        F.regexp_replace(name, r"(?U)\A\s+|\s+\z", ""), " -/\\.()", "_____"
    )


def clean_header(fields: Column) -> Column:
    """Clean a header's column names. Blank names become `Unnamed_<position>`."""

    def clean_or_default(field: Column, position: Column) -> Column:
        fallback = F.concat(F.lit("Unnamed_"), position.cast("string"))
        return F.coalesce(F.nullif(clean_name(field), F.lit("")), fallback)

    return F.transform(fields, clean_or_default)


def has_duplicate_names(names: Column) -> Column:
    """Check for case-insensitive duplicate names, which cannot coexist in a table."""
    return F.size(F.array_distinct(F.transform(names, F.lower))) < F.size(names)


def table_name(file_path: Column, prefix: str = FILE_PREFIX) -> Column:
    """Derive a file's target table: its cleaned name without the folder, `prefix` and `.csv`."""
    stem = F.regexp_extract(
        file_path, rf"(?:\A|/)(?:{re.escape(prefix)})?([^/]*)\.csv\z", 1
    )
    return clean_name(stem)


def normalize_nulls(field: Column) -> Column:
    """Replace a field with null if it exactly matches a missing-value marker."""
    return F.when(~field.isin(*_marker_literals()), field)


@cache
def _marker_literals() -> list[Column]:
    return [F.lit(marker) for marker in MISSING_MARKERS]
