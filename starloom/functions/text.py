"""Expressions for cleaning and building string attributes of dimensions."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def blank_to_unknown(text: Column) -> Column:
    """Replace null and empty strings with 'Unknown'. Whitespace-only strings are unchanged."""
    return F.when(text != "", text).otherwise(UNKNOWN)


def decode_codes(
    code: Column, mapping: Mapping[str, str], default: str = UNKNOWN
) -> Column:
    """Map a case-sensitive code to its label, using `default` for null or unmapped codes."""
    matches = [F.when(code == key, label) for key, label in mapping.items()]
    return F.coalesce(*matches, F.lit(default))


def full_name(prefix: Column, first_name: Column, last_name: Column) -> Column:
    """Concatenate the optional prefix, first and last name. Return null if either name is null."""
    title = F.when(prefix != "", F.concat(prefix, F.lit(" "))).otherwise("")
    return F.concat(title, first_name, F.lit(" "), last_name)


def hierarchy_path(levels: Sequence[Column], separator: str = " > ") -> Column:
    """Concatenate hierarchy levels from the top down, using 'Unknown' for null or empty levels."""
    return F.concat_ws(separator, *map(blank_to_unknown, levels))


def match_form(text: Column) -> Column:
    """Normalize text for record matching: trim spaces, lowercase ASCII and map empty to null."""
    normalized = F.translate(
        F.trim(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.nullif(normalized, F.lit(""))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    return F.array_compact(
        F.array(*[F.when(cond, label) for label, cond in conditions.items()])
    )
