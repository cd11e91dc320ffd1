"""Strict date parsing and integer date and month keys."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for a missing or unparseable birth date.
UNKNOWN_DATE = date(1900, 1, 1)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Regex for each supported date format token.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "([0-9]{4})",
    "MM": "([0-9]{2})",
    "M": "([0-9]{1,2})",
    "dd": "([0-9]{2})",
    "d": "([0-9]{1,2})",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def date_literal(value: date) -> Column:
    """Return a date literal that is independent of the Python and JVM time zones."""
    return F.lit(value.isoformat()).cast("date")


def timestamp_literal(value: datetime) -> Column:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    tz_aware = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    return F.lit(tz_aware.isoformat()).cast("timestamp")


def real_date(text: Column) -> Column:
    """Parse `text` strictly as yyyy-MM-dd, returning null if it is not a valid date.

    A plain cast would also accept `2016`, `2016-1-2` and a trailing time.
    """
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def iso_day(text: Column, forms: Sequence[str]) -> Column:
    """Normalize `text` to a valid yyyy-MM-dd string, or null if no format matches it in full.

    Each format in `forms` must contain yyyy, MM or M, and dd or d. The time tokens HH, mm and ss
    are matched but discarded, and all other characters are literals. Input already in yyyy-MM-dd
    format is always accepted.
    """
    candidates = [text, *(_to_iso_date_string(text, fmt) for fmt in forms)]
    return F.coalesce(
        *[F.when(real_date(value).isNotNull(), value) for value in candidates]
    )


def _to_iso_date_string(text: Column, fmt: str) -> Column:
    tokens = re.findall(f"(?s){'|'.join(_FORMAT_TOKEN_PATTERNS)}|.", fmt)
    fields = [token[0] for token in tokens if token[0] in "yMd"]
    if sorted(fields) != sorted("yMd") or "y" in tokens:
        raise ValueError(
            f"the date form {fmt!r} needs yyyy, a month and a day, once each"
        )
    pattern = rf"\A{''.join(_FORMAT_TOKEN_PATTERNS.get(token, re.escape(token)) for token in tokens)}\z"
    year, month, day = (
        F.regexp_extract(text, pattern, fields.index(f) + 1) for f in "yMd"
    )
    return F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))


def parse_date_or_default(
    text: Column, default: date = UNKNOWN_DATE, formats: Sequence[str] = ()
) -> Column:
    """Parse `text` as yyyy-MM-dd or one of the additional `formats`, falling back to `default`."""
    fallbacks = [F.try_to_date(text, pattern) for pattern in formats]
    return F.coalesce(real_date(text), *fallbacks, date_literal(default))


def age_years(birth_date: Column, as_of: date) -> Column:
    """Return the `as_of` year minus the birth year, or null for `UNKNOWN_DATE`."""
    return F.when(
        birth_date != date_literal(UNKNOWN_DATE), as_of.year - F.year(birth_date)
    )


def date_key(date_col: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_key_from_string(text: Column) -> Column:
    """Convert an already validated yyyy-MM-dd string to a yyyyMMdd key without reparsing it."""
    return F.replace(text, F.lit("-")).try_cast("int")


def month_key(key: Column) -> Column:
    """Convert a yyyyMMdd date key to a yyyyMM month key."""
    return (key / 100).cast("int")


def month_key_from_date(date_col: Column | str) -> Column:
    """Convert a date or timestamp to a yyyyMM month key."""
    return F.year(date_col) * 100 + F.month(date_col)


def month_index(month: Column) -> Column:
    """Convert a yyyyMM key to a sequential month index, so that months can be subtracted."""
    return (month / 100).cast("int") * 12 + month % 100 - 1
