"""Type inference, numeric and boolean parsing, and numeric binning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain casts are too lenient: they accept '5F' and 'Infinity' as doubles and 'Y' as true.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_BOOLEAN_PATTERN = r"\A(?i:true|false)\z"
_PLAIN_AMOUNT_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_TYPE_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
    "boolean": _BOOLEAN_PATTERN,
}

# Any integer with up to this many digits fits in 64 bits.
_MAX_SAFE_DIGITS = 18


def narrowest_type(text: Column, type_codes: Mapping[str, int]) -> Column:
    """Infer the narrowest type that `text` parses as and return its code from `type_codes`.

    The order of precedence is 'bigint', 'double', 'boolean', 'string'. A regex match costs several
    times as much as the other checks combined, so the branches rarely run more than one per value.
    """

    def choose_code(type_name: str, condition: Column, fallback_type: str) -> Column:
        return F.when(condition, type_codes[type_name]).otherwise(
            type_codes[fallback_type]
        )

    num_bytes = F.octet_length(text)
    is_decimal = text.rlike(_DECIMAL_PATTERN)
    is_boolean = (num_bytes <= len("false")) & F.lower(text).isin("true", "false")
    is_in_range = (num_bytes <= _MAX_SAFE_DIGITS) | text.try_cast("bigint").isNotNull()
    has_exponent = text.contains("e") | text.contains("E")
    return (
        # ":" follows "9" in ASCII, so a string that sorts at or after it cannot be numeric.
        F.when(text >= ":", choose_code("boolean", is_boolean, "string"))
        .when(text.contains("."), choose_code("double", is_decimal, "string"))
        .when(
            text.rlike(_INTEGER_PATTERN), choose_code("bigint", is_in_range, "double")
        )
        .otherwise(choose_code("double", has_exponent & is_decimal, "string"))
    )


def parse_as(text: Column, type_name: str) -> Column:
    """Parse `text` strictly as 'bigint', 'double' or 'boolean', returning null if invalid."""
    return F.when(text.rlike(_TYPE_PATTERNS[type_name]), text.try_cast(type_name))


def parse_numeric(text: Column) -> Column:
    """Parse an amount such as '$45,000 ' as a double. Null gives 0; invalid input gives null."""
    cleaned = F.translate(F.coalesce(text, F.lit("0")), "$, ", "")
    return F.when(cleaned.rlike(_PLAIN_AMOUNT_PATTERN), cleaned.cast("double"))


def band(value: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Bin `value` using exclusive upper `bounds` and return the first matching label.

    Values that are not below any bound get the last label. Null input returns null.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("there must be one label more than there are bounds")
    cases = [F.when(value < bound, label) for bound, label in zip(bounds, labels)]
    return F.coalesce(*cases, F.when(value.isNotNull(), labels[-1]))
