"""Build SQL definitions for views over stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from starloom.sources.layout import quoted


def build_filter_sql(
    parent: str,
    conditions: Mapping[str, str | int | float | bool],
    columns: Sequence[str] = (),
) -> str:
    """Build SQL selecting `columns` (default: all) from `{parent}` with ANDed equality filters."""
    select_list = ", ".join(map(quoted, columns)) or "*"
    predicates = [
        f"{quoted(column)} = {_sql_literal(value)}"
        for column, value in conditions.items()
    ]
    return f"SELECT {select_list} FROM {{{parent}}} WHERE {' AND '.join(predicates) or 'true'}"


def _sql_literal(value: str | int | float | bool) -> str:
    """Format a value as a SQL literal, since view definitions do not allow parameter markers."""
    if not isinstance(value, str):
        return repr(value)
    escaped = "".join(
        f"\\u{ord(char):04x}" if char in "'\\${}" else char for char in value
    )
    return f"'{escaped}'"
