"""The sales fact table, at order line grain. Deriving it requires no join or shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import money
from starloom.functions.dates import date_key_from_string, iso_day, real_date
from starloom.functions.keys import all_not_null, surrogate_key
from starloom.functions.text import matching_labels
from starloom.models.dimensions import with_load_date
from starloom.operators.ordering import partition_by_range
from starloom.operators.relational import drop_null_keys

# Lines missing one of these keys or a valid order date are rejected. The territory is optional.
REQUIRED_KEYS = ("product_key", "customer_key")

# Inputs to the surrogate key. The line number is excluded, so the key is not necessarily unique.
SALES_KEY_COLUMNS = (
    "order_date",
    "product_key",
    "customer_key",
    "territory_key",
    "order_number",
)

MONEY_COLUMNS = (
    "unit_price",
    "product_standard_cost",
    "discount_amount",
    "tax_amount",
    "freight",
)

FACT_SORT_COLUMNS = ("date_key", "product_key", "customer_key")

FACT_COLUMNS = (
    "sales_key",
    "date_key",
    "product_key",
    "customer_key",
    "territory_key",
    "order_number",
    "order_line_item",
    "order_quantity",
    "unit_price",
    "product_standard_cost",
    "sales_amount",
    "total_cost",
    "profit_amount",
    "discount_amount",
    "tax_amount",
    "freight",
    "net_sales_amount",
    "profit_margin_percent",
    "order_date",
)


class UnreadableDateError(ValueError):
    """Raised when a strict build encounters an invalid order date."""


@cache
def has_real_date() -> Column:
    return real_date(F.col("order_date")).isNotNull()


def is_valid_line(required_keys: Sequence[str] = REQUIRED_KEYS) -> Column:
    """Return whether an order line has a valid date and all required keys. Never null."""
    return all_not_null(required_keys) & has_real_date()


def accepted_lines(
    lines: DataFrame, required_keys: Sequence[str] = REQUIRED_KEYS
) -> DataFrame:
    """Return the order lines that pass validation, unchanged."""
    return drop_null_keys(lines, ["order_date", *required_keys]).where(has_real_date())


def rejected_lines(
    lines: DataFrame,
    required_keys: Sequence[str] = REQUIRED_KEYS,
    date_forms: Sequence[str] = (),
) -> DataFrame:
    """Return the order lines that fail validation, unchanged except for an added `reasons` column.

    An order date that parses with any format in `date_forms` is considered valid.
    """
    has_valid_date = iso_day(F.col("order_date"), date_forms).isNotNull()
    reasons = {
        "null_order_date": F.isnull("order_date"),
        "bad_order_date": F.isnotnull("order_date") & ~has_valid_date,
        **{f"null_{key}": F.isnull(key) for key in required_keys},
    }
    rejected_df = lines.where(~(all_not_null(required_keys) & has_valid_date))
    return rejected_df.select(matching_labels(reasons).alias("reasons"), "*")


def require_valid_dates(lines: DataFrame) -> None:
    """Raise `UnreadableDateError` if any non-null order date is invalid."""
    invalid_row = (
        lines.where(F.isnotnull("order_date") & ~has_real_date())
        .select("order_date")
        .first()
    )
    if invalid_row:
        raise UnreadableDateError(
            f"order date {invalid_row[0]!r} is no real yyyy-MM-dd day"
        )


def with_measures(lines: DataFrame) -> DataFrame:
    """Cast money columns to decimals, default missing measures to 0 and add derived measures."""
    return reduce(DataFrame.withColumns, _measure_steps(), lines)


def to_fact_rows(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert accepted order lines to the fact table schema, followed by the `keep` columns."""
    return (
        with_measures(lines)
        .withColumns(_key_columns())
        .selectExpr(*FACT_COLUMNS, *keep)
    )


def sales_fact(
    lines: DataFrame, run_time: datetime, keep: Sequence[str] = (), ranged: bool = False
) -> DataFrame:
    """Build the sales fact table. Duplicate lines are kept, and foreign keys are not checked.

    With `ranged`, the result is range-partitioned by the table's sort order, ready to write. The
    shuffle runs before measures are added, while the rows are half as wide and cheap to sample.
    """
    accepted_df = accepted_lines(lines)
    if ranged:
        accepted_df = partition_by_range(
            accepted_df, ["order_date", *FACT_SORT_COLUMNS[1:]], lines
        )
    return with_load_date(to_fact_rows(accepted_df, keep), run_time)


# Cached: nearly every job needs these expressions, and building them takes a thousand JVM calls.
@cache
def _measure_steps() -> tuple[dict[str, Column], ...]:
    quantity = F.col("order_quantity")
    sales = F.col("sales_amount")
    cleaned = {
        "order_quantity": F.coalesce(quantity, F.lit(0)),
        **{name: money.money_or_zero(F.col(name)) for name in MONEY_COLUMNS},
    }
    amounts = money.line_measures(
        quantity, F.col("unit_price"), F.col("product_standard_cost")
    )
    derived = {
        "net_sales_amount": money.net_sales(sales, F.col("discount_amount")),
        "profit_margin_percent": money.profit_margin(F.col("profit_amount"), sales),
    }
    return cleaned, amounts, derived


@cache
def _key_columns() -> dict[str, Column]:
    return {
        "sales_key": surrogate_key(SALES_KEY_COLUMNS),
        "date_key": date_key_from_string(F.col("order_date")),
    }
