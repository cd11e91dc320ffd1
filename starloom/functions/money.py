"""Monetary calculations. Amounts are decimals, so sums are exact and independent of row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,4)"
AMOUNT_TYPE = "decimal(38,4)"


def to_money(value: Column) -> Column:
    """Convert a double to a decimal with four places, rounding half away from zero.

    Returns null for NaN, infinity or overflow. Spark casts doubles to decimals via strings. Nearly
    every price is already an exact multiple of 0.0001, so the fast path rescales an integer
    instead, giving the same result at half the cost.
    """
    unscaled = F.rint(value * 10000)
    scaled = unscaled.cast("bigint").cast("decimal(13,0)") * F.lit(Decimal("0.0001"))
    use_fast_path = (unscaled / 10000 == value) & (F.abs(unscaled) < 1e13)
    return F.when(use_fast_path, scaled).otherwise(value.try_cast(PRICE_TYPE))


def money_or_zero(value: Column) -> Column:
    """Convert with `to_money`, replacing a null result with 0."""
    return F.coalesce(to_money(value), F.lit(0).cast(PRICE_TYPE))


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount, such as from an empty sum or an unmatched outer join, with 0."""
    return F.coalesce(amount, F.lit(0).cast(AMOUNT_TYPE))


def line_measures(quantity: Column, price: Column, cost: Column) -> dict[str, Column]:
    """Compute an order line's sales, cost and profit. Profit ignores discount, tax and freight."""
    return {
        "sales_amount": (quantity * price).cast(AMOUNT_TYPE),
        "total_cost": (quantity * cost).cast(AMOUNT_TYPE),
        "profit_amount": (quantity * (price - cost)).cast(AMOUNT_TYPE),
    }


def net_sales(sales: Column, discount: Column) -> Column:
    """Subtract the discount (an amount, not a rate) from sales. The result may be negative."""
    return (sales - discount).cast(AMOUNT_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def profit_margin(profit: Column, sales: Column) -> Column:
    """Return profit as a percentage of sales, or 0 if sales are not positive."""
    return F.when(sales > 0, safe_divide(profit, sales) * 100).otherwise(0.0)


def growth_percent(value: Column, previous: Column) -> Column:
    """Return the percentage change from `previous`, or null if `previous` is not positive."""
    return F.when(previous > 0, safe_divide(value - previous, previous) * 100)
