"""Exact decimal arithmetic for sales measures."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.model.tables import TOTAL

AMOUNT_TOLERANCE = Decimal("0.01")


def or_zero(column: Column | str) -> Column:
    """Replace nulls with 0, preserving the numeric type."""
    return F.coalesce(column, F.lit(0).cast("tinyint"))


def sum_amount(amount: Column | str) -> Column:
    """Sum an amount column, returning 0 for empty or all-null input."""
    return or_zero(F.sum(amount)).cast(TOTAL)


def expected_sales() -> Column:
    """Compute the expected line total as quantity * unit price - discount, treating nulls as 0."""
    return (
        or_zero("quantity") * or_zero("unit_price") - or_zero("discount_applied")
    ).cast("decimal(24,2)")


def sales_gap() -> Column:
    return (or_zero("total_sales") - expected_sales()).cast("decimal(24,2)")


def violates_amount_formula() -> Column:
    return F.abs(sales_gap()) > F.lit(AMOUNT_TOLERANCE)
