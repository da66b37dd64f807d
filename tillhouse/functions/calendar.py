"""Date keys and calendar attributes."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: datetime | date | str) -> Column:
    """Return a timestamp literal in the session time zone, regardless of the Python process's time zone."""
    return F.lit(str(value)).cast("timestamp")


def month_key(date_col: Column | str) -> Column:
    """Return the month as a yyyymm integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def date_key(date_col: Column | str) -> Column:
    """Return the date as a yyyymmdd integer."""
    return month_key(date_col).cast("bigint") * 100 + F.dayofmonth(date_col)


def shift_month(key: int, months: int) -> int:
    """Add ``months`` months to the yyyymm ``key``."""
    year, month = divmod(key // 100 * 12 + key % 100 - 1 + months, 12)
    return year * 100 + month + 1


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Derive the date dimension columns from a date."""
    attributes = {
        "date_surr_id": date_key(date_col),
        "full_date": date_col,
        "day_of_month": F.dayofmonth(date_col),
        "month_of_year": F.month(date_col),
        "year_of_date": F.year(date_col),
        "quarter_of_year": F.quarter(date_col),
        "week_of_year": F.weekofyear(date_col),
        "day_name": F.date_format(date_col, "EEEE"),
        "month_name": F.date_format(date_col, "MMMM"),
        "is_weekend": F.weekday(date_col) >= 5,
    }
    next_day = F.date_add(date_col, 1)
    for period in ("month", "quarter", "year"):
        attributes[f"is_{period}_start"] = F.trunc(date_col, period) == date_col
        attributes[f"is_{period}_end"] = F.trunc(next_day, period) == next_day
    return attributes


def fiscal_attributes(date_col: Column, first_month: int) -> dict[str, Column]:
    """Derive the fiscal year (named for its starting year), fiscal quarter and Northern Hemisphere season."""
    fiscal_date = F.add_months(date_col, 1 - first_month)
    month = F.month(date_col)
    return {
        "fiscal_year": F.year(fiscal_date),
        "fiscal_quarter": F.quarter(fiscal_date),
        "season": F.when(month.between(3, 5), "spring")
        .when(month.between(6, 8), "summer")
        .when(month.between(9, 11), "autumn")
        .otherwise("winter"),
    }
