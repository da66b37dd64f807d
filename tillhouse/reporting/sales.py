"""Sales reports. Each sale line is counted once, and totals are net of returns."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import fiscal_attributes, timestamp_literal, month_key
from tillhouse.functions.cleaning import is_known
from tillhouse.functions.measures import sum_amount
from tillhouse.model.channels import CHANNELS
from tillhouse.operators.frames import named
from tillhouse.plans.dimensions import FISCAL_FIRST_MONTH
from tillhouse.reporting.star import StarSchema


def _aggregate_daily_sales(star: StarSchema, since: date | None = None) -> DataFrame:
    sale_lines = star.sales("transaction_dt", "total_sales", since=since)
    return sale_lines.groupBy(
        F.to_date("transaction_dt").alias("transaction_date")
    ).agg(
        F.count("*").alias("line_count"), sum_amount("total_sales").alias("total_sales")
    )


def aggregate_sales_by(star: StarSchema, *attributes: str) -> DataFrame:
    """Aggregate line count, quantity and sales by the given star schema attributes."""
    sale_lines = star.sales(*attributes, "quantity", "total_sales")
    return sale_lines.groupBy(*attributes).agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        sum_amount("total_sales").alias("total_sales"),
    )


def daily_sales(star: StarSchema, days: int = 31) -> DataFrame:
    """Return totals for the latest ``days`` dates with sales.

    The start date is computed first to avoid shuffling older sales.
    """
    totals = _aggregate_daily_sales(star, star.first_of_latest_days(days))
    return totals.drop("line_count").orderBy(F.desc("transaction_date")).limit(days)


def get_recent_transactions(star: StarSchema, as_of: date, days: int = 30) -> DataFrame:
    """Return sale lines from the last ``days`` days, plus future-dated ones, with customer, product and store keys."""
    key_renames = {
        f"{entity}_key": f"{entity}_src_id"
        for entity in ("customer", "product", "store")
    }
    since = as_of - timedelta(days=days)
    sale_lines = star.sales(
        "row_sig",
        "transaction_id",
        "transaction_dt",
        "total_sales",
        *key_renames,
        since=since,
    )
    return sale_lines.withColumnsRenamed(key_renames)


def aggregate_monthly_sales(star: StarSchema) -> DataFrame:
    """Aggregate lines, transactions, quantity, discounts and sales by month, channel and product category."""
    group_columns = ("source_system", "product_category")
    sale_lines = star.sales(
        "transaction_dt",
        *group_columns,
        "transaction_id",
        "quantity",
        "discount_applied",
        "total_sales",
    )
    return sale_lines.groupBy(
        month_key("transaction_dt").alias("month_key"), *group_columns
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("transaction_id").alias("transaction_count"),
        F.sum("quantity").alias("quantity"),
        sum_amount("discount_applied").alias("discount_applied"),
        sum_amount("total_sales").alias("total_sales"),
    )


def build_customer_360(star: StarSchema, as_of: date) -> DataFrame:
    """Compute recency, frequency and monetary value per known customer across both channels, through ``as_of``."""
    sale_lines = star.sales(
        "customer_key",
        "source_system",
        "transaction_id",
        "transaction_dt",
        "total_sales",
    )
    sales_by_channel = {
        f"{channel.name}_sales": sum_amount(
            F.when(
                F.col("source_system") == channel.source_system, F.col("total_sales")
            )
        )
        for channel in CHANNELS
    }
    return (
        sale_lines.filter(
            is_known("customer_key")
            & (F.col("transaction_dt") < timestamp_literal(as_of + timedelta(days=1)))
        )
        .groupBy(F.col("customer_key").alias("customer_src_id"))
        .agg(
            F.min("transaction_dt").alias("first_transaction_dt"),
            F.max("transaction_dt").alias("last_transaction_dt"),
            F.datediff(timestamp_literal(as_of), F.max("transaction_dt")).alias(
                "recency_days"
            ),
            F.count("*").alias("line_count"),
            F.count_distinct("source_system", "transaction_id").alias(
                "transaction_count"
            ),
            *named(sales_by_channel),
            sum_amount("total_sales").alias("total_sales"),
        )
    )


def aggregate_sales_by_fiscal_season(
    star: StarSchema, first_month: int = FISCAL_FIRST_MONTH
) -> DataFrame:
    """Aggregate sales by fiscal year, fiscal quarter and season, for a fiscal year starting in ``first_month``."""
    fiscal_periods = fiscal_attributes(F.col("transaction_date"), first_month)
    return (
        _aggregate_daily_sales(star)
        .groupBy(*named(fiscal_periods))
        .agg(
            F.count("*").alias("sales_days"),
            F.sum("line_count").alias("line_count"),
            sum_amount("total_sales").alias("total_sales"),
        )
    )
