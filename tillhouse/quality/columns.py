"""Column-level checks on the landing data. Each runs as one aggregation per channel, without a wide shuffle."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import timestamp_literal
from tillhouse.functions.cleaning import clean_value, is_blank
from tillhouse.functions.keys import business_key
from tillhouse.functions.measures import (
    violates_amount_formula,
    expected_sales,
    or_zero,
    sales_gap,
)
from tillhouse.model.channels import Channel, SourceColumn
from tillhouse.operators.frames import aggregate_to_rows, named, union_all
from tillhouse.plans.landing import Landing
from tillhouse.quality.grading import pass_if

# Maximum lengths of the warehouse's string columns in the downstream systems it is exported to.
DEFAULT_LENGTH_LIMIT = 100
LENGTH_LIMITS = {
    "customer_id": 20,
    "gender": 20,
    "marital_status": 20,
    "day_of_week": 20,
    "customer_zip_code": 30,
    "store_zip_code": 30,
    "website_address": 250,
    "customer_src_id": 255,
    "product_src_id": 255,
}


def any_negative(*columns: str) -> Column:
    return (F.least(*columns) if columns[1:] else F.col(columns[0])) < 0


def week_out_of_range() -> Column:
    return ~F.col("week_of_year").between(1, 53)


def future_transaction(as_of: date) -> Column:
    """Flag transactions more than a day after ``as_of``, allowing for source clock skew and time zones."""
    return F.col("transaction_dt") > timestamp_literal(as_of + timedelta(days=1))


def future_birth(as_of: date) -> Column:
    return F.col("birth_of_dt") > timestamp_literal(as_of)


def promotion_ends_before_start() -> Column:
    return F.col("promotion_end_dt") < F.col("promotion_start_dt")


def measure_column_completeness(raw_dfs: Mapping[Channel, DataFrame]) -> DataFrame:
    """Count the blank values and the non-blank values that fail to parse in each source column."""

    def build_column_metrics(
        channel: Channel, column: SourceColumn
    ) -> dict[str, object]:
        raw_value = F.col(column.raw_name)
        is_string = column.data_type == "string"
        is_unparseable = (
            F.lit(False)
            if is_string
            else ~is_blank(raw_value) & clean_value(raw_value, column.reading).isNull()
        )
        return {
            "source_name": channel.name,
            "column_name": column.raw_name,
            "total_rows": F.count("*"),
            "blank_rows": F.count_if(is_blank(raw_value)),
            "unreadable_rows": F.count_if(is_unparseable),
        }

    counts_df = union_all(
        aggregate_to_rows(
            df, [build_column_metrics(channel, column) for column in channel.columns]
        )
        for channel, df in raw_dfs.items()
    )
    return counts_df.withColumn(
        "status", pass_if(F.col("blank_rows") + F.col("unreadable_rows") == 0)
    )


def validate_value_rules(landing: Landing, as_of: date) -> DataFrame:
    """Return the number of invalid rows and one example per channel and rule. Nulls are not violations."""

    def validate_channel(channel: Channel, df: DataFrame) -> DataFrame:
        rules = {
            "negative_quantity": any_negative("quantity"),
            "negative_amount": any_negative(
                "unit_price", "discount_applied", "total_sales"
            ),
            "week_range": week_out_of_range(),
            "future_transaction": future_transaction(as_of),
            "future_birth": future_birth(as_of),
            "promotion_window": promotion_ends_before_start(),
        }
        if channel.has("employee_salary"):
            rules["negative_salary"] = any_negative("employee_salary")
        rule_metrics = [
            {
                "source_name": channel.name,
                "rule_name": rule,
                "checked_rows": F.count("*"),
                "failed_rows": F.count_if(rule),
                "example_transaction_id": F.min(
                    F.when(F.col(rule), F.col("transaction_id"))
                ),
            }
            for rule in rules
        ]
        return aggregate_to_rows(
            df.select("transaction_id", *named(rules)), rule_metrics
        )

    return landing.per_channel(validate_channel).withColumn(
        "status", pass_if(F.col("failed_rows") == 0)
    )


def validate_length_limits(landing: Landing) -> DataFrame:
    """Count the values that exceed the length limit in each string column and the two longest business keys."""

    def validate_channel(channel: Channel, df: DataFrame) -> DataFrame:
        lengths = {
            column.name: F.length(column.name)
            for column in channel.columns
            if column.data_type == "string"
        }
        lengths |= {
            f"{entity}_src_id": F.length(business_key(entity))
            for entity in ("customer", "product")
        }
        limits = {
            name: LENGTH_LIMITS.get(name, DEFAULT_LENGTH_LIMIT) for name in lengths
        }
        column_metrics = [
            {
                "source_name": channel.name,
                "column_name": name,
                "length_limit": limit,
                "max_length": F.max(name),
                "oversize_rows": F.count_if(F.col(name) > limit),
            }
            for name, limit in limits.items()
        ]
        return aggregate_to_rows(df.select(*named(lengths)), column_metrics)

    return landing.per_channel(validate_channel).withColumn(
        "status", pass_if(F.col("oversize_rows") == 0)
    )


def find_amount_mismatches(lines_df: DataFrame) -> DataFrame:
    """Return the sale lines whose total differs from quantity times price minus discount by more than a cent."""
    return lines_df.filter(violates_amount_formula()).select(
        "row_sig",
        "source_system",
        "transaction_id",
        or_zero("total_sales").alias("total_sales"),
        expected_sales().alias("expected_sales"),
        sales_gap().alias("sales_gap"),
    )
