"""Grain analysis of the landing data. All rows are included, and 'n.a.' is treated as a regular value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedup import top_n_per_group
from tillhouse.operators.frames import fill_missing_labels
from tillhouse.plans.landing import Landing

# Entities that can have multiple values per transaction, mapped to their identifying column.
_ENTITY_COLUMNS = {
    "product": "product_id",
    "delivery": "delivery_id",
    "promotion": "promotion_id",
    "store_location": "store_location",
    "employee": "employee_name",
    "engagement": "engagement_id",
}
_IDENTIFIER_COLUMNS = (
    "transaction_id",
    "transaction_dt",
    "customer_id",
    "product_id",
    "promotion_id",
    "delivery_id",
    "store_location",
    "employee_name",
    "engagement_id",
)
_TRANSACTION_KEY = ["source_name", "transaction_id"]


def _union_channels(landing: Landing, *columns: str) -> DataFrame:
    """Union the given columns across both channels, filling missing columns with null."""
    return landing.per_channel(
        lambda channel, df: df.select(
            F.lit(channel.name).alias("source_name"), *filter(channel.has, columns)
        )
    )


def compute_cardinality(landing: Landing) -> DataFrame:
    """Return each channel's row count and exact distinct counts of ids, timestamps, stores and employees."""
    distinct_counts = (
        F.count_distinct(name).alias(f"distinct_{name}") for name in _IDENTIFIER_COLUMNS
    )
    return (
        _union_channels(landing, *_IDENTIFIER_COLUMNS)
        .groupBy("source_name")
        .agg(F.count("*").alias("total_rows"), *distinct_counts)
    )


def analyze_transaction_grain(landing: Landing) -> DataFrame:
    """Count the transactions with multiple products, deliveries and other entities, per channel.

    Multiple values are detected by comparing min and max, which avoids a distinct count.
    """
    transactions_df = (
        _union_channels(landing, "transaction_id", *_ENTITY_COLUMNS.values())
        .groupBy(*_TRANSACTION_KEY)
        .agg(
            F.count("*").alias("rows"),
            *(
                (F.min(column) != F.max(column)).alias(entity)
                for entity, column in _ENTITY_COLUMNS.items()
            ),
        )
    )
    return transactions_df.groupBy("source_name").agg(
        F.count("*").alias("transaction_count"),
        F.sum(F.col("rows") - 1).alias("repeated_transaction_rows"),
        *(
            F.count_if(entity).alias(f"multi_{entity}_txn")
            for entity in _ENTITY_COLUMNS
        ),
    )


def evaluate_candidate_keys(landing: Landing) -> DataFrame:
    """Measure the uniqueness of three composite candidate keys. Combinations containing nulls are counted."""
    line_key = ("transaction_id", "product_id")
    customer_line_key = F.struct(*line_key, "customer_id", "transaction_dt")
    store_line_key = F.when(
        F.col("store_location").isNotNull(),
        F.struct(*line_key, "store_location", "employee_name", "transaction_dt"),
    )
    return (
        _union_channels(landing, *_IDENTIFIER_COLUMNS)
        .groupBy("source_name")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_distinct(F.struct(*line_key)).alias("distinct_trx_product"),
            F.count_distinct(customer_line_key).alias(
                "distinct_trx_product_customer_dt"
            ),
            F.count_distinct(store_line_key).alias(
                "distinct_trx_product_store_employee_dt"
            ),
        )
    )


def duplicate_groups(landing: Landing) -> DataFrame:
    """Count the groups of rows with identical business columns per channel, a sign of replayed loads."""
    df = _union_channels(
        landing, *_IDENTIFIER_COLUMNS, "quantity", "unit_price", "total_sales"
    )
    duplicate_counts_df = (
        df.groupBy(*df.columns)
        .count()
        .filter("count > 1")
        .groupBy("source_name")
        .agg(
            F.count("*").alias("duplicate_group_count"),
            F.sum(F.col("count") - 1).alias("surplus_rows"),
        )
    )
    return fill_missing_labels(
        duplicate_counts_df,
        "source_name",
        [channel.name for channel in landing.clean],
        zeros=duplicate_counts_df.columns[1:],
    )


def find_top_transactions(landing: Landing, limit: int = 20) -> DataFrame:
    """Return each channel's top transactions by row count. Distinct counts are computed only for those."""
    entities = (
        "product",
        "delivery",
        "promotion",
        "engagement",
        "store_location",
        "employee",
    )
    df = _union_channels(landing, "transaction_id", *_ENTITY_COLUMNS.values())
    line_counts_df = (
        df.groupBy(*_TRANSACTION_KEY)
        .agg(F.count("*").alias("line_count"))
        .filter("line_count > 1")
    )
    top_df = top_n_per_group(
        line_counts_df,
        ["source_name"],
        [F.desc("line_count"), F.asc("transaction_id")],
        limit,
    )
    # The broadcast side has at most `limit` rows per channel.
    return (
        df.join(F.broadcast(top_df), _TRANSACTION_KEY)
        .groupBy(*_TRANSACTION_KEY, "rank_no", "line_count")
        .agg(
            *(
                F.count_distinct(_ENTITY_COLUMNS[entity]).alias(
                    f"distinct_{entity}_count"
                )
                for entity in entities
            )
        )
    )
