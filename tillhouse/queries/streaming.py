"""Streaming jobs, backfilled from the input tables and restarted between deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.landing import Landing
from tillhouse.plans.upkeep import EMPLOYEE_HISTORY_TABLE
from tillhouse.sources.inputs import read_input, read_raw
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.replay import replay_employee_feed, replay_extracts, replay_raw
from tillhouse.streaming.sales import start_daily_sales, start_deduplication

_SIGNATURE_COLUMNS = (
    "row_sig",
    "source_system",
    "transaction_id",
    "transaction_dt",
    "customer_id_nk",
    "product_id_nk",
)


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the extracts as a stream and return each sale line with its raw row count."""
    warehouse = Warehouse.scratch(spark)
    replay_extracts(warehouse, read_input(spark, data_dir, "extract_lines"))
    copy_counts = (
        Landing.stored(warehouse)
        .sale_rows()
        .groupBy("row_sig")
        .agg(F.count("*").alias("landed_copies"))
    )
    return (
        warehouse["mapping_transactions"]
        .read()
        .select(*_SIGNATURE_COLUMNS)
        .join(copy_counts, "row_sig")
    )


def stream_transaction_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sale lines from two streams that may redeliver rows."""
    warehouse = Warehouse.scratch(spark)
    replay_raw(warehouse, read_raw(spark, data_dir), start_deduplication)
    sale_lines = warehouse["mapping_transactions"].read()
    return sale_lines.select(
        *_SIGNATURE_COLUMNS,
        "promotion_id_nk",
        "delivery_id_nk",
        "quantity",
        "total_sales",
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed sales by day and channel, including late-arriving rows and ignoring duplicates."""
    warehouse = Warehouse.scratch(spark)
    replay_raw(warehouse, read_raw(spark, data_dir), start_daily_sales)
    return warehouse["daily_sales"].read()


def stream_employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the employee history from an out-of-order change feed."""
    warehouse = Warehouse.scratch(spark)
    replay_employee_feed(warehouse, read_input(spark, data_dir, "employee_feed"))
    return warehouse[EMPLOYEE_HISTORY_TABLE].read().drop("version_no")
