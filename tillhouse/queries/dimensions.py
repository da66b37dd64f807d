"""Jobs that return dimension members with their business keys after the bulk and incremental loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.channels import CHANNELS, OFFLINE, ONLINE, Channel
from tillhouse.plans.dimensions import (
    DIMENSION_BY_ENTITY,
    FISCAL_FIRST_MONTH,
    extend_dates_for_sales,
    set_fiscal_year,
)
from tillhouse.plans.landing import Landing
from tillhouse.plans.normalized import ENGAGEMENT_PRECEDENCE, SCD2_TRACKED_COLUMNS
from tillhouse.queries.scenario import (
    BULK_RUN_TIME,
    INCREMENT_RUN_TIME,
    build_incremental_warehouse,
    load_no,
    was_updated,
)
from tillhouse.sources.warehouse import Warehouse

_FISCAL_COLUMNS = ("fiscal_year", "fiscal_quarter", "season")


def _load_dimension(
    spark: SparkSession,
    data_dir: str,
    entity: str,
    channels: Sequence[Channel] = CHANNELS,
) -> DataFrame:
    landing = Landing.from_folder(
        spark, data_dir, channels, with_feed=entity == "employee"
    )
    table_name = DIMENSION_BY_ENTITY[entity]
    return (
        build_incremental_warehouse(landing, [table_name])[table_name]
        .members()
        .withColumnRenamed(f"{entity}_surr_id", "surr_id")
    )


def load_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension (SCD Type 1) with denormalized zip code, city and state."""
    columns = """customer_key gender marital_status birth_of_dt membership_dt last_purchase_dt
        customer_zip_code customer_city customer_state"""
    return _load_dimension(spark, data_dir, "customer").select(
        *columns.split(), load_no(), was_updated(), "surr_id"
    )


def load_dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store dimension with denormalized zip code, city and state."""
    columns = (
        "store_key store_name store_location store_zip_code store_city store_state"
    )
    return _load_dimension(spark, data_dir, "store").select(
        *columns.split(), load_no(), "surr_id"
    )


def load_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension (SCD Type 1) with denormalized category."""
    columns = """product_key product_category product_name product_brand product_material product_stock
        product_manufacture_dt product_expiry_dt"""
    return _load_dimension(spark, data_dir, "product").select(
        *columns.split(), load_no(), was_updated(), "surr_id"
    )


def load_dim_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the promotion dimension with denormalized promotion type."""
    columns = "promotion_key promotion_type promotion_channel promotion_start_dt promotion_end_dt"
    return _load_dimension(spark, data_dir, "promotion").select(
        *columns.split(), load_no(), "surr_id"
    )


def load_dim_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery dimension with denormalized shipping partner."""
    columns = "delivery_key delivery_type delivery_status shipping_partner"
    return _load_dimension(spark, data_dir, "delivery").select(
        *columns.split(), load_no(), "surr_id"
    )


def load_dim_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the web engagement dimension, defaulting missing counts to 0."""
    members = _load_dimension(spark, data_dir, "engagement", [ONLINE])
    return members.select(
        "engagement_key", *ENGAGEMENT_PRECEDENCE, load_no(), "surr_id"
    )


def load_dim_employees_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employee dimension (SCD Type 2), mirroring the versions in the normalized history."""
    version_columns = ("employee_src_id", "start_dt", "end_dt", "is_active")
    versions = _load_dimension(spark, data_dir, "employee", [OFFLINE])
    return versions.select(
        *version_columns, *SCD2_TRACKED_COLUMNS, load_no(), was_updated(), "surr_id"
    )


def load_dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension for the bulk load's sales date range, then extend it for the incremental load."""
    warehouse = Warehouse.scratch(spark)
    landing = Landing.from_folder(spark, data_dir)
    extend_dates_for_sales(
        warehouse, landing.bulk().sale_rows("transaction_dt"), BULK_RUN_TIME
    )
    extend_dates_for_sales(
        warehouse, landing.increment().sale_rows("transaction_dt"), INCREMENT_RUN_TIME
    )
    return (
        warehouse["dim_dates"]
        .members()
        .select("*", load_no())
        .drop("insert_dt", *_FISCAL_COLUMNS)
    )


def add_fiscal_calendar(
    spark: SparkSession, data_dir: str, first_month: int = FISCAL_FIRST_MONTH
) -> DataFrame:
    """Return each date's fiscal year, quarter and season, set after the bulk load and maintained incrementally."""
    warehouse = Warehouse.scratch(spark)
    landing = Landing.from_folder(spark, data_dir)
    extend_dates_for_sales(
        warehouse, landing.bulk().sale_rows("transaction_dt"), BULK_RUN_TIME
    )
    set_fiscal_year(warehouse, first_month)
    extend_dates_for_sales(
        warehouse, landing.increment().sale_rows("transaction_dt"), INCREMENT_RUN_TIME
    )
    return (
        warehouse["dim_dates"]
        .members()
        .select("date_surr_id", "full_date", *_FISCAL_COLUMNS)
    )
