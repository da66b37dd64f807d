"""Jobs that return the mapping tables after the bulk and incremental loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.channels import CHANNELS, OFFLINE, ONLINE, Channel
from tillhouse.plans.landing import Landing
from tillhouse.plans.steps import LoadRules
from tillhouse.queries.scenario import build_incremental_warehouse, load_no

_STORE_COLUMNS = "store_location_nk store_src_id store_name store_zip_code store_city store_state source_system"


def _load_mapping_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: str,
    channels: Sequence[Channel] = CHANNELS,
    rules: LoadRules = LoadRules(),
) -> DataFrame:
    landing = Landing.from_folder(
        spark, data_dir, channels, with_feed=table == "mapping_employees"
    )
    return (
        build_incremental_warehouse(landing, [table], rules)[table]
        .read()
        .select(*columns.split(), load_no())
    )


def load_map_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first-seen attribute sets and business keys for each customer id and channel."""
    columns = """customer_id_nk customer_src_id gender marital_status birth_of_dt membership_dt
        customer_zip_code customer_city customer_state last_purchase_dt source_system"""
    return _load_mapping_table(spark, data_dir, "mapping_customers", columns)


def load_map_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first-seen attribute sets and business keys for each store location."""
    return _load_mapping_table(
        spark, data_dir, "mapping_stores", _STORE_COLUMNS, [OFFLINE]
    )


def load_map_stores_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store mapping, inserting new business keys even if the location name already exists."""
    return _load_mapping_table(
        spark,
        data_dir,
        "mapping_stores",
        _STORE_COLUMNS,
        [OFFLINE],
        LoadRules(admit_new_keys=True),
    )


def load_map_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first-seen attribute sets and business keys for each product id and channel."""
    columns = """product_id_nk product_src_id product_category product_name product_brand product_stock
        product_material product_manufacture_dt product_expiry_dt source_system"""
    return _load_mapping_table(spark, data_dir, "mapping_products", columns)


def load_map_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first-seen attribute sets and business keys for each promotion id and channel."""
    columns = """promotion_id_nk promotion_src_id promotion_type promotion_channel promotion_start_dt
        promotion_end_dt source_system"""
    return _load_mapping_table(spark, data_dir, "mapping_promotions", columns)


def load_map_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first-seen attribute sets and business keys for each delivery id and channel."""
    columns = "delivery_id_nk delivery_src_id delivery_type delivery_status shipping_partner source_system"
    return _load_mapping_table(spark, data_dir, "mapping_deliveries", columns)


def load_map_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first-seen attribute sets for each engagement id."""
    columns = """engagement_id_nk customer_support_calls website_address order_channel customer_support_method
        issue_status app_usage website_visits social_media_engagement source_system"""
    return _load_mapping_table(
        spark, data_dir, "mapping_engagements", columns, [ONLINE]
    )


def load_map_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every observation of an employee's position and salary from offline sales and the change feed."""
    columns = """employee_src_id employee_name_nk employee_position employee_salary employee_hire_date
        observed_ts source_table"""
    return _load_mapping_table(spark, data_dir, "mapping_employees", columns, [OFFLINE])


def load_map_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated sale lines from both channels, with their row signatures and referenced keys."""
    columns = """row_sig source_system transaction_id transaction_dt quantity unit_price discount_applied
        total_sales payment_method day_of_week week_of_year month_of_year customer_id_nk product_id_nk
        promotion_id_nk delivery_id_nk engagement_id_nk customer_src_id product_src_id promotion_src_id
        delivery_src_id store_src_id city_src_id employee_src_id"""
    return _load_mapping_table(spark, data_dir, "mapping_transactions", columns)
