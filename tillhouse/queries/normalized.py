"""Jobs that run bulk and incremental loads of the normalized tables and resolve foreign keys to business keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.channels import CHANNELS, MEASURES, OFFLINE, ONLINE, Channel
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import JoinSpec, join_all
from tillhouse.plans.landing import Landing
from tillhouse.plans.normalized import (
    ENGAGEMENT_PRECEDENCE,
    NF_TABLE_BY_ENTITY,
    SCD2_TRACKED_COLUMNS,
)
from tillhouse.queries.scenario import build_incremental_warehouse, load_no, was_updated
from tillhouse.sources.warehouse import Warehouse


def _with_parent_keys(
    warehouse: Warehouse, rows: DataFrame, **parent_aliases: str
) -> DataFrame:
    """Join each named parent table on its surrogate id and add its business key under the given alias."""
    lookups = []
    for parent, alias in parent_aliases.items():
        keys_df = (
            warehouse[NF_TABLE_BY_ENTITY[parent]]
            .read()
            .select(f"{parent}_id", F.col(f"{parent}_src_id").alias(alias))
        )
        lookups.append(
            JoinSpec(
                keys_df.distinct() if parent == "employee" else keys_df,
                [f"{parent}_id"],
            )
        )
    return join_all(rows, lookups)


def _load_normalized_table(
    spark: SparkSession,
    data_dir: str,
    entity: str,
    channels: Sequence[Channel] = CHANNELS,
    **parent_aliases: str,
) -> DataFrame:
    landing = Landing.from_folder(
        spark, data_dir, channels, with_feed=entity == "employee"
    )
    warehouse = build_incremental_warehouse(landing, [NF_TABLE_BY_ENTITY[entity]])
    return _with_parent_keys(
        warehouse, warehouse[NF_TABLE_BY_ENTITY[entity]].members(), **parent_aliases
    )


def _nf_id(entity: str) -> Column:
    return F.col(f"{entity}_id").alias("nf_id")


def load_nf_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the state, city and address hierarchy for customers and stores, with each row's parent key."""
    warehouse = build_incremental_warehouse(
        Landing.from_folder(spark, data_dir), ["nf_addresses"]
    )

    def read_geo_level(
        entity: str, name_column: str, **parent_aliases: str
    ) -> DataFrame:
        members_df = _with_parent_keys(
            warehouse, warehouse[NF_TABLE_BY_ENTITY[entity]].members(), **parent_aliases
        )
        return members_df.select(
            F.lit(entity).alias("geo_level"),
            F.col(f"{entity}_src_id").alias("src_id"),
            F.col(name_column).alias("member_name"),
            (
                "parent_src_id"
                if parent_aliases
                else F.lit(None).cast("string").alias("parent_src_id")
            ),
            load_no(),
            _nf_id(entity),
        )

    return union_all(
        [
            read_geo_level("state", "state_name"),
            read_geo_level("city", "city_name", state="parent_src_id"),
            read_geo_level("address", "zip_code", city="parent_src_id"),
        ]
    )


def load_nf_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product category, promotion type and shipping partner lookup tables."""
    entities = ("product_category", "promotion_type", "shipping_partner")
    warehouse = build_incremental_warehouse(
        Landing.from_folder(spark, data_dir),
        [NF_TABLE_BY_ENTITY[entity] for entity in entities],
    )
    return union_all(
        warehouse[NF_TABLE_BY_ENTITY[entity]]
        .members()
        .select(
            F.lit(entity).alias("lookup_name"),
            F.col(f"{entity}_name").alias("member_name"),
            load_no(),
            _nf_id(entity),
        )
        for entity in entities
    )


def load_nf_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one record per customer key, overwriting it when a newer record arrives (SCD Type 1)."""
    columns = """customer_src_id customer_id_nk gender marital_status birth_of_dt membership_dt
        last_purchase_dt address_src_id"""
    customers_df = _load_normalized_table(
        spark, data_dir, "customer", address="address_src_id"
    )
    return customers_df.select(
        *columns.split(), load_no(), was_updated(), _nf_id("customer")
    )


def load_nf_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one record per store key, linked to its address (insert-only)."""
    stores_df = _load_normalized_table(
        spark, data_dir, "store", address="address_src_id"
    )
    return stores_df.select(
        "store_src_id",
        "store_name",
        "store_location_nk",
        "address_src_id",
        load_no(),
        _nf_id("store"),
    )


def load_nf_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one record per product key, updating its stock and dates."""
    columns = """product_src_id product_id_nk product_category product_name product_brand product_material
        product_stock product_manufacture_dt product_expiry_dt"""
    products_df = _load_normalized_table(
        spark, data_dir, "product", product_category="product_category"
    )
    return products_df.select(
        *columns.split(), load_no(), was_updated(), _nf_id("product")
    )


def load_nf_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one record per promotion key, linked to its promotion type (insert-only)."""
    columns = "promotion_src_id promotion_id_nk promotion_type promotion_channel promotion_start_dt promotion_end_dt"
    promotions_df = _load_normalized_table(
        spark, data_dir, "promotion", promotion_type="promotion_type"
    )
    return promotions_df.select(*columns.split(), load_no(), _nf_id("promotion"))


def load_nf_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one record per delivery type and shipping partner (insert-only)."""
    columns = (
        "delivery_src_id delivery_id_nk delivery_type delivery_status shipping_partner"
    )
    deliveries_df = _load_normalized_table(
        spark, data_dir, "delivery", shipping_partner="shipping_partner"
    )
    return deliveries_df.select(*columns.split(), load_no(), _nf_id("delivery"))


def load_nf_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one record per online engagement id (insert-only)."""
    engagements_df = _load_normalized_table(spark, data_dir, "engagement", [ONLINE])
    return engagements_df.select(
        "engagement_src_id", *ENGAGEMENT_PRECEDENCE, load_no(), _nf_id("engagement")
    )


def load_nf_employees_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load SCD Type 2 history. Each load adds at most one version per employee, if position or salary changed."""
    versions_df = _load_normalized_table(spark, data_dir, "employee", [OFFLINE])
    return versions_df.select(
        "employee_src_id",
        "start_dt",
        "end_dt",
        "is_active",
        *SCD2_TRACKED_COLUMNS,
        load_no(),
        _nf_id("employee"),
    )


def load_nf_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sale lines and resolve their eight foreign keys to business keys, with 'n.a.' for unmatched keys."""
    warehouse = build_incremental_warehouse(
        Landing.from_folder(spark, data_dir, with_feed=True), ["nf_transactions"]
    )
    parents = (
        "customer product promotion delivery engagement store employee city".split()
    )
    parent_aliases = {parent: f"{parent}_key" for parent in parents}
    return _with_parent_keys(
        warehouse, warehouse["nf_transactions"].read(), **parent_aliases
    ).select(
        "row_sig",
        "source_system",
        "transaction_id",
        "transaction_dt",
        *MEASURES,
        "payment_method",
        *parent_aliases.values(),
        load_no(),
    )
