"""Data profiling jobs for the landing layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.channels import OFFLINE
from tillhouse.plans import mapping
from tillhouse.plans.landing import Landing
from tillhouse.plans.normalized import NF_TABLE_BY_ENTITY
from tillhouse.profiling import entities, grain, identities, keys, sketches
from tillhouse.sources.inputs import read_prior_warehouse
from tillhouse.sources.warehouse import Warehouse


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and exact distinct counts of ids, timestamps, stores and employees per channel."""
    return grain.compute_cardinality(Landing.from_folder(spark, data_dir))


def profile_transaction_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions with multiple products, deliveries, promotions, stores, employees or engagements."""
    return grain.analyze_transaction_grain(Landing.from_folder(spark, data_dir))


def profile_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uniqueness of three composite candidate keys."""
    return grain.evaluate_candidate_keys(Landing.from_folder(spark, data_dir))


def profile_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate rows by comparing their business columns."""
    return grain.duplicate_groups(Landing.from_folder(spark, data_dir))


def profile_top_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's top 20 transactions by row count, with their distinct value counts."""
    return grain.find_top_transactions(Landing.from_folder(spark, data_dir))


def profile_entity_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's 20 most duplicated attribute sets and the number of ids that share each."""
    return entities.find_duplicate_attributes(Landing.from_folder(spark, data_dir))


def profile_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's 20 most duplicated natural keys and the number of business keys for each."""
    return entities.find_duplicate_ids(Landing.from_folder(spark, data_dir))


def profile_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare looser and stricter business key definitions for each entity."""
    return entities.key_variants(Landing.from_folder(spark, data_dir))


def profile_delivery_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 delivery ids with the most distinct attribute sets."""
    return entities.find_ambiguous_deliveries(Landing.from_folder(spark, data_dir))


def profile_employee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per employee and measure the skew."""
    return entities.profile_employee_row_counts(
        Landing.from_folder(spark, data_dir, [OFFLINE])
    )


def profile_store_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 location names shared by the most stores."""
    stores_df = mapping.STORE.descriptions(
        Landing.from_folder(spark, data_dir, [OFFLINE])
    ).distinct()
    return entities.find_shared_store_locations(stores_df)


def profile_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nine metrics comparing natural and derived customer keys, and save the most duplicated keys."""
    columns = ("source_system", "customer_id_nk", "customer_src_id", "last_purchase_dt")
    customers_df = mapping.CUSTOMER.descriptions(
        Landing.from_folder(spark, data_dir), *columns
    ).distinct()
    metrics_df, examples_df = keys.profile_key_columns(
        customers_df, "customer", "customer_id_nk", "customer_src_id"
    )
    Warehouse.scratch(spark).keep("repeated_customer_keys", examples_df)
    return metrics_df


def profile_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure join fan-out against the mapping tables, and save the keys with the highest fan-out."""
    summary_df, examples_df = keys.measure_join_fanout(
        keys.build_mapping_lookups(Landing.from_folder(spark, data_dir))
    )
    Warehouse.scratch(spark).keep("fanout_keys", examples_df)
    return summary_df


def profile_shadowed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prior normalized ids that lookups will skip after import, each with the lower id used instead."""
    tables = read_prior_warehouse(spark, data_dir)
    return keys.find_shadowed_ids(
        {
            entity: tables[name]
            for entity, name in NF_TABLE_BY_ENTITY.items()
            if entity != "employee"
        }
    )


def approx_profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every source column."""
    return sketches.estimate_distinct_counts(Landing.from_folder(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least one percent of a channel's rows."""
    return sketches.find_hot_keys(Landing.from_folder(spark, data_dir))


def link_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids into connected components linked by shared profiles."""
    return identities.build_customer_clusters(Landing.from_folder(spark, data_dir))
