"""Profile how uniquely descriptive attributes identify each entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import KEY_PARTS, business_key, composite_key
from tillhouse.model.channels import Channel
from tillhouse.model.tables import TOTAL
from tillhouse.operators.dedup import top_n_per_group
from tillhouse.operators.frames import explode_records, union_all
from tillhouse.plans.landing import Landing
from tillhouse.plans.mapping import ENTITIES
from tillhouse.sources.folders import materialize

# The id column and descriptive attribute columns of each entity.
DESCRIPTIVE_COLUMNS = {
    "product": (
        "product_id",
        ("product_category", "product_name", "product_brand", "product_material"),
    ),
    "promotion": ("promotion_id", ("promotion_type", "promotion_channel")),
    "delivery": (
        "delivery_id",
        ("delivery_type", "delivery_status", "shipping_partner"),
    ),
    "engagement": (
        "engagement_id",
        (
            "order_channel",
            "customer_support_method",
            "issue_status",
            "app_usage",
            "social_media_engagement",
        ),
    ),
    "store": ("store_zip_code", ("store_location", "store_city", "store_state")),
    "employee": (
        "employee_name",
        ("employee_name", "employee_position", "employee_salary", "employee_hire_date"),
    ),
}

# Candidate business keys for each entity, from least to most selective.
KEY_VARIANTS = {
    "customer": (KEY_PARTS["customer"][:4], KEY_PARTS["customer"]),
    "product": (KEY_PARTS["product"][:3], KEY_PARTS["product"]),
    "promotion": (
        ("promotion_type", "promotion_channel"),
        (
            "promotion_type",
            "promotion_channel",
            "promotion_start_dt",
            "promotion_end_dt",
        ),
        KEY_PARTS["promotion"],
    ),
    "delivery": (KEY_PARTS["delivery"], (*KEY_PARTS["delivery"], "delivery_status")),
    "store": (KEY_PARTS["store"], (*KEY_PARTS["store"], "store_zip_code")),
}


def _complete_key(columns: Sequence[str]) -> Column:
    """Concatenate the columns with '-', returning null if any of them is null."""
    parts = (
        part for name in columns for part in (F.lit("-"), F.col(name).cast("string"))
    )
    return F.concat(*list(parts)[1:])


def key_variants(landing: Landing) -> DataFrame:
    """Report each candidate key's cardinality and how many natural ids it would merge.

    Candidate keys use the same format and row filter as the mapping load.
    """
    entities_by_name = {entity.name: entity for entity in ENTITIES}

    def build_candidate_keys(channel: Channel, df: DataFrame) -> DataFrame:
        records = (
            {
                "entity": entity,
                "key_columns": ",".join(key_columns),
                "key": F.when(
                    entities_by_name[entity].is_described(), composite_key(*key_columns)
                ),
                "id": F.col(entities_by_name[entity].natural_id),
            }
            for entity, variants in KEY_VARIANTS.items()
            for key_columns in variants
            if channel.has(*key_columns)
        )
        return df.select(explode_records(records))

    return (
        landing.per_channel(build_candidate_keys)
        .filter(F.col("key").isNotNull())
        .groupBy("entity", "key_columns", "key")
        .agg(F.count("*").alias("rows"), F.count_distinct("id").alias("ids"))
        .groupBy("entity", "key_columns")
        .agg(
            F.sum("rows").alias("keyed_rows"),
            F.count("*").alias("distinct_keys"),
            F.count_if(F.col("ids") > 1).alias("keys_with_several_ids"),
            F.max("ids").alias("max_ids_per_key"),
        )
    )


def find_duplicate_ids(landing: Landing, limit: int = 20) -> DataFrame:
    """Return each entity's most duplicated natural ids, with their distinct business key counts."""
    ids_df = union_all(
        landing.select(
            F.lit(entity.name).alias("entity"),
            F.col(entity.natural_id).alias("natural_id"),
            business_key(entity.name).alias("key"),
            having=[entity.natural_id],
        )
        for entity in ENTITIES
    )
    counts_df = ids_df.groupBy("entity", "natural_id").agg(
        F.count("*").alias("row_count"), F.count_distinct("key").alias("distinct_keys")
    )
    return top_n_per_group(
        counts_df.filter("row_count > 1"),
        ["entity"],
        [F.desc("row_count"), F.asc("natural_id")],
        limit,
    )


def find_duplicate_attributes(landing: Landing, limit: int = 20) -> DataFrame:
    """Return each entity's most duplicated attribute combinations, with their distinct id counts."""

    def build_attribute_keys(channel: Channel, df: DataFrame) -> DataFrame:
        records = (
            {
                "entity": entity,
                "value_key": _complete_key(attribute_columns),
                "id": F.col(id_column),
            }
            for entity, (id_column, attribute_columns) in DESCRIPTIVE_COLUMNS.items()
            if channel.has(id_column, *attribute_columns)
        )
        return df.select(explode_records(records))

    counts_df = materialize(
        landing.per_channel(build_attribute_keys)
        .filter(F.col("value_key").isNotNull())
        .groupBy("entity", "value_key")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
        )
    )
    ranked_df = top_n_per_group(
        counts_df.filter("row_count > 1"),
        ["entity"],
        [F.desc("row_count"), F.asc("value_key")],
        limit,
    )
    totals_df = counts_df.groupBy("entity").agg(F.count("*").alias("entity_keys"))
    return ranked_df.join(totals_df, "entity").select(
        "entity", "value_key", "rank_no", "row_count", "distinct_ids", "entity_keys"
    )


def find_ambiguous_deliveries(landing: Landing, limit: int = 20) -> DataFrame:
    """Return the delivery ids with the most attribute combinations, and the number of ids with more than one."""
    profile = F.concat_ws("|", *DESCRIPTIVE_COLUMNS["delivery"][1]).alias("profile")
    ambiguous_df = materialize(
        landing.select("delivery_id", profile)
        .groupBy("delivery_id")
        .agg(F.count_distinct("profile").alias("profile_versions"))
        .filter("profile_versions > 1")
    )
    ranked_df = top_n_per_group(
        ambiguous_df, [], [F.desc("profile_versions"), F.asc("delivery_id")], limit
    )
    return ranked_df.select(
        "delivery_id",
        "rank_no",
        "profile_versions",
        ambiguous_df.agg(F.count("*")).scalar().alias("ambiguous_ids"),
    )


def profile_employee_row_counts(landing: Landing) -> DataFrame:
    """Return the row count per employee name, with summary statistics across all employees."""
    employees_df = landing.select("employee_name", having=["employee_name"])
    counts_df = employees_df.groupBy("employee_name").agg(F.count("*").alias("trx_cnt"))
    summary_stats = F.struct(
        F.count("*").alias("employee_cnt"),
        F.min("trx_cnt").alias("min_trx_cnt"),
        F.max("trx_cnt").alias("max_trx_cnt"),
        F.try_divide(F.sum("trx_cnt").cast("decimal(20,0)"), F.count("*"))
        .cast(TOTAL)
        .alias("avg_trx_cnt"),
        # Round away floating-point error before the cast so that exact halves round up.
        F.round(F.stddev_pop("trx_cnt"), 9).cast(TOTAL).alias("stddev_trx_cnt"),
    )
    return counts_df.withColumn("spread", counts_df.agg(summary_stats).scalar()).select(
        "employee_name", "trx_cnt", "spread.*"
    )


def find_shared_store_locations(stores_df: DataFrame, limit: int = 100) -> DataFrame:
    """Return location names that map to multiple stores and so can't distinguish new stores from existing ones."""
    shared_df = (
        stores_df.groupBy("store_location_nk")
        .agg(
            F.count_distinct("store_src_id").alias("distinct_store_src_ids"),
            F.count("*").alias("total_rows"),
        )
        .filter("distinct_store_src_ids > 1")
    )
    order_by = [
        F.desc("distinct_store_src_ids"),
        F.desc("total_rows"),
        F.asc("store_location_nk"),
    ]
    return top_n_per_group(shared_df, [], order_by, limit).select(
        "store_location_nk", "rank_no", "distinct_store_src_ids", "total_rows"
    )
