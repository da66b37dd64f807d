"""Key diagnostics for any table: natural versus derived keys, and join fan-out."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import is_known
from tillhouse.functions.keys import address_key
from tillhouse.functions.measures import or_zero
from tillhouse.operators.dedup import min_id_per_key, top_n_per_group
from tillhouse.operators.frames import (
    aggregate_to_rows,
    explode_records,
    union_all,
    fill_missing_labels,
)
from tillhouse.operators.joins import skew_safe_join
from tillhouse.plans import mapping
from tillhouse.plans.landing import Landing
from tillhouse.plans.normalized import address_key_or_null
from tillhouse.sources.folders import materialize


def profile_key_columns(
    df: DataFrame, entity: str, natural_key: str, derived_key: str, examples: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Return completeness, uniqueness and many-to-many metrics for two key columns, and the top duplicates of each."""
    pair_counts_df = df.groupBy(natural_key, derived_key).count()
    key_records = [
        {
            "key_column": column,
            "key_value": F.col(column).cast("string"),
            "is_linked": F.col(other_column).isNotNull(),
        }
        for column, other_column in (
            (natural_key, derived_key),
            (derived_key, natural_key),
        )
    ]
    key_stats_df = materialize(
        pair_counts_df.select("count", explode_records(key_records))
        .groupBy("key_column", "key_value")
        .agg(
            F.sum("count").alias("row_count"), F.count_if("is_linked").alias("partners")
        )
    )
    is_not_null = F.col("key_value").isNotNull()
    is_duplicate = F.col("row_count") > 1
    has_multiple_matches = F.col("partners") > 1
    is_natural, is_derived = (
        is_not_null & (F.col("key_column") == name)
        for name in (natural_key, derived_key)
    )

    def count_rows_where(condition: Column) -> Column:
        return or_zero(F.sum(F.when(condition, F.col("row_count"))))

    metrics = {
        "total_rows": count_rows_where(F.col("key_column") == natural_key),
        f"{natural_key}_not_null": count_rows_where(is_natural),
        f"{derived_key}_not_null": count_rows_where(is_derived),
        f"{natural_key}_distinct": F.count_if(is_natural),
        f"{derived_key}_distinct": F.count_if(is_derived),
        f"duplicate_{entity}_nk_groups": F.count_if(is_natural & is_duplicate),
        f"duplicate_{derived_key}_groups": F.count_if(is_derived & is_duplicate),
        "raw_keys_with_multiple_standardized_versions": F.count_if(
            is_natural & has_multiple_matches
        ),
        "src_ids_with_multiple_raw_keys": F.count_if(is_derived & has_multiple_matches),
    }
    order_by = [F.desc("row_count"), F.asc("key_value")]
    return (
        aggregate_to_rows(
            key_stats_df,
            [
                {"check_name": name, "result_value": value}
                for name, value in metrics.items()
            ],
        ),
        top_n_per_group(
            key_stats_df.filter(is_not_null & is_duplicate),
            ["key_column"],
            order_by,
            examples,
        ),
    )


def measure_join_fanout(
    lookups: Mapping[str, tuple[DataFrame, DataFrame]], examples: int = 100
) -> tuple[DataFrame, DataFrame]:
    """Return fan-out statistics for each left join, and the join keys with the most matches.

    Each lookup is a pair of single-column DataFrames holding the left and right join keys. The output size
    is computed from per-key counts without running the join, so this is safe even for an exploding join.
    """
    all_keys_df = union_all(
        keys_df.toDF("lookup_key").withColumns(
            {"lookup_name": F.lit(name), "is_left": F.lit(is_left)}
        )
        for name, sides in lookups.items()
        for is_left, keys_df in zip((True, False), sides)
    )
    key_counts_df = materialize(
        all_keys_df.groupBy("lookup_name", "lookup_key")
        .agg(
            F.count_if("is_left").alias("left_rows"),
            F.count_if(~F.col("is_left") & F.col("lookup_key").isNotNull()).alias(
                "matches"
            ),
        )
        .filter("left_rows > 0")
    )
    match_count = F.col("matches")
    summary_df = key_counts_df.groupBy("lookup_name").agg(
        F.sum("left_rows").alias("left_rows"),
        F.count("*").alias("left_keys"),
        F.count_if(match_count == 0).alias("unmatched_keys"),
        F.count_if(match_count == 1).alias("single_keys"),
        F.count_if(match_count > 1).alias("multi_keys"),
        F.max(match_count).alias("max_matches"),
        F.avg(match_count).alias("avg_matches"),
        F.sum(F.col("left_rows") * F.greatest(match_count, F.lit(1))).alias(
            "joined_rows"
        ),
    )
    count_columns = [
        name for name in summary_df.columns[1:] if not name.endswith("_matches")
    ]
    return (
        fill_missing_labels(
            summary_df, "lookup_name", list(lookups), zeros=count_columns
        ),
        top_n_per_group(
            key_counts_df,
            ["lookup_name"],
            [F.desc("matches"), F.asc("lookup_key")],
            examples,
        ),
    )


def build_mapping_lookups(landing: Landing) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Build the left and right keys of candidate joins to the mapping tables, for :func:`measure_join_fanout`."""
    entities = (mapping.CUSTOMER, mapping.PRODUCT, mapping.STORE)
    lines_df = landing.sale_lines(*(entity.key_column for entity in entities))
    mapping_dfs = {
        entity.name: entity.descriptions(landing).distinct() for entity in entities
    }
    lookups = {
        f"lines_to_{entity.name}s": (
            lines_df.select(entity.key_column).filter(is_known(entity.key_column)),
            mapping_dfs[entity.name].select(entity.key_column),
        )
        for entity in entities
    }
    address_keys_df = union_all(
        entity.descriptions(landing).select(address_key_or_null(entity.name))
        for entity in (mapping.CUSTOMER, mapping.STORE)
    )
    return lookups | {
        "stores_to_addresses": (
            mapping_dfs["store"].select(address_key("store")),
            address_keys_df.distinct(),
        )
    }


def find_shadowed_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find the ids in each entity table that lookups never return because a smaller id has the same key.

    If lookups didn't pick the smallest id, each of these would duplicate every row that references the key.
    """

    def find_for_entity(entity: str, members_df: DataFrame) -> DataFrame:
        ids_df = (
            members_df.select(f"{entity}_src_id", f"{entity}_id")
            .toDF("member_key", "member_id")
            .distinct()
        )
        min_ids_df = min_id_per_key(
            ids_df, "member_key", "member_id"
        ).withColumnRenamed("member_id", "found_id")
        shadowed_df = skew_safe_join(ids_df, min_ids_df, ["member_key"]).filter(
            "member_id != found_id"
        )
        return shadowed_df.select(
            F.lit(entity).alias("entity"), "member_key", "member_id", "found_id"
        )

    return union_all(
        find_for_entity(entity, members_df) for entity, members_df in tables.items()
    )
