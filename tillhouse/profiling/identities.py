"""Customer identity resolution: cluster ids transitively across card reissues and address changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import is_known
from tillhouse.functions.keys import KEY_PARTS, business_key
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import JoinSpec, join_all, skew_safe_join
from tillhouse.plans.landing import Landing
from tillhouse.sources.folders import materialize

_KEY_DATE_COLUMNS = ("birth_of_dt", "membership_dt")


def build_customer_clusters(landing: Landing) -> DataFrame:
    """Return every customer id with its cluster id (the smallest id in the cluster) and cluster size.

    Ids are linked if they share a complete business key; partial keys would link unrelated customers.
    Each id is linked only to the key's smallest id, so a key with n ids produces n edges rather than n^2.
    """
    string_columns = (
        name for name in KEY_PARTS["customer"] if name not in _KEY_DATE_COLUMNS
    )
    has_complete_key = (
        is_known(*string_columns)
        & F.isnotnull(_KEY_DATE_COLUMNS[0])
        & F.isnotnull(_KEY_DATE_COLUMNS[1])
    )
    match_key = F.when(has_complete_key, business_key("customer")).alias("profile")
    id_key_pairs_df = materialize(
        landing.select(
            F.col("customer_id").alias("node"), match_key, where=is_known("customer_id")
        ).distinct()
    )
    matchable_df = id_key_pairs_df.dropna(subset="profile")
    shared_keys_df = (
        matchable_df.groupBy("profile")
        .agg(F.min("node").alias("root"), F.count("*").alias("ids"))
        .filter("ids > 1")
    )
    components_df = find_connected_components(
        skew_safe_join(matchable_df, shared_keys_df, ["profile"], "inner")
    )

    nodes_df = id_key_pairs_df.select("node").distinct()
    members_df = nodes_df.join(components_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    cluster_sizes_df = components_df.groupBy("root").agg(
        (F.count("*") + 1).alias("size")
    )
    return join_all(
        members_df, [JoinSpec(cluster_sizes_df, ["root"])], keys_like=components_df
    ).select(
        F.col("node").alias("customer_id_nk"),
        F.col("root").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
