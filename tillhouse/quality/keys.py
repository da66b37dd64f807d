"""Key integrity checks: duplicates, orphaned references, cross-channel conflicts, and invalid SCD2 histories.

Rows are aggregated by key before any comparison, so hot keys are never joined row by row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import composite_key
from tillhouse.functions.measures import sum_amount
from tillhouse.model.channels import OFFLINE, ONLINE
from tillhouse.model.markers import UNKNOWN_MEMBER_ID
from tillhouse.operators.dedup import top_n_per_group
from tillhouse.operators.frames import union_all, fill_missing_labels
from tillhouse.operators.running import max_before, with_running_aggregates
from tillhouse.plans import mapping
from tillhouse.plans.dimensions import with_address_hierarchy
from tillhouse.plans.landing import ARRIVAL_ORDER, Landing
from tillhouse.quality.grading import FAIL, WARN, pass_if
from tillhouse.sources.folders import materialize
from tillhouse.sources.warehouse import Warehouse


def get_first_load_keys(landing: Landing) -> dict[str, DataFrame]:
    """Return the keys that the landing, mapping and fact layers would hold after loading these rows, by check name."""
    sale_lines = materialize(
        landing.sale_lines(
            "transaction_id", F.to_date("transaction_dt").alias("day")
        ).drop(*ARRIVAL_ORDER)
    )
    entities = (mapping.CUSTOMER, mapping.PRODUCT, mapping.DELIVERY, mapping.ENGAGEMENT)
    return {
        **{
            f"{channel.name}_transaction_id": df.select("transaction_id")
            for channel, df in landing.clean.items()
        },
        **{
            entity.table: entity.descriptions(landing)
            .distinct()
            .select(entity.key_column)
            for entity in entities
        },
        "mapping_row_sig": sale_lines.select("row_sig"),
        "mapping_transaction_id": sale_lines.select("transaction_id"),
        "fact_day_transaction": sale_lines.select(
            composite_key("day", "transaction_id")
        ),
    }


def get_store_join_keys(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the stored join keys linking a sale to its store's address. Duplicates would fan out sales rows."""
    addresses = warehouse["nf_addresses"].members()
    address_hierarchy = with_address_hierarchy(
        warehouse, addresses.select("address_id")
    )
    return {
        "mapping_store_key": warehouse["mapping_stores"].read().select("store_src_id"),
        "store_key": warehouse["nf_stores"].members().select("store_src_id"),
        "address_key": addresses.select("address_src_id"),
        "city_state_zip_code": address_hierarchy.select(
            composite_key("city_name", "state_name", "zip_code")
        ),
    }


def duplicate_keys(
    keys_by_check: Mapping[str, DataFrame], examples: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Return a duplicate summary and the most frequent duplicate keys for each named single-column DataFrame."""
    all_keys = union_all(
        df.toDF("key").withColumn("check_name", F.lit(name))
        for name, df in keys_by_check.items()
    )
    duplicates = materialize(
        all_keys.groupBy("check_name", "key")
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    summary = duplicates.groupBy("check_name").agg(
        F.count("*").alias("duplicate_groups"),
        F.sum("rows").alias("duplicate_rows"),
        F.max("rows").alias("largest_group"),
    )
    summary = fill_missing_labels(
        summary, "check_name", list(keys_by_check), zeros=summary.columns[1:]
    )
    return (
        summary.withColumn("status", pass_if(F.col("duplicate_groups") == 0)),
        top_n_per_group(
            duplicates, ["check_name"], [F.desc("rows"), F.asc("key")], examples
        ),
    )


def find_orphan_ids(
    transactions: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``<name>_id`` foreign keys in transactions that are missing from the parent table of that name."""

    def find_orphans(name: str, parent_df: DataFrame) -> DataFrame:
        referenced_ids = transactions.groupBy(f"{name}_id").agg(
            F.count("*").alias("orphan_rows"),
            sum_amount("total_sales").alias("total_sales"),
            F.min("transaction_id").alias("example_transaction_id"),
        )
        orphans = referenced_ids.join(
            parent_df.select(f"{name}_id").distinct(), f"{name}_id", "left_anti"
        )
        return orphans.withColumnRenamed(f"{name}_id", "missing_id").select(
            F.lit(name).alias("reference_name"), "*"
        )

    return union_all(
        find_orphans(name, parent_df) for name, parent_df in parents.items()
    )


def find_cross_source_conflicts(landing: Landing) -> DataFrame:
    """Return customer and product ids that appear in both channels but map to different sets of business keys."""
    entity_keys = union_all(
        entity.descriptions(
            landing, entity.id_column, entity.key_column, "source_name"
        ).select(
            F.lit(entity.name).alias("entity"),
            F.lower(entity.id_column).alias("natural_id"),
            F.col(entity.key_column).alias("key"),
            "source_name",
        )
        for entity in (mapping.CUSTOMER, mapping.PRODUCT)
    )
    offline_count = F.col("offline_keys")
    online_count = F.col("online_keys")
    shared_count = F.col("shared_keys")
    return (
        entity_keys.groupBy("entity", "natural_id", "key")
        .agg(
            *(
                F.bool_or(F.col("source_name") == channel.name).alias(channel.name)
                for channel in (OFFLINE, ONLINE)
            )
        )
        .groupBy("entity", "natural_id")
        .agg(
            F.count_if("offline").alias("offline_keys"),
            F.count_if("online").alias("online_keys"),
            F.count_if(F.col("offline") & F.col("online")).alias("shared_keys"),
        )
        .filter(
            (F.least(offline_count, online_count) > 0)
            & (F.greatest(offline_count, online_count) > shared_count)
        )
        .withColumn("status", F.when(shared_count == 0, FAIL).otherwise(WARN))
    )


def find_invalid_histories(history: DataFrame) -> DataFrame:
    """Return employees with multiple active versions, reversed or overlapping validity periods, or negative salaries."""
    versions = history.filter(F.col("employee_id") != UNKNOWN_MEMBER_ID)
    with_prior_end = with_running_aggregates(
        versions,
        ["employee_src_id"],
        "start_dt",
        earlier_end=max_before(F.col("end_dt")),
    )
    return (
        with_prior_end.groupBy("employee_src_id")
        .agg(
            F.count("*").alias("versions"),
            F.count_if("is_active").alias("active_versions"),
            F.count_if(F.col("end_dt") < F.col("start_dt")).alias("reversed_windows"),
            F.count_if(F.col("start_dt") < F.col("earlier_end")).alias(
                "overlapping_versions"
            ),
            F.count_if(F.col("employee_salary") < 0).alias("negative_salaries"),
        )
        .filter(
            "active_versions > 1 OR reversed_windows + overlapping_versions + negative_salaries > 0"
        )
    )
