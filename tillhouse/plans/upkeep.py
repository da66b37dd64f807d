"""Maintenance jobs that update customers and employee history outside the regular load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import is_known
from tillhouse.model.changes import RowCounts
from tillhouse.model.markers import UNKNOWN_MEMBER_ID
from tillhouse.operators.dedup import deduplicate_by_max
from tillhouse.operators.frames import union_all
from tillhouse.operators.history import join_as_of, build_scd2_versions
from tillhouse.operators.joins import skew_safe_join, materialize_if_large
from tillhouse.operators.merge import merge_scd1, merge_scd2
from tillhouse.operators.numbering import with_consecutive_ids
from tillhouse.plans import mapping, normalized
from tillhouse.plans.landing import Landing
from tillhouse.plans.steps import build_merge_target
from tillhouse.sources.folders import materialize
from tillhouse.sources.journal import AuditLog
from tillhouse.sources.warehouse import Warehouse

EMPLOYEE_HISTORY_TABLE = "employee_history"


def merge_customers(
    warehouse: Warehouse, landing: Landing, run_time: datetime
) -> RowCounts:
    """Upsert customers from the landing layer directly into ``nf_customers`` (SCD Type 1).

    The batch takes precedence over the table, even when its values are older. New customers get the unknown
    address and consecutive ids in key order, so ids are deterministic across copies of a warehouse.
    """
    table = warehouse["nf_customers"].pinned()
    key = ["customer_src_id"]
    source_df = mapping.CUSTOMER.descriptions(
        landing, *key, *normalized.CUSTOMER_ATTRIBUTES, "source_system", "source_table"
    )
    deduped_df = deduplicate_by_max(
        source_df, key, normalized.CUSTOMER_PRECEDENCE
    ).withColumn("address_id", F.lit(UNKNOWN_MEMBER_ID))

    def merge() -> RowCounts:
        target = build_merge_target(table, key, with_consecutive_ids)
        return table.merge(
            merge_scd1(
                target,
                materialize(deduped_df),
                normalized.CUSTOMER_ATTRIBUTES,
                run_time,
            )
        )

    return AuditLog(warehouse).run("merge_customers", "nf_customers", merge)


def merge_employee_feed(
    warehouse: Warehouse,
    feed_df: DataFrame,
    run_time: datetime,
    undated_start: datetime | None = None,
) -> RowCounts:
    """Merge each employee's latest feed row into ``nf_employees_scd`` (SCD Type 2) in a single commit."""
    table = warehouse["nf_employees_scd"].pinned()
    batch_df = normalized.latest_observations(mapping.get_feed_observations(feed_df))

    def merge() -> RowCounts:
        target = build_merge_target(table, ["employee_src_id"])
        return table.merge(
            merge_scd2(
                target,
                batch_df,
                normalized.SCD2_TRACKED_COLUMNS,
                run_time,
                undated_start,
            )
        )

    return AuditLog(warehouse).run("merge_employee_feed", "nf_employees_scd", merge)


def get_dated_observations(landing: Landing) -> DataFrame:
    """Return the observations that have a timestamp and an identifiable employee."""
    is_dated = F.col("transaction_dt").isNotNull()
    offline_landing = Landing(
        {
            channel: df
            for channel, df in landing.clean.items()
            if channel.has("employee_name")
        }
    )
    observation_dfs = []
    if offline_landing.clean:
        filtered_landing = offline_landing.transform(
            lambda df: df.filter(is_dated & is_known("employee_name"))
        )
        observation_dfs.append(mapping.get_offline_observations(filtered_landing))
    if landing.employee_feed is not None:
        observation_dfs.append(
            mapping.get_feed_observations(landing.employee_feed.filter(is_dated))
        )
    return union_all(observation_dfs)


def employee_history(observations_df: DataFrame) -> DataFrame:
    """Build one version per position or salary change, breaking timestamp ties by ``OBSERVATION_PRECEDENCE``."""
    dedup_keys = ["employee_src_id", "observed_ts"]
    candidates_df = observations_df.select(
        "employee_src_id", *normalized.OBSERVATION_PRECEDENCE
    )
    deduped_df = deduplicate_by_max(
        candidates_df, dedup_keys, normalized.OBSERVATION_PRECEDENCE[1:]
    )
    return build_scd2_versions(
        deduped_df, ["employee_src_id"], normalized.SCD2_TRACKED_COLUMNS
    )


def replay_employee_history(warehouse: Warehouse, landing: Landing) -> RowCounts:
    """Overwrite ``employee_history`` with the full history. The regular load only captures a snapshot per run."""
    table = warehouse[EMPLOYEE_HISTORY_TABLE]
    observations_df = get_dated_observations(landing)
    return AuditLog(warehouse).run(
        "replay_employee_history",
        EMPLOYEE_HISTORY_TABLE,
        lambda: table.replace(employee_history(observations_df)),
    )


def with_employee_versions(sales_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add the employee's position and salary, both as of the sale and current, keeping one row per sale."""
    versions_df = history_df.select(
        "employee_id", "start_dt", "end_dt", *normalized.SCD2_TRACKED_COLUMNS
    )
    current_df = normalized.active_versions(
        history_df, "employee_id", *normalized.SCD2_TRACKED_COLUMNS
    )
    enriched_df = skew_safe_join(sales_df, current_df, ["employee_id"])
    return join_as_of(
        materialize_if_large(enriched_df),
        versions_df,
        ["employee_id"],
        "transaction_dt",
        "version",
    ).select(
        *sales_df.columns,
        F.col("version.start_dt").alias("version_start_dt"),
        F.col("version.employee_position").alias("position_then"),
        F.col("version.employee_salary").alias("salary_then"),
        F.col("employee_position").alias("position_now"),
        F.col("employee_salary").alias("salary_now"),
    )
