"""Merge, history replay and point-in-time lookup jobs for the tables of a prior warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import timestamp_literal
from tillhouse.model.changes import (
    MERGE_ACTION_COLUMN,
    CLOSED,
    INSERTED,
    UNCHANGED,
    UPDATED,
)
from tillhouse.model.channels import OFFLINE
from tillhouse.plans import upkeep
from tillhouse.plans.adoption import adopt
from tillhouse.plans.landing import Landing
from tillhouse.plans.normalized import SCD2_TRACKED_COLUMNS
from tillhouse.queries.scenario import INCREMENT_RUN_TIME
from tillhouse.sources.inputs import read_input
from tillhouse.sources.journal import utc_now
from tillhouse.sources.warehouse import Warehouse


def _merge_action_at(run_time: datetime, update_action: str) -> Column:
    """Derive the merge action that the run at ``run_time`` applied to a row from its audit timestamps."""
    is_inserted, is_updated = (
        F.col(name) == timestamp_literal(run_time)
        for name in ("insert_dt", "update_dt")
    )
    return (
        F.when(is_inserted, INSERTED)
        .when(is_updated, update_action)
        .otherwise(UNCHANGED)
        .alias(MERGE_ACTION_COLUMN)
    )


def merge_customers_type1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed customers into the prior table (SCD Type 1); new customers get consecutive ids in key order."""
    warehouse = Warehouse.scratch(spark)
    run_time = utc_now()
    adopt(warehouse, "nf_customers", read_input(spark, data_dir, "prior_customers"))
    upkeep.merge_customers(warehouse, Landing.from_folder(spark, data_dir), run_time)
    columns = """customer_src_id customer_id customer_id_nk gender marital_status birth_of_dt
        membership_dt last_purchase_dt"""
    return (
        warehouse["nf_customers"]
        .read()
        .select(*columns.split(), _merge_action_at(run_time, UPDATED))
    )


def merge_employees_type2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the prior employee history (SCD Type 2)."""
    warehouse = Warehouse.scratch(spark)
    run_time = utc_now()
    adopt(warehouse, "nf_employees_scd", read_input(spark, data_dir, "prior_employees"))
    change_feed = read_input(spark, data_dir, "employee_feed")
    upkeep.merge_employee_feed(
        warehouse, change_feed, run_time, undated_start=INCREMENT_RUN_TIME
    )
    version_columns = ("employee_src_id", "start_dt", "end_dt", "is_active")
    history = warehouse["nf_employees_scd"].read()
    return history.select(
        *version_columns,
        *SCD2_TRACKED_COLUMNS,
        _merge_action_at(run_time, CLOSED),
        "employee_id",
    )


def replay_employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full employee history, with a version for every observed change of position or salary."""
    warehouse = Warehouse.scratch(spark)
    upkeep.replay_employee_history(
        warehouse, Landing.from_folder(spark, data_dir, [OFFLINE], with_feed=True)
    )
    return warehouse[upkeep.EMPLOYEE_HISTORY_TABLE].read()


def resolve_employee_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each prior sale with the employee's point-in-time and current position and salary."""
    sales = read_input(spark, data_dir, "prior_transactions").select(
        "row_sig", "transaction_dt", "employee_id"
    )
    return upkeep.with_employee_versions(
        sales, read_input(spark, data_dir, "prior_employees")
    )
