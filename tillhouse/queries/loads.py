"""Jobs that run end-to-end loads and report per-step metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.markers import UNKNOWN_MEMBER_ID
from tillhouse.model.tables import FACT_TABLE, MEMBER_TABLES
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import JoinSpec, join_all
from tillhouse.plans.adoption import adopt, adopt_warehouse
from tillhouse.plans.ingestion import build_clean
from tillhouse.plans.landing import Landing, is_increment
from tillhouse.plans.load import LoadResult, run_load
from tillhouse.plans.setup import initialize_warehouse
from tillhouse.queries.scenario import BULK_RUN_TIME, INCREMENT_RUN_TIME
from tillhouse.sources.inputs import (
    PRIOR_TABLES,
    read_input,
    read_optional_input,
    read_prior_warehouse,
    read_raw,
)
from tillhouse.sources.journal import AuditLog
from tillhouse.sources.warehouse import Warehouse


def _read_step_logs(warehouse: Warehouse, load_result: LoadResult) -> DataFrame:
    """Read a load's per-step row counts from the audit log."""
    steps_df = AuditLog(warehouse).steps(load_result.batch_id)
    return steps_df.select(
        "step_order",
        F.col("target_object").alias("target_table"),
        "rows_inserted",
        "rows_updated",
    )


def master_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full warehouse load from all landing data and return one row per step."""
    warehouse = Warehouse.scratch(spark)
    landing = Landing.from_folder(spark, data_dir, with_feed=True)
    load_result = run_load(
        warehouse, landing, run_time=INCREMENT_RUN_TIME, source_label="all channels"
    )
    status = F.when(F.col("rows_inserted") > 0, "SUCCESS").otherwise("NO_CHANGE")
    return _read_step_logs(warehouse, load_result).select(
        "step_order", "target_table", "rows_inserted", status.alias("status")
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bulk and incremental loads, overwriting the landing tables in between; return row counts per table."""
    warehouse = Warehouse.scratch(spark)
    raw_by_channel = read_raw(spark, data_dir)
    build_clean(
        warehouse,
        {channel: df.filter(~is_increment()) for channel, df in raw_by_channel.items()},
    )
    bulk_result = run_load(
        warehouse,
        Landing.stored(warehouse),
        run_time=BULK_RUN_TIME,
        source_label="bulk",
    )

    build_clean(
        warehouse,
        {channel: df.filter(is_increment()) for channel, df in raw_by_channel.items()},
    )
    landing = Landing.stored(
        warehouse, read_optional_input(spark, data_dir, "employee_feed")
    )
    incremental_result = run_load(
        warehouse, landing, run_time=INCREMENT_RUN_TIME, source_label="increment"
    )

    bulk_counts_df = _read_step_logs(warehouse, bulk_result).select(
        "target_table", F.col("rows_inserted").alias("bulk_inserted")
    )
    joined_df = bulk_counts_df.join(
        _read_step_logs(warehouse, incremental_result).drop("step_order"),
        "target_table",
    )
    return joined_df.withColumnsRenamed(
        {"rows_inserted": "increment_inserted", "rows_updated": "increment_updated"}
    )


def load_single_target(
    spark: SparkSession, data_dir: str, target: str = "dim_stores"
) -> DataFrame:
    """Load only the target table and its dependencies, then rerun to show that the load is idempotent."""
    warehouse = Warehouse.scratch(spark)
    landing = Landing.from_folder(spark, data_dir)
    first_run_df, rerun_df = (
        _read_step_logs(warehouse, run_load(warehouse, landing, [target])).drop(
            "rows_updated"
        )
        for _ in range(2)
    )
    return first_run_df.join(
        rerun_df.withColumnRenamed("rows_inserted", "rerun_inserted"),
        ["step_order", "target_table"],
    )


def insert_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import prior customers and employees, initialize the warehouse twice, and count unknown members per table."""
    warehouse = Warehouse.scratch(spark)
    for name in ("prior_customers", "prior_employees"):
        adopt(warehouse, PRIOR_TABLES[name], read_input(spark, data_dir, name))
    for run_time in (BULK_RUN_TIME, INCREMENT_RUN_TIME):
        initialize_warehouse(warehouse, run_time)
    ids_df = union_all(
        warehouse.table(spec)
        .read()
        .select(F.lit(spec.name).alias("table_name"), F.col(spec.id_column).alias("id"))
        for spec in MEMBER_TABLES
    )
    return ids_df.groupBy("table_name").agg(
        F.count_if(F.col("id") == UNKNOWN_MEMBER_ID).alias("unknown_rows"),
        F.count("*").alias("total_rows"),
    )


def load_into_adopted_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the prior warehouse, load all landing data into it, and return the imported ids each fact row uses.

    Ids generated by this load are returned as null, and failed lookups as -1.
    """
    warehouse = Warehouse.scratch(spark)
    adopt_warehouse(
        warehouse, read_prior_warehouse(spark, data_dir), INCREMENT_RUN_TIME
    )
    max_prior_ids = {
        spec.id_column: warehouse.table(spec).state.max_id for spec in MEMBER_TABLES
    }
    prior_snapshot = warehouse[FACT_TABLE].pinned()
    run_load(
        warehouse,
        Landing.from_folder(spark, data_dir, with_feed=True),
        run_time=INCREMENT_RUN_TIME,
    )

    facts_by_adopted_flag = {
        True: prior_snapshot.read(),
        False: warehouse[FACT_TABLE].read(prior_snapshot.state.version),
    }
    fact_df = union_all(
        df.withColumn("was_adopted", F.lit(was_adopted))
        for was_adopted, df in facts_by_adopted_flag.items()
    )
    transactions_df = (
        warehouse["nf_transactions"].read().select("row_sig", "customer_id", "city_id")
    )
    customer_addresses_df = (
        warehouse["nf_customers"].read().select("customer_id", "address_id")
    )
    sales_df = join_all(
        fact_df.join(transactions_df, "row_sig", "left"),
        [JoinSpec(customer_addresses_df, ["customer_id"])],
        keys_like=transactions_df,
    )

    def nullify_new_ids(id_column: str) -> Column:
        member_id = F.coalesce(id_column, F.lit(UNKNOWN_MEMBER_ID))
        return F.when(member_id <= max_prior_ids[id_column], member_id).alias(id_column)

    id_columns = """customer_surr_id store_surr_id product_surr_id promotion_surr_id delivery_surr_id engagement_surr_id
        employee_surr_id customer_id city_id address_id"""
    return sales_df.select(
        "row_sig",
        "transaction_date",
        "total_sales",
        "was_adopted",
        *map(nullify_new_ids, id_columns.split()),
    )
