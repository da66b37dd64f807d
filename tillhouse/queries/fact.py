"""Jobs that load, rebuild and apply retention to the monthly fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_amount, or_zero
from tillhouse.model.markers import UNKNOWN_MEMBER_ID
from tillhouse.model.tables import FACT_TABLE
from tillhouse.operators.frames import union_all
from tillhouse.plans.fact import rebuild_month, roll_window
from tillhouse.plans.landing import Landing
from tillhouse.plans.load import run_load
from tillhouse.plans.normalized import SCD2_TRACKED_COLUMNS
from tillhouse.plans.steps import LoadRules
from tillhouse.queries.scenario import (
    BULK_RUN_TIME,
    INCREMENT_RUN_TIME,
    build_single_load_warehouse,
    build_incremental_warehouse,
    load_no,
)
from tillhouse.reporting.star import WarehouseStarSchema
from tillhouse.sources.warehouse import Warehouse


def _compare_fact_snapshots(
    before_df: DataFrame, after_df: DataFrame, *group_columns: str
) -> DataFrame:
    """Compare row counts and sales totals per group between two fact table snapshots."""
    snapshots_df = union_all(
        [
            before_df.withColumn("is_after", F.lit(False)),
            after_df.withColumn("is_after", F.lit(True)),
        ]
    )
    is_after = F.col("is_after")
    return snapshots_df.groupBy(*group_columns).agg(
        F.count_if(~is_after).alias("rows_before"),
        F.count_if(is_after).alias("rows_after"),
        sum_amount(F.when(~is_after, F.col("total_sales"))).alias("sales_before"),
        sum_amount(F.when(is_after, F.col("total_sales"))).alias("sales_after"),
        or_zero(F.sum(F.when(is_after, F.col("quantity")))).alias("quantity"),
        (F.max("insert_dt") > F.min("insert_dt")).alias("was_rewritten"),
    )


def load_fact_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with their dimension keys after two loads. The second load only appends new months."""
    warehouse = build_incremental_warehouse(
        Landing.from_folder(spark, data_dir, with_feed=True)
    )
    columns = """row_sig source_system transaction_src_id transaction_date transaction_date_sk month_key quantity
        unit_price discount_applied total_sales payment_method customer_key product_key promotion_key delivery_key
        engagement_key store_key""".split()
    sales_df = WarehouseStarSchema(warehouse).sales(
        *columns, "employee_src_id", "employee_surr_id", "start_dt", "insert_dt"
    )
    return sales_df.select(
        *columns,
        F.col("employee_src_id").alias("employee_key"),
        F.when(F.col("employee_surr_id") != UNKNOWN_MEMBER_ID, F.col("start_dt")).alias(
            "employee_start_dt"
        ),
        load_no(),
    )


def load_fact_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table with a point-in-time join to the employee version in effect at each sale."""
    landing = Landing.from_folder(spark, data_dir, with_feed=True)
    star = WarehouseStarSchema(
        build_single_load_warehouse(landing, rules=LoadRules(sellers_as_of=True))
    )
    fact_columns = ["row_sig", "source_system", "transaction_dt", "total_sales"]
    version_aliases = {
        "start_dt": "employee_start_dt",
        **{name: name for name in SCD2_TRACKED_COLUMNS},
    }
    return star.sales(
        *fact_columns, "employee_src_id", *version_aliases, "employee_surr_id"
    ).select(
        *fact_columns,
        F.col("employee_src_id").alias("employee_key"),
        *(
            F.when(F.col("employee_surr_id") != UNKNOWN_MEMBER_ID, F.col(name)).alias(
                alias
            )
            for name, alias in version_aliases.items()
        ),
        "employee_surr_id",
    )


def load_fact_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 11
) -> DataFrame:
    """Rebuild one month after two loads to backfill late-arriving sales, and compare all months before and after."""
    warehouse = build_incremental_warehouse(
        Landing.from_folder(spark, data_dir, with_feed=True)
    )
    before_df = warehouse[FACT_TABLE].read()
    rebuild_month(warehouse, year, month)
    return _compare_fact_snapshots(
        before_df, warehouse[FACT_TABLE].read(), "month_key", "source_system"
    ).select(
        "month_key",
        "source_system",
        "rows_before",
        "rows_after",
        "quantity",
        F.col("sales_after").alias("total_sales"),
    )


def refresh_fact_late_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load that rebuilds every affected month, and report the action taken per month."""
    warehouse = Warehouse.scratch(spark)
    landing = Landing.from_folder(spark, data_dir, with_feed=True)
    run_load(warehouse, landing.bulk(), run_time=BULK_RUN_TIME)
    before_df = warehouse[FACT_TABLE].read()
    run_load(
        warehouse,
        landing.increment(),
        run_time=INCREMENT_RUN_TIME,
        rules=LoadRules(refresh_late_months=True),
    )
    action = (
        F.when(F.col("rows_before") == 0, "added")
        .when(F.col("was_rewritten"), "reloaded")
        .otherwise("kept")
    )
    return _compare_fact_snapshots(
        before_df, warehouse[FACT_TABLE].read(), "month_key"
    ).select(
        "month_key",
        action.alias("month_action"),
        "rows_before",
        "rows_after",
        "sales_before",
        "sales_after",
    )


def roll_fact_window(
    spark: SparkSession,
    data_dir: str,
    current_month: int = 202501,
    window_months: int = 12,
) -> DataFrame:
    """Apply a rolling retention window to a fully loaded fact table, and report each month as kept or dropped."""
    warehouse = build_single_load_warehouse(
        Landing.from_folder(spark, data_dir, with_feed=True)
    )
    before_df = warehouse[FACT_TABLE].read()
    roll_window(warehouse, current_month, window_months)
    action = F.when(F.col("rows_after") == 0, "dropped").otherwise("kept")
    return _compare_fact_snapshots(
        before_df, warehouse[FACT_TABLE].read(), "month_key"
    ).select(
        "month_key",
        action.alias("month_action"),
        "rows_before",
        "rows_after",
        "sales_after",
    )
