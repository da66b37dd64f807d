"""Star schema dimensions: normalized entities flattened with their parent attributes, plus the date dimension."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    calendar_attributes,
    fiscal_attributes,
    timestamp_literal,
)
from tillhouse.functions.cleaning import coalesce_unknown
from tillhouse.model.changes import MERGE_ACTION_COLUMN, INSERTED, RowCounts
from tillhouse.operators.frames import named
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.merge import merge_scd1
from tillhouse.operators.numbering import with_offset_ids
from tillhouse.plans.normalized import NF_TABLE_BY_ENTITY
from tillhouse.plans.setup import with_unknown_member
from tillhouse.plans.steps import StepRun, build_merge_target, step
from tillhouse.sources.journal import AuditLog, utc_now
from tillhouse.sources.warehouse import Versions, Warehouse

DIMENSION_BY_ENTITY = {
    "delivery": "dim_deliveries",
    "store": "dim_stores",
    "promotion": "dim_promotions",
    "employee": "dim_employees_scd",
    "product": "dim_products",
    "customer": "dim_customers",
    "engagement": "dim_engagements",
}
_ADDRESS_TABLES = ("nf_addresses", "nf_cities", "nf_states")

# Default start month of the fiscal year, used unless the date dimension's metadata overrides it.
FISCAL_FIRST_MONTH = 4
_FISCAL_NOTE = "fiscal_first_month"


def with_address_hierarchy(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Join the address hierarchy from ``address_id``, adding the address, city and state keys and names."""
    for table, join_key, *columns in (
        ("nf_addresses", "address_id", "address_src_id", "zip_code", "city_id"),
        ("nf_cities", "city_id", "city_src_id", "city_name", "state_id"),
        ("nf_states", "state_id", "state_name"),
    ):
        rows = skew_safe_join(
            rows, warehouse[table].read().select(join_key, *columns), [join_key]
        )
    return rows


def _read_changed_members(run: StepRun, entity: str) -> DataFrame:
    """Read members written since the last run, using their normalized id as the dimension's source id."""
    members = run.unseen(NF_TABLE_BY_ENTITY[entity]).drop(
        "source_system", "source_table", "insert_dt", "update_dt"
    )
    return members.withColumnsRenamed(
        {f"{entity}_src_id": f"{entity}_key", f"{entity}_id": f"{entity}_src_id"}
    )


def _with_parent_name(run: StepRun, members: DataFrame, parent: str) -> DataFrame:
    parent_df = run.members(NF_TABLE_BY_ENTITY[parent]).select(
        f"{parent}_id", f"{parent}_name"
    )
    return skew_safe_join(members, parent_df, [f"{parent}_id"]).withColumn(
        parent, coalesce_unknown(f"{parent}_name")
    )


def _with_address(run: StepRun, members: DataFrame, owner: str) -> DataFrame:
    address_columns = {
        f"{owner}_zip_code": "zip_code",
        f"{owner}_city": "city_name",
        f"{owner}_state": "state_name",
    }
    return with_address_hierarchy(run.warehouse, members).withColumns(
        {name: coalesce_unknown(source) for name, source in address_columns.items()}
    )


@step(
    "dim_customers", "nf_customers", lookups=_ADDRESS_TABLES, numbering=with_offset_ids
)
def customers(run: StepRun) -> RowCounts:
    """Upsert customers with their zip code, city and state (SCD Type 1)."""
    return run.overwrite_members(
        _with_address(run, _read_changed_members(run, "customer"), "customer"),
        "customer_src_id",
    )


@step("dim_stores", "nf_stores", lookups=_ADDRESS_TABLES, numbering=with_offset_ids)
def load_stores(run: StepRun) -> RowCounts:
    """Insert new stores with their zip code, city and state."""
    members = _read_changed_members(run, "store").withColumnRenamed(
        "store_location_nk", "store_location"
    )
    return run.add_members(_with_address(run, members, "store"), "store_src_id")


@step(
    "dim_products",
    "nf_products",
    lookups=["nf_product_categories"],
    numbering=with_offset_ids,
)
def load_products(run: StepRun) -> RowCounts:
    """Upsert products with their category (SCD Type 1). A new natural id alone does not trigger an update."""
    source_df = _with_parent_name(
        run, _read_changed_members(run, "product"), "product_category"
    )
    return run.overwrite_members(source_df, "product_src_id")


@step(
    "dim_promotions",
    "nf_promotions",
    lookups=["nf_promotion_types"],
    numbering=with_offset_ids,
)
def load_promotions(run: StepRun) -> RowCounts:
    """Insert new promotions with their type."""
    source_df = _with_parent_name(
        run, _read_changed_members(run, "promotion"), "promotion_type"
    )
    return run.add_members(source_df, "promotion_src_id")


@step(
    "dim_deliveries",
    "nf_deliveries",
    lookups=["nf_shipping_partners"],
    numbering=with_offset_ids,
)
def load_deliveries(run: StepRun) -> RowCounts:
    """Insert new deliveries with their shipping partner."""
    source_df = _with_parent_name(
        run, _read_changed_members(run, "delivery"), "shipping_partner"
    )
    return run.add_members(source_df, "delivery_src_id")


@step("dim_engagements", "nf_engagements", numbering=with_offset_ids)
def load_engagements(run: StepRun) -> RowCounts:
    """Insert new engagements, defaulting null counts to 0."""
    source_df = _read_changed_members(run, "engagement").fillna(
        0, ["website_visits", "customer_support_calls"]
    )
    return run.add_members(source_df, "engagement_src_id")


@step("dim_employees_scd", "nf_employees_scd")
def load_employees(run: StepRun) -> RowCounts:
    """Upsert the SCD Type 2 history, one row per version. A version keeps its surrogate key when it is closed."""
    versions = run.unseen("nf_employees_scd").select(
        "employee_src_id",
        "start_dt",
        "is_active",
        "employee_id",
        "end_dt",
        "employee_position",
        "employee_salary",
        "employee_hire_date",
        F.col("employee_name_nk").alias("employee_name"),
    )
    return run.overwrite_members(versions, "employee_src_id", "start_dt")


def build_calendar(
    spark: SparkSession, first: date, last: date, first_month: int = FISCAL_FIRST_MONTH
) -> DataFrame:
    """Build one date dimension row per day from ``first`` to ``last``, inclusive."""
    offsets = spark.range(max((last - first).days + 1, 0), numPartitions=1)
    dates_df = offsets.select(
        F.date_add(F.lit(str(first)).cast("date"), F.col("id").cast("int")).alias("day")
    )
    return dates_df.select(
        *named(
            calendar_attributes(F.col("day"))
            | fiscal_attributes(F.col("day"), first_month)
        )
    )


def load_dates(
    warehouse: Warehouse,
    first: date,
    last: date,
    run_time: datetime,
    consumed: Versions | None = None,
) -> RowCounts:
    """Insert the dates in the given range that are missing from the date dimension."""
    table = warehouse["dim_dates"].pinned()
    dates_df = build_calendar(
        warehouse.spark,
        first,
        last,
        table.state.notes.get(_FISCAL_NOTE, FISCAL_FIRST_MONTH),
    )
    missing_df = dates_df.join(table.read(), "date_surr_id", "left_anti")
    inserts_df = missing_df.withColumns(
        {"insert_dt": timestamp_literal(run_time), MERGE_ACTION_COLUMN: F.lit(INSERTED)}
    )
    return table.append(
        with_unknown_member(table, inserts_df, run_time), consumed=consumed
    )


def set_fiscal_year(
    warehouse: Warehouse, first_month: int, run_time: datetime | None = None
) -> RowCounts:
    """Backfill fiscal year, fiscal quarter and season on existing dates. Later loads use the same start month."""
    if not 1 <= first_month <= 12:
        raise ValueError(f"There is no month {first_month}")
    table, run_time = (
        warehouse["dim_dates"].pinned({_FISCAL_NOTE: first_month}),
        run_time or utc_now(),
    )
    fiscal_columns = fiscal_attributes(F.col("full_date"), first_month)

    def merge() -> RowCounts:
        dates_df = table.members().withColumns(fiscal_columns)
        return table.merge(
            merge_scd1(
                build_merge_target(table, ["date_surr_id"]),
                dates_df,
                list(fiscal_columns),
                run_time,
            )
        )

    return AuditLog(warehouse).run("add_fiscal_calendar", "dim_dates", merge)


def extend_dates_for_sales(
    warehouse: Warehouse,
    sales: DataFrame,
    run_time: datetime,
    consumed: Versions | None = None,
) -> RowCounts:
    """Extend the date dimension to a contiguous range that covers the dates of the given sales."""
    existing_df = warehouse["dim_dates"].members().select("full_date")
    dates_df = sales.select(F.to_date("transaction_dt")).union(existing_df).toDF("day")
    first, last = dates_df.agg(F.min("day"), F.max("day")).first()
    return load_dates(
        warehouse, first or date.max, last or date.min, run_time, consumed
    )


@step("dim_dates", "nf_transactions")
def load_sale_dates(run: StepRun) -> RowCounts:
    """Load every date from the first sale to the last, including dates with no sales."""
    new_sales_df, consumed = run.target.unseen_in(run.warehouse["nf_transactions"])
    return extend_dates_for_sales(run.warehouse, new_sales_df, run.run_time, consumed)


STEPS = (
    customers,
    load_stores,
    load_products,
    load_promotions,
    load_deliveries,
    load_engagements,
    load_employees,
    load_sale_dates,
)
