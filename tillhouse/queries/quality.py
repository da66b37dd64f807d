"""Data-quality and reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.channels import MEASURES
from tillhouse.model.tables import FACT_TABLE
from tillhouse.plans.adoption import adopt
from tillhouse.plans.dimensions import DIMENSION_BY_ENTITY
from tillhouse.plans.ingestion import FILE_REGISTRY_TABLE, build_clean
from tillhouse.plans.landing import Landing
from tillhouse.plans.load import run_load
from tillhouse.quality import (
    cases,
    columns,
    gate,
    keys,
    losses,
    reconciliation,
    stored,
    structure,
)
from tillhouse.queries.scenario import (
    AS_OF,
    INCREMENT_RUN_TIME,
    build_single_load_warehouse,
    build_incremental_warehouse,
)
from tillhouse.sources.folders import intermediate_cleanup_scope
from tillhouse.sources.inputs import (
    read_input,
    read_optional_input,
    read_prior_warehouse,
    read_raw,
)
from tillhouse.sources.warehouse import Warehouse


def dq_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank and unparseable values in every source column."""
    return columns.measure_column_completeness(read_raw(spark, data_dir))


def dq_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for negative measures, invalid week numbers, future dates and promotions that end before they start."""
    return columns.validate_value_rules(Landing.from_folder(spark, data_dir), AS_OF)


def dq_length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for strings and keys that exceed the length limits of their warehouse columns."""
    return columns.validate_length_limits(Landing.from_folder(spark, data_dir))


def dq_amount_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale lines whose total does not equal quantity times price minus discount."""
    sales_df = Landing.from_folder(spark, data_dir).sale_lines(
        "source_system", "transaction_id", *MEASURES
    )
    return columns.find_amount_mismatches(sales_df)


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the landing, mapping and fact layers for duplicate keys, and save the most frequent as examples."""
    warehouse = Warehouse.scratch(spark)
    with intermediate_cleanup_scope():
        summary_df, examples_df = keys.duplicate_keys(
            keys.get_first_load_keys(Landing.from_folder(spark, data_dir))
        )
        warehouse.keep("duplicate_key_examples", examples_df)
        return warehouse.keep("duplicate_keys", summary_df)


def dq_store_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stores, then check for duplicate join keys from mapping through address, city and state."""
    warehouse = build_single_load_warehouse(
        Landing.from_folder(spark, data_dir), ["nf_stores"]
    )
    summary_df, examples_df = keys.duplicate_keys(
        keys.get_store_join_keys(warehouse), examples=100
    )
    warehouse.keep("repeated_store_keys", examples_df)
    return summary_df


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned customer and employee foreign keys in the prior warehouse's transactions."""
    parent_tables = {
        name: read_input(spark, data_dir, f"prior_{name}s")
        for name in ("customer", "employee")
    }
    return keys.find_orphan_ids(
        read_input(spark, data_dir, "prior_transactions"), parent_tables
    )


def dq_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the prior fact table's orphaned and duplicate surrogate keys, with the sales they drop or double-count.

    Any returned row means NO_GO for the star schema.
    """
    tables = read_prior_warehouse(spark, data_dir)
    dimensions = {entity: tables[name] for entity, name in DIMENSION_BY_ENTITY.items()}
    return Warehouse.scratch(spark).keep(
        "star_key_findings",
        stored.find_invalid_foreign_keys(tables[FACT_TABLE], dimensions),
    )


def dq_employee_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees with invalid SCD Type 2 history in the prior warehouse."""
    return keys.find_invalid_histories(read_input(spark, data_dir, "prior_employees"))


def dq_cross_source_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product ids whose attributes conflict between the offline and online channels."""
    return keys.find_cross_source_conflicts(Landing.from_folder(spark, data_dir))


def dq_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between each pending extract's header and the declared columns."""
    return structure.detect_header_drift(read_input(spark, data_dir, "extract_lines"))


def dq_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four checks with severity levels on each landed batch and return the results with a go/no-go decision."""
    results_df = gate.run_quality_gate(
        Warehouse.scratch(spark), Landing.from_folder(spark, data_dir)
    )
    return results_df.select(
        "batch_id",
        "check_name",
        "severity",
        "checked_rows",
        "failed_rows",
        "status",
        "decision",
    )


def dq_full_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, run all smoke, unit, system, integration and acceptance checks, and save the results."""
    warehouse = Warehouse.scratch(spark)
    raw_by_channel = read_raw(spark, data_dir)
    build_clean(warehouse, raw_by_channel)
    landing = Landing.stored(
        warehouse, read_optional_input(spark, data_dir, "employee_feed")
    )
    run_load(warehouse, landing, run_time=INCREMENT_RUN_TIME)
    external_tables = {channel.raw_table: df for channel, df in raw_by_channel.items()}
    external_tables |= {
        name: read_input(spark, data_dir, name)
        for name in (FILE_REGISTRY_TABLE, "etl_batch_run", "etl_log")
    }
    return cases.run_suite(warehouse, AS_OF, external_tables)


def dq_unknown_member_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of fact rows that reference each dimension's unknown member after two loads."""
    warehouse = build_incremental_warehouse(
        Landing.from_folder(spark, data_dir, with_feed=True)
    )
    return reconciliation.count_unknown_member_usage(warehouse[FACT_TABLE].read())


def dq_source_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new sale lines and files per batch and channel to detect missing or imbalanced source data."""
    return reconciliation.compute_source_balance(
        Landing.from_folder(spark, data_dir),
        read_input(spark, data_dir, FILE_REGISTRY_TABLE),
    )


def dq_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the freshness of sales data and load activity against a one-day SLA."""
    batches_df, events_df = (
        read_input(spark, data_dir, name) for name in ("etl_batch_run", "etl_log")
    )
    return reconciliation.measure_freshness(
        Landing.from_folder(spark, data_dir), batches_df, events_df, AS_OF
    )


def quarantine_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that are not loaded as sale lines, and return them with the rejection reason."""
    quarantine_df = Warehouse.scratch(spark).keep(
        "dropped_rows", losses.dropped_rows(read_raw(spark, data_dir))
    )
    return quarantine_df.drop("file_path", "raw_values")


def find_suppressed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys that the incremental load skips because their natural key was already loaded."""
    return losses.suppressed_keys(Landing.from_folder(spark, data_dir))


def explain_unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return references that resolved to the unknown member after two loads, with the lookup key and cause."""
    landing = Landing.from_folder(spark, data_dir, with_feed=True)
    warehouse = build_incremental_warehouse(landing, ["nf_transactions"])
    losses.record_suppressed_keys(warehouse, landing.increment())
    return losses.diagnose_unknown_references(warehouse)


def reconcile_stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save sales that are missing, unexpected, duplicated, modified or miscalculated in the prior fact table."""
    tables = read_prior_warehouse(spark, data_dir)
    return Warehouse.scratch(spark).keep(
        "damaged_sales",
        stored.damaged_sales(tables["nf_transactions"], tables[FACT_TABLE]),
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts, quantities and sales from landing to fact after two loads, with losses per layer."""
    landing = Landing.from_folder(spark, data_dir, with_feed=True)
    return reconciliation.compute_layer_totals(
        reconciliation.get_transaction_layers(
            build_incremental_warehouse(landing), landing
        )
    )


def reconcile_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction ids dropped between landing and mapping, or between mapping and the fact table."""
    return reconciliation.find_ids_lost_by_incremental_load(
        Landing.from_folder(spark, data_dir)
    )


def reconcile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's landed row count with the sender's count, and save landed counts to the registry."""
    warehouse = Warehouse.scratch(spark)
    adopt(
        warehouse, FILE_REGISTRY_TABLE, read_input(spark, data_dir, FILE_REGISTRY_TABLE)
    )
    return reconciliation.reconcile_files(
        warehouse, Landing.from_folder(spark, data_dir)
    )
