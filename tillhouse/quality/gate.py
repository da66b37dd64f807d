"""Batch quality gate: evaluate each landed batch, and exclude those that fail a critical check from the load."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import is_known
from tillhouse.functions.measures import violates_amount_formula, or_zero
from tillhouse.model.changes import MERGE_ACTION_COLUMN, DELETED, INSERTED
from tillhouse.model.tables import ID, TEXT, TableSpec
from tillhouse.operators.frames import explode_records, named, union_all
from tillhouse.operators.joins import JoinSpec, join_all, skew_safe_join
from tillhouse.plans.landing import Landing
from tillhouse.plans.mapping import read_matching_months
from tillhouse.quality.columns import promotion_ends_before_start
from tillhouse.quality.grading import (
    CRITICAL,
    GO,
    HIGH,
    MEDIUM,
    NO_GO,
    WARN_THRESHOLD,
    derive_check_status,
    is_blocking,
    is_within_tolerance,
)
from tillhouse.sources.warehouse import Table, Warehouse

GATE_RESULTS = TableSpec(
    "batch_gate_results",
    {
        "check_name": TEXT,
        "severity": TEXT,
        "checked_rows": ID,
        "failed_rows": ID,
        "status": TEXT,
        "decision": TEXT,
        "example_keys": "array<string>",
        "batch_id": ID,
    },
)
# The name under which the latest gate run saves the result of :func:`repeats_per_file`.
DUPLICATES_PER_FILE = "repeats_per_file"

SEVERITIES = {
    "repeated_signature": CRITICAL,
    "missing_transaction_id": HIGH,
    "amount_formula": HIGH,
    "promotion_window": MEDIUM,
}


def repeats_per_file(landing: Landing, target_table: Table) -> DataFrame:
    """Count, per batch and file, rows whose signature duplicates an earlier landed row or one loaded by another batch.

    A loaded row is not a duplicate of its own source row, so a batch's result is unchanged after it is loaded.
    Duplicates are pre-aggregated before the window, and only months present in landing are read from the target table.
    """
    sales_df = landing.sale_rows("month_key")
    signature_window = Window.partitionBy("row_sig")
    arrival_order = ["is_increment", "batch_id", "file_path"]
    loaded_df = read_matching_months(target_table, sales_df)
    loaded_signatures_df = loaded_df.select(
        "row_sig", F.col("batch_id").alias("loaded_from")
    )
    signature_counts_df = sales_df.groupBy("row_sig", *arrival_order).count()
    signature_counts_df = join_all(
        signature_counts_df,
        [
            JoinSpec(
                loaded_signatures_df, ["row_sig"], unique_rows=True, cut_from=loaded_df
            )
        ],
    )
    is_new = F.coalesce(
        F.bool_or(F.col("loaded_from") == F.col("batch_id")).over(signature_window),
        F.lit(True),
    )
    is_first = is_new & (
        F.row_number().over(signature_window.orderBy(*arrival_order)) == 1
    )
    duplicate_counts_df = signature_counts_df.withColumn(
        "repeated_signature", F.col("count") - is_first.cast("int")
    )
    return _aggregate_failures(
        duplicate_counts_df, ["batch_id", "file_path"], "row_sig", "repeated_signature"
    ).drop("checked_rows")


def evaluate_batches(
    landing: Landing,
    duplicate_counts_df: DataFrame,
    warn_threshold: Decimal = WARN_THRESHOLD,
) -> DataFrame:
    """Return one row per batch and check, with its status, the batch decision and the min and max failing keys."""
    rules = {
        "missing_transaction_id": ~is_known("transaction_id"),
        "amount_formula": violates_amount_formula(),
        "promotion_window": promotion_ends_before_start(),
    }
    violation_flags = {name: violation.cast("int") for name, violation in rules.items()}
    agg_funcs = {
        "repeated_signature": F.sum,
        "first_repeated_signature": F.min,
        "last_repeated_signature": F.max,
    }
    duplicate_counts_df = duplicate_counts_df.groupBy("batch_id").agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
    flagged_df = landing.select("batch_id", "transaction_id", *named(violation_flags))
    failures_df = _aggregate_failures(
        flagged_df, ["batch_id"], "transaction_id", *rules
    ).join(duplicate_counts_df, "batch_id", "left")
    checks = [
        {
            "check_name": name,
            "severity": severity,
            "checked_rows": F.col("checked_rows"),
            "failed_rows": or_zero(name),
            "example_keys": F.array_distinct(
                F.array_compact(F.array(f"first_{name}", f"last_{name}"))
            ),
        }
        for name, severity in SEVERITIES.items()
    ]
    failed_rows = F.col("failed_rows")
    return (
        failures_df.select("batch_id", explode_records(checks))
        .withColumn(
            "status",
            derive_check_status(
                failed_rows == 0,
                is_within_tolerance(failed_rows, F.col("checked_rows"), warn_threshold),
            ),
        )
        .withColumn(
            "decision",
            F.when(
                F.bool_or(is_blocking()).over(Window.partitionBy("batch_id")), NO_GO
            ).otherwise(GO),
        )
    )


def run_quality_gate(
    warehouse: Warehouse, landing: Landing, warn_threshold: Decimal = WARN_THRESHOLD
) -> DataFrame:
    """Evaluate the landed batches, replace their stored results, and return all stored results."""
    results_table = warehouse.table(GATE_RESULTS).pinned()
    duplicate_counts_df = warehouse.keep(
        DUPLICATES_PER_FILE,
        repeats_per_file(landing, warehouse["mapping_transactions"]),
    )
    stale_results_df = results_table.located().join(
        landing.select("batch_id").distinct(), "batch_id", "left_semi"
    )
    new_results_df = evaluate_batches(landing, duplicate_counts_df, warn_threshold)
    results_table.merge(
        union_all(
            [
                stale_results_df.withColumn(MERGE_ACTION_COLUMN, F.lit(DELETED)),
                new_results_df.withColumn(MERGE_ACTION_COLUMN, F.lit(INSERTED)),
            ]
        )
    )
    return results_table.read()


def get_rejected_batches(warehouse: Warehouse) -> DataFrame:
    """Return the ``batch_id`` of every batch marked NO_GO."""
    return (
        warehouse.table(GATE_RESULTS)
        .read()
        .filter(F.col("decision") == NO_GO)
        .select("batch_id")
        .distinct()
    )


def exclude_rejected_batches(warehouse: Warehouse, landing: Landing) -> Landing:
    """Return the landing data without the batches marked NO_GO, for use as the input to a load."""
    rejected_df = get_rejected_batches(warehouse)
    if rejected_df.join(
        landing.select("batch_id").distinct(), "batch_id", "left_semi"
    ).isEmpty():
        # The load can only mark the landing data as fully read if it is unfiltered.
        return landing
    return landing.transform(
        lambda df: skew_safe_join(df, rejected_df, ["batch_id"], "left_anti")
    )


def _aggregate_failures(
    df: DataFrame, group_columns: list[str], key_column: str, *check_names: str
) -> DataFrame:
    """Sum each check's failures per group, and record the min and max failing keys."""
    aggregations = {"checked_rows": F.count("*")}
    for name in check_names:
        failing_key = F.when(F.col(name) > 0, F.col(key_column))
        aggregations |= {
            name: F.sum(name),
            f"first_{name}": F.min(failing_key),
            f"last_{name}": F.max(failing_key),
        }
    return df.groupBy(group_columns).agg(*named(aggregations))
