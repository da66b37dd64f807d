"""Process one delivery from drop folder to star schema: overwrite the landing data, validate it, and load or reject it."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import or_zero
from tillhouse.model.changes import RowCounts
from tillhouse.plans.ingestion import (
    IngestionConfig,
    ingest,
    rollback_incomplete_ingestion,
)
from tillhouse.plans.landing import Landing
from tillhouse.plans.load import LoadResult, run_load
from tillhouse.plans.steps import LoadRules
from tillhouse.quality import gate
from tillhouse.quality.grading import GO, NO_GO, is_blocking
from tillhouse.quality.losses import record_suppressed_keys
from tillhouse.sources.journal import AuditLog
from tillhouse.sources.warehouse import Warehouse

# Metadata key on the quality gate results table for the landing versions that were last fully loaded or rejected.
_PROCESSED_LANDING_NOTE = "settled_landing"


@dataclass(frozen=True)
class DeliveryResult:
    """``files`` is the ingestion report with each file's ``repeated_rows``; ``load`` is None if no load ran."""

    files: DataFrame
    decision: str
    load: LoadResult | None


def process_delivery(
    warehouse: Warehouse,
    config: IngestionConfig,
    employee_feed: DataFrame | None = None,
    rules: LoadRules = LoadRules(refresh_late_months=True),
) -> DeliveryResult:
    """Overwrite the landing tables with the drop folder's new files, and load them unless they are a replay.

    Safe to rerun after a failure at any point: a delivery that was landed but not loaded is completed before
    it is overwritten. A rejected delivery stays in the landing tables for inspection until the next one arrives.
    """
    rollback_incomplete_ingestion(warehouse)
    if _is_pending(warehouse):
        _validate_and_load(warehouse, config, None, rules)
    files = ingest(warehouse, replace(config, replace=True))
    if not _is_pending(warehouse):
        empty_landing = Landing.stored(warehouse, employee_feed).transform(
            lambda df: df.limit(0)
        )
        load_result = (
            None
            if employee_feed is None
            else run_load(
                warehouse, empty_landing, run_time=config.run_time, rules=rules
            )
        )
        return DeliveryResult(
            files.withColumn("repeated_rows", F.lit(0).cast("bigint")), GO, load_result
        )

    decision, load_result = _validate_and_load(warehouse, config, employee_feed, rules)
    with_duplicate_counts = files.join(
        warehouse.kept(gate.DUPLICATES_PER_FILE), "file_path", "left"
    )
    report = with_duplicate_counts.select(
        *files.columns, or_zero("repeated_signature").alias("repeated_rows")
    )
    return DeliveryResult(report, decision, load_result)


def _is_pending(warehouse: Warehouse) -> bool:
    versions = Landing.stored(warehouse).versions
    return any(versions.values()) and versions != warehouse.table(
        gate.GATE_RESULTS
    ).state.notes.get(_PROCESSED_LANDING_NOTE)


def _validate_and_load(
    warehouse: Warehouse,
    config: IngestionConfig,
    employee_feed: DataFrame | None,
    rules: LoadRules,
) -> tuple[str, LoadResult | None]:
    landing = Landing.stored(warehouse, employee_feed)
    load_result = None

    def validate_delivery() -> RowCounts:
        gate_results = gate.run_quality_gate(warehouse, landing).join(
            landing.select("batch_id").distinct(), "batch_id", "left_semi"
        )
        result_count, rejected_count = gate_results.agg(
            F.count("*"), F.sum(F.when(is_blocking(), F.col("checked_rows")))
        ).first()
        return RowCounts(result_count, rejected=rejected_count or 0).noting(
            f"Decision: {NO_GO if rejected_count else GO}."
        )

    is_rejected = (
        AuditLog(warehouse)
        .run("grade_delivery", gate.GATE_RESULTS.name, validate_delivery)
        .rejected
        > 0
    )
    # After append-mode ingestions, the landing tables may hold valid batches alongside a rejected one.
    accepted_landing = (
        gate.exclude_rejected_batches(warehouse, landing) if is_rejected else landing
    )
    if not (is_rejected and accepted_landing.select("batch_id").isEmpty()):
        load_result = run_load(
            warehouse, accepted_landing, run_time=config.run_time, rules=rules
        )
        record_suppressed_keys(warehouse, accepted_landing)
    warehouse.table(gate.GATE_RESULTS).note({_PROCESSED_LANDING_NOTE: landing.versions})
    return NO_GO if is_rejected else GO, load_result
