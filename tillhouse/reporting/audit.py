"""Views over the audit tables, sourced from either the audit log or a prior warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import seconds_between
from tillhouse.functions.cleaning import coalesce_unknown
from tillhouse.functions.measures import or_zero
from tillhouse.operators.running import min_after, with_running_aggregates
from tillhouse.sources.journal import FAILED, SUCCESS


def get_latest_runs(events: DataFrame) -> DataFrame:
    """Return the latest event for each procedure and table, with event and failure counts."""
    latest_event = F.max(
        F.struct("log_ts", "log_id", "status", "rows_affected", "log_message")
    )
    grouped = events.groupBy(
        "procedure_name", coalesce_unknown("table_name").alias("table_name")
    ).agg(
        latest_event.alias("latest"),
        F.count("*").alias("event_count"),
        F.count_if(F.col("status") == FAILED).alias("failed_count"),
    )
    event_columns = (
        f"latest.{name}"
        for name in ("log_id", "log_ts", "status", "rows_affected", "log_message")
    )
    return grouped.select(
        "procedure_name", "table_name", *event_columns, "event_count", "failed_count"
    )


def summarize_batches(
    batches: DataFrame, steps: DataFrame, files: DataFrame, events: DataFrame
) -> DataFrame:
    """Return step, file and error totals for each batch, pre-aggregated to avoid join fan-out."""
    aggregates = [
        steps.groupBy("batch_id").agg(
            F.count("*").alias("step_count"),
            F.count_if(F.col("status") == FAILED).alias("failed_steps"),
            *(
                F.sum(name).alias(name)
                for name in ("rows_inserted", "rows_updated", "rows_rejected")
            ),
        ),
        files.groupBy("batch_id").agg(
            F.count("*").alias("registered_files"),
            F.sum("rows_read").alias("rows_read"),
        ),
        events.filter(F.col("log_type") == "ERROR")
        .groupBy("batch_id")
        .agg(F.count("*").alias("error_events")),
    ]
    summary = batches.select(
        "batch_id",
        "job_name",
        "status",
        seconds_between("start_ts", "end_ts").alias("duration_seconds"),
    )
    for aggregate in aggregates:
        summary = summary.join(aggregate, "batch_id", "left").fillna(
            0, aggregate.columns[1:]
        )
    return summary


def find_restart_points(batches: DataFrame, steps: DataFrame) -> DataFrame:
    """For each failed or abandoned run, find its first unsuccessful step and the job's next successful run."""
    succeeded = F.col("status") == SUCCESS
    sortable_step = F.struct(
        F.isnull("step_order").alias("unordered"),
        "step_order",
        "step_run_id",
        "step_name",
        "error_message",
    )
    step_progress = steps.groupBy("batch_id").agg(
        F.count_if(succeeded).alias("finished_steps"),
        F.min(F.when(~succeeded, sortable_step)).alias("stop"),
    )
    runs = batches.select("batch_id", "job_name", "status", "start_ts")
    next_success = min_after(F.when(succeeded, F.struct("start_ts", "batch_id")))
    unfinished_runs = with_running_aggregates(
        runs, ["job_name"], "start_ts", recovery=next_success
    ).filter(~succeeded)
    return unfinished_runs.join(step_progress, "batch_id", "left").select(
        "batch_id",
        "job_name",
        "status",
        or_zero("finished_steps").alias("finished_steps"),
        F.col("stop.step_name").alias("stopped_step_name"),
        F.col("stop.step_order").alias("stopped_step_order"),
        F.col("stop.error_message").alias("step_error"),
        F.col("recovery.batch_id").alias("recovered_batch_id"),
        F.col("recovery.start_ts").alias("recovered_start_ts"),
    )


def estimate_step_durations(steps: DataFrame) -> DataFrame:
    """Return the maximum and approximate p50 and p95 durations of each step's successful runs."""
    duration_seconds = seconds_between("start_ts", "end_ts")
    quantiles = F.percentile_approx(duration_seconds, [0.5, 0.95], 1000)
    return (
        steps.filter(
            (F.col("status") == SUCCESS) & (F.col("end_ts") >= F.col("start_ts"))
        )
        .groupBy("step_name")
        .agg(
            F.count("*").alias("run_count"),
            F.max(duration_seconds).alias("max_seconds"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p95_seconds"),
        )
    )
