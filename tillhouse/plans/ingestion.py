"""Ingest CSV extracts from a drop folder into the raw and clean landing tables, exactly once per file."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import timestamp_literal
from tillhouse.functions.measures import sum_amount, or_zero
from tillhouse.model.changes import RowCounts
from tillhouse.model.channels import BULK, CHANNELS, Channel
from tillhouse.model.tables import LANDING_SPECS
from tillhouse.operators.frames import union_all
from tillhouse.operators.merge import merge_scd1
from tillhouse.plans.landing import Landing, standardize
from tillhouse.plans.load import LoadResult, run_load
from tillhouse.plans.steps import LoadRules, build_merge_target
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import (
    is_record,
    list_extracts,
    add_line_numbers,
    parse_records,
    read_lines,
)
from tillhouse.sources.folders import intermediate_cleanup_scope, materialize
from tillhouse.sources.journal import Batch, AuditLog, utc_now
from tillhouse.sources.warehouse import Table, Versions, Warehouse

FILE_REGISTRY_TABLE = "etl_file_registry"
IN_PROGRESS = "IN_PROGRESS"
DONE = "DONE"
FAILED = "FAILED"
SKIPPED = "SKIPPED"

_FILE_KEY = ["source_system", "file_name"]
# Registry metadata key for an in-progress ingestion's label and the landing table versions before it started.
_UNCOMMITTED_INGESTION_NOTE = "unconfirmed_ingestion"
_HIDDEN_FILE_MESSAGE = "Spark cannot read a file or folder whose name begins with '_' or '.'; deliver it under another name."


@dataclass(frozen=True)
class IngestionConfig:
    """Source folder and load options for an ingestion.

    ``replace`` overwrites the raw table instead of appending to it. ``line_end`` sets the line
    separator; by default LF, CRLF and CR are all accepted.
    """

    drop_folder: str
    load_type: str = BULK
    replace: bool = False
    line_end: str | None = None
    run_time: datetime = field(default_factory=utc_now)


def write_raw_table(
    warehouse: Warehouse,
    channel: Channel,
    lines: DataFrame,
    intake: IngestionConfig,
    batch_id: int,
    label: str | None = None,
) -> RowCounts:
    """Write a channel's records to its raw table with lineage columns, and quarantine malformed records.

    A table that already has rows committed under ``label`` is skipped.
    """
    load_ts = timestamp_literal(intake.run_time)
    lineage = {
        "batch_id": F.lit(batch_id),
        "load_type": F.lit(intake.load_type),
        "insert_dt": load_ts,
        "load_dts": load_ts,
    }
    malformed_df = lines.filter(
        (F.col("source_name") == channel.name) & is_record() & ~F.col("well_formed")
    )

    def write(table_name: str, df: DataFrame) -> int:
        table = warehouse[table_name]
        if label in table.state.labels:
            return 0
        return (table.replace if intake.replace else table.append)(
            df.withColumns(lineage), label=label
        ).inserted

    loaded_count, rejected_count = run_concurrently(
        warehouse.spark,
        [
            partial(write, channel.raw_table, parse_records(lines, channel)),
            partial(write, channel.malformed_table, malformed_df),
        ],
    )
    return RowCounts(inserted=loaded_count, rejected=rejected_count)


def load_raw(
    warehouse: Warehouse,
    intake: IngestionConfig,
    channels: Sequence[Channel] = CHANNELS,
) -> None:
    """Load every extract for the given channels as raw text, bypassing the file registry.

    A hidden extract raises an error, since there is no file report to record the failure in.
    """
    with AuditLog(warehouse).batch("load_raw") as batch, intermediate_cleanup_scope():
        files_df = list_extracts(warehouse.spark, intake.drop_folder)
        files_df = materialize(
            files_df.filter(
                F.col("source_name").isin([channel.name for channel in channels])
            )
        )
        batch.file_count, hidden_path = files_df.agg(
            F.count("*"), F.expr("min(file_path) FILTER (WHERE is_hidden)")
        ).first()
        if hidden_path:
            raise ValueError(f"{hidden_path}: {_HIDDEN_FILE_MESSAGE}")
        _land_channels(warehouse, batch, files_df, channels, intake)


def build_clean(warehouse: Warehouse, raw: Mapping[Channel, DataFrame]) -> None:
    """Standardize the given raw rows and overwrite each channel's clean table with them."""

    def rebuild(channel: Channel) -> RowCounts:
        consumed = {channel.raw_table: warehouse[channel.raw_table].state.version}
        return warehouse[channel.clean_table].replace(
            standardize(raw[channel], channel), consumed=consumed
        )

    with AuditLog(warehouse).batch("build_clean") as batch:
        _clean_channels(warehouse, batch, raw, rebuild)


def update_clean_table(
    warehouse: Warehouse, channel: Channel, label: str | None = None
) -> RowCounts:
    """Update a clean table incrementally from its raw table, or fully refresh it if raw rows were overwritten."""
    clean_table = warehouse[channel.clean_table].pinned()
    raw_table = warehouse[channel.raw_table].pinned()
    new_df, consumed = clean_table.unseen_in(raw_table)
    if clean_table.state.consumed.get(channel.raw_table, 0) < raw_table.state.rewritten:
        return clean_table.replace(
            standardize(raw_table.read(), channel), label=label, consumed=consumed
        )
    return clean_table.append(
        standardize(new_df, channel), label=label, consumed=consumed
    )


def ingest(
    warehouse: Warehouse, intake: IngestionConfig, *, reload: bool = False
) -> DataFrame:
    """Ingest pending extracts for both channels, update the clean tables, and return a per-file report.

    A file is skipped if its name is registered as DONE (unless ``reload`` is set), or if the same name
    also appears under a path that sorts earlier. Files hidden from Spark are marked FAILED. Landed rows
    are committed only once the registry confirms them. Otherwise the landing tables are rolled back,
    immediately on failure or on the next run if the process was killed, so no rows are duplicated or lost.
    """
    with AuditLog(warehouse).batch(
        "master_ingestion_load"
    ) as batch, intermediate_cleanup_scope():
        rollback_incomplete_ingestion(warehouse)
        before = {
            spec.name: warehouse.table(spec).state.version for spec in LANDING_SPECS
        }
        files_df = materialize(
            _mark_files_to_ingest(
                warehouse, list_extracts(warehouse.spark, intake.drop_folder), reload
            )
        )
        is_accepted = F.expr("is_taken AND NOT is_hidden")
        is_rejected = F.expr("is_taken AND is_hidden")
        batch.file_count, rejected_count = files_df.agg(
            F.count_if(is_accepted), F.count_if(is_rejected)
        ).first()
        if rejected_count:
            _update_file_registry(
                warehouse[FILE_REGISTRY_TABLE].pinned(),
                batch,
                intake,
                files_df.filter(is_rejected),
                FAILED,
                _HIDDEN_FILE_MESSAGE,
            )
        if batch.file_count:
            _ingest_batch(
                warehouse, batch, files_df.filter(is_accepted), intake, before
            )
        elif stale_channels := [
            channel for channel in CHANNELS if _is_stale(warehouse, channel)
        ]:
            _clean_channels(
                warehouse, batch, stale_channels, partial(update_clean_table, warehouse)
            )
        return warehouse.keep(
            "ingestion_report",
            _build_file_report(warehouse, files_df, batch.batch_id, before),
        )


def ingest_and_load(
    warehouse: Warehouse,
    intake: IngestionConfig,
    employee_feed: DataFrame | None = None,
    rules: LoadRules = LoadRules(),
) -> LoadResult:
    """Ingest the files in a drop folder and load them into the star schema."""
    ingest(warehouse, intake)
    return run_load(
        warehouse,
        Landing.stored(warehouse, employee_feed),
        run_time=intake.run_time,
        rules=rules,
    )


def rollback_incomplete_ingestion(warehouse: Warehouse) -> None:
    """Roll back the landing tables to their state before an incomplete ingestion."""
    if uncommitted := warehouse[FILE_REGISTRY_TABLE].state.notes.get(
        _UNCOMMITTED_INGESTION_NOTE
    ):
        for name, version in uncommitted["before"].items():
            warehouse[name].withdraw([uncommitted["label"]], version)
        warehouse[FILE_REGISTRY_TABLE].note({_UNCOMMITTED_INGESTION_NOTE: None})


def _ingest_batch(
    warehouse: Warehouse,
    batch: Batch,
    files_df: DataFrame,
    intake: IngestionConfig,
    before: Versions,
) -> None:
    label = f"ingestion-{batch.batch_id}"
    registry = warehouse[FILE_REGISTRY_TABLE]
    _update_file_registry(
        registry.pinned(
            {_UNCOMMITTED_INGESTION_NOTE: {"label": label, "before": before}}
        ),
        batch,
        intake,
        files_df,
        IN_PROGRESS,
    )
    try:
        _land_channels(warehouse, batch, files_df, CHANNELS, intake, label)
        _clean_channels(
            warehouse,
            batch,
            CHANNELS,
            partial(update_clean_table, warehouse, label=label),
        )
        file_stats_df = files_df.join(
            _record_counts(warehouse, before), "file_path", "left"
        )
        _update_file_registry(
            registry.pinned({_UNCOMMITTED_INGESTION_NOTE: None}),
            batch,
            intake,
            file_stats_df,
            DONE,
        )
    except Exception as error:
        rollback_incomplete_ingestion(warehouse)
        _update_file_registry(
            registry.pinned(), batch, intake, files_df, FAILED, str(error)
        )
        raise


def _land_channels(
    warehouse: Warehouse,
    batch: Batch,
    files_df: DataFrame,
    channels: Sequence[Channel],
    intake: IngestionConfig,
    label: str | None = None,
) -> None:
    def load_channel(channel: Channel) -> RowCounts:
        lines = read_lines(files_df, intake.drop_folder, channel, intake.line_end)
        return write_raw_table(
            warehouse, channel, add_line_numbers(lines), intake, batch.batch_id, label
        )

    def run_audited_step(channel: Channel) -> RowCounts:
        return batch.step(
            10,
            f"load_raw_{channel.name}",
            channel.raw_table,
            partial(load_channel, channel),
        )

    totals = sum(
        run_concurrently(
            warehouse.spark,
            [partial(run_audited_step, channel) for channel in channels],
        ),
        RowCounts(),
    )
    batch.rows_read = totals.inserted + totals.rejected
    batch.rows_loaded = totals.inserted


def _clean_channels(
    warehouse: Warehouse,
    batch: Batch,
    channels: Iterable[Channel],
    build: Callable[[Channel], RowCounts],
) -> None:
    def run_audited_step(channel: Channel) -> RowCounts:
        return batch.step(
            20,
            f"build_clean_{channel.name}",
            channel.clean_table,
            partial(build, channel),
        )

    run_concurrently(
        warehouse.spark, [partial(run_audited_step, channel) for channel in channels]
    )


def _is_stale(warehouse: Warehouse, channel: Channel) -> bool:
    """Return whether the raw table has changed (e.g. through a rollback) since the clean table was built."""
    consumed_version = warehouse[channel.clean_table].state.consumed.get(
        channel.raw_table, 0
    )
    return consumed_version != warehouse[channel.raw_table].state.version


def _mark_files_to_ingest(
    warehouse: Warehouse, files_df: DataFrame, reload: bool
) -> DataFrame:
    """Flag the files to ingest in ``is_taken``. A readable file takes precedence over a hidden one of the same name."""
    files_df = files_df.withColumn("source_system", F.col("source_name"))
    sort_key = F.struct("is_hidden", "file_path")
    preferred_df = files_df.groupBy("file_name").agg(F.min(sort_key).alias("first"))
    processed_df = (
        warehouse[FILE_REGISTRY_TABLE]
        .read()
        .filter(F.col("status") == DONE)
        .select(*_FILE_KEY, "status")
        .distinct()
    )
    candidates_df = files_df.join(preferred_df, "file_name").join(
        processed_df, _FILE_KEY, "left"
    )
    should_ingest = (sort_key == F.col("first")) & (
        F.lit(reload) | F.col("status").isNull()
    )
    return candidates_df.withColumn("is_taken", should_ingest).drop("first", "status")


def _record_counts(warehouse: Warehouse, before: Versions) -> DataFrame:
    """Count the records read (including malformed ones) and loaded per file since the given table versions."""
    records_df = union_all(
        warehouse[table]
        .read(before[table])
        .select("file_path", F.lit(is_loaded).alias("is_loaded"))
        for channel in CHANNELS
        for table, is_loaded in (
            (channel.raw_table, True),
            (channel.malformed_table, False),
        )
    )
    per_file = records_df.groupBy("file_path")
    return per_file.agg(
        F.count("*").alias("rows_read"), F.count_if("is_loaded").alias("rows_loaded")
    )


def _update_file_registry(
    registry: Table,
    batch: Batch,
    intake: IngestionConfig,
    files_df: DataFrame,
    status: str,
    error: str | None = None,
) -> None:
    """Upsert the files' status into the registry, in the same commit as the metadata it was pinned with."""
    counts = {
        name: or_zero(name) if status == DONE else F.lit(0)
        for name in ("rows_read", "rows_loaded")
    }
    status_columns = {
        "status": F.lit(status),
        "batch_id": F.lit(batch.batch_id).cast("bigint"),
        **{name: count.cast("bigint") for name, count in counts.items()},
        "processed_ts": F.when(
            F.lit(status != IN_PROGRESS), timestamp_literal(utc_now())
        ),
        "error_message": F.lit(error).cast("string"),
    }
    arrival_columns = {
        "arrival_ts": timestamp_literal(intake.run_time),
        "file_period": F.lit(None),
        "file_hash": F.lit(None),
    }
    updates_df = files_df.withColumns(status_columns | arrival_columns)
    target = build_merge_target(registry, _FILE_KEY)
    registry.merge(
        merge_scd1(target, updates_df, ["file_path", *status_columns], intake.run_time)
    )


def _build_file_report(
    warehouse: Warehouse, files_df: DataFrame, batch_id: int, before: Versions
) -> DataFrame:
    """Report each input file's status and row counts from the registry and its sales total from the clean tables."""
    registry_df = (
        warehouse[FILE_REGISTRY_TABLE]
        .read()
        .select(*_FILE_KEY, "status", "rows_read", "rows_loaded")
        .distinct()
    )
    landed = Landing.stored(warehouse).after(before)
    landed = landed.select(
        "file_path", "total_sales", where=F.col("batch_id") == batch_id
    )
    sales_df = landed.groupBy("file_path").agg(sum_amount("total_sales").alias("sales"))
    file_status_df = files_df.join(
        registry_df.withColumn("is_taken", F.lit(True)),
        [*_FILE_KEY, "is_taken"],
        "left",
    )
    report_df = file_status_df.join(sales_df, "file_path", "left")
    return report_df.select(
        "file_path",
        "source_name",
        "file_name",
        F.coalesce("status", F.lit(SKIPPED)).alias("status"),
        or_zero("rows_read").alias("rows_read"),
        or_zero("rows_loaded").alias("rows_loaded"),
        or_zero(F.col("rows_read") - F.col("rows_loaded")).alias("rows_rejected"),
        or_zero("sales").alias("total_sales"),
    )
