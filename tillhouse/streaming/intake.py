"""Watch the drop folder and ingest each new extract once into the raw, clean and transaction mapping tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.changes import RowCounts
from tillhouse.model.channels import CHANNELS, Channel
from tillhouse.plans.ingestion import (
    IngestionConfig,
    write_raw_table,
    update_clean_table,
)
from tillhouse.plans.landing import Landing
from tillhouse.plans.mapping import select_sale_rows
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import add_line_numbers, stream_lines
from tillhouse.sources.folders import intermediate_cleanup_scope
from tillhouse.sources.journal import AuditLog, utc_now
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start
from tillhouse.streaming.sales import append_first_sightings


def start_file_ingestion(
    warehouse: Warehouse,
    intake: IngestionConfig,
    every: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start the ingestion stream. New files are identified by its checkpoint, not by the file registry."""
    lines = stream_lines(
        warehouse.spark, intake.drop_folder, intake.line_end, max_files
    )
    return start(
        warehouse,
        "file_intake",
        lines,
        partial(ingest_micro_batch, warehouse, intake),
        every,
    )


def ingest_micro_batch(
    warehouse: Warehouse, intake: IngestionConfig, lines: DataFrame, epoch: int
) -> None:
    """Load one micro-batch into the raw, clean and transaction mapping tables.

    Raw writes are labelled with the epoch and downstream tables track the versions they have consumed,
    so retrying a micro-batch after a crash only performs the missing writes.
    """
    intake = replace(intake, replace=False, run_time=utc_now())
    with AuditLog(warehouse).batch(
        "stream_file_intake", "STREAM"
    ) as batch, intermediate_cleanup_scope():
        numbered_lines = add_line_numbers(lines)

        def ingest_channel(channel: Channel) -> None:
            load_raw = partial(
                write_raw_table,
                warehouse,
                channel,
                numbered_lines,
                intake,
                batch.batch_id,
                f"epoch-{epoch}",
            )
            batch.step(10, f"load_raw_{channel.name}", channel.raw_table, load_raw)
            load_clean = partial(update_clean_table, warehouse, channel)
            batch.step(
                20, f"extend_clean_{channel.name}", channel.clean_table, load_clean
            )

        run_concurrently(
            warehouse.spark, [partial(ingest_channel, channel) for channel in CHANNELS]
        )
        batch.step(
            30,
            "load_mapping_transactions",
            "mapping_transactions",
            partial(_extend_mapping, warehouse),
        )


def _extend_mapping(warehouse: Warehouse) -> RowCounts:
    table = warehouse["mapping_transactions"]
    landing = Landing.stored(warehouse)
    rows = select_sale_rows(table, landing.after(table.state.consumed))
    return append_first_sightings(
        table, warehouse["nf_transactions"], rows, landing.versions
    )
