"""Backfill the streaming jobs from stored tables.

Rows are written in several batches, and the job is restarted from its checkpoint for each one, just
as a scheduler would run it. Every row is delivered exactly once, unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.channels import INCREMENTAL, Channel
from tillhouse.operators.frames import union_all
from tillhouse.plans.ingestion import IngestionConfig
from tillhouse.plans.landing import is_increment
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import CHUNK_LINE_SEP, write_extracts
from tillhouse.sources.folders import temporary_folder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.employees import start_employee_history
from tillhouse.streaming.intake import start_file_ingestion


def _replay(
    batch_filters: Iterable[Column],
    write_batch: Callable[[Column], object],
    start_job: Callable[[], StreamingQuery],
) -> None:
    for batch_filter in batch_filters:
        write_batch(batch_filter)
        start_job().awaitTermination()


def _hash_bucket_filters(*columns: str) -> list[Column]:
    """Return filters that split rows into three roughly equal hash buckets, in no meaningful order."""
    row_hash = F.xxhash64(*columns)
    boundary = 2**63 // 3
    return [
        row_hash < -boundary,
        row_hash.between(-boundary, boundary),
        row_hash > boundary,
    ]


def replay_raw(
    warehouse: Warehouse,
    raw_dfs: Mapping[Channel, DataFrame],
    start_job: Callable[[Warehouse, Mapping[Channel, str]], StreamingQuery],
) -> None:
    """Replay raw rows through a sales stream in arrival order: bulk load, earlier increments, latest increment."""
    (latest_batch_id,) = (
        union_all(df.select("batch_id") for df in raw_dfs.values())
        .agg(F.max("batch_id"))
        .first()
    )
    is_latest = F.col("batch_id") == latest_batch_id
    with temporary_folder(warehouse.spark, "inbox") as temp_dir:
        inboxes = {channel: f"{temp_dir.path}/{channel.name}" for channel in raw_dfs}

        def write_batch(batch_filter: Column) -> None:
            writes = [
                partial(
                    df.filter(batch_filter).write.parquet, inboxes[channel], "append"
                )
                for channel, df in raw_dfs.items()
            ]
            run_concurrently(warehouse.spark, writes)

        batch_filters = [
            ~is_increment(),
            is_increment() & ~is_latest,
            is_increment() & is_latest,
        ]
        _replay(batch_filters, write_batch, partial(start_job, warehouse, inboxes))


def replay_extracts(warehouse: Warehouse, lines: DataFrame) -> None:
    """Replay archived extract lines through the file ingestion stream, keeping each file in one batch."""
    with temporary_folder(warehouse.spark, "drop") as temp_dir:
        config = IngestionConfig(temp_dir.path, INCREMENTAL, line_end=CHUNK_LINE_SEP)
        _replay(
            _hash_bucket_filters("file_path"),
            lambda batch_filter: write_extracts(
                lines.filter(batch_filter), temp_dir.path
            ),
            partial(start_file_ingestion, warehouse, config),
        )


def replay_employee_feed(warehouse: Warehouse, feed: DataFrame) -> None:
    """Replay an employee feed through the history stream, ignoring event-time order."""
    with temporary_folder(warehouse.spark, "inbox") as temp_dir:
        _replay(
            _hash_bucket_filters(*feed.columns),
            lambda batch_filter: feed.filter(batch_filter).write.parquet(
                temp_dir.path, "append"
            ),
            partial(start_employee_history, warehouse, temp_dir.path),
        )
