"""Streaming jobs that deduplicate sales and maintain daily totals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.calendar import timestamp_literal
from tillhouse.functions.measures import sum_amount, or_zero
from tillhouse.model.changes import RowCounts
from tillhouse.model.channels import Channel
from tillhouse.operators.frames import union_all
from tillhouse.plans.landing import Landing
from tillhouse.plans.mapping import get_new_sale_lines, select_sale_rows
from tillhouse.sources.folders import intermediate_cleanup_scope
from tillhouse.sources.journal import utc_now
from tillhouse.sources.warehouse import Table, Versions, Warehouse
from tillhouse.streaming.runner import start, read_table_stream

InputFolders = Mapping[Channel, str]


def append_first_sightings(
    table: Table,
    downstream: Table,
    sale_rows: DataFrame,
    consumed: Versions | None = None,
) -> RowCounts:
    """Compact the data ``downstream`` has consumed, then append sale lines whose signatures are new to ``table``."""
    table = table.pinned()
    table.compact(downstream.state.consumed.get(table.spec.name, 0))
    with intermediate_cleanup_scope():
        new_lines = get_new_sale_lines(sale_rows, table).withColumn(
            "insert_dt", timestamp_literal(utc_now())
        )
        return table.append(new_lines, consumed=consumed)


def update_daily_sales(warehouse: Warehouse) -> None:
    """Add unprocessed sale lines to the ``daily_sales`` totals, with no cutoff for late data."""
    table = warehouse["daily_sales"].pinned()
    new_lines, consumed = table.unseen_in(warehouse["counted_sales"])
    additions = new_lines.withColumns(
        {"transaction_date": F.to_date("transaction_dt"), "line_count": F.lit(1)}
    )
    totals = (
        union_all([table.read(), additions.select(*table.spec.columns)])
        .groupBy("transaction_date", "source_system")
        .agg(
            F.sum("line_count").alias("line_count"),
            or_zero(F.sum("quantity")).alias("quantity"),
            sum_amount("total_sales").alias("total_sales"),
        )
    )
    table.replace(totals, consumed=consumed)


def _read_landing_stream(warehouse: Warehouse, inboxes: InputFolders) -> Landing:
    raw_streams = {
        channel: read_table_stream(warehouse.spark, inbox, channel.raw_table)
        for channel, inbox in inboxes.items()
    }
    return Landing.from_raw(raw_streams)


def start_deduplication(
    warehouse: Warehouse, inboxes: InputFolders, every: str | None = None
) -> StreamingQuery:
    """Carry raw rows from each channel's inbox into ``mapping_transactions``, each sale once."""
    target = warehouse["mapping_transactions"]
    downstream = warehouse["nf_transactions"]
    stream = select_sale_rows(target, _read_landing_stream(warehouse, inboxes))
    return start(
        warehouse,
        "deduplication",
        stream,
        lambda batch_df, _: append_first_sightings(target, downstream, batch_df),
        every,
    )


def start_daily_sales(
    warehouse: Warehouse, inboxes: InputFolders, every: str | None = None
) -> StreamingQuery:
    """Update ``daily_sales`` after each micro-batch. The narrow ``counted_sales`` table holds deduplication state."""
    counted_sales = warehouse["counted_sales"]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        append_first_sightings(counted_sales, warehouse["daily_sales"], batch_df)
        update_daily_sales(warehouse)

    stream = select_sale_rows(counted_sales, _read_landing_stream(warehouse, inboxes))
    return start(warehouse, "daily_sales", stream, process_batch, every)
