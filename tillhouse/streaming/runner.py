"""Start streaming queries whose checkpoints are stored alongside their output tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.tables import TABLES
from tillhouse.sources.warehouse import Warehouse


def read_table_stream(
    spark: SparkSession, input_folder: str, table_name: str
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the table's declared schema."""
    return (
        spark.readStream.schema(TABLES[table_name].ddl)
        .option("maxFileAge", "36500d")
        .parquet(input_folder)
    )


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query triggered at ``interval`` (e.g. '5 minutes'). If unset, process available data and stop."""
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
