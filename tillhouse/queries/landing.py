"""Ingestion jobs for the landing layer."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.channels import MEASURES, OFFLINE, ONLINE, Channel
from tillhouse.plans.adoption import adopt
from tillhouse.plans.ingestion import (
    FILE_REGISTRY_TABLE,
    IngestionConfig,
    build_clean,
    ingest,
    ingest_and_load,
    load_raw,
)
from tillhouse.reporting.star import WarehouseStarSchema
from tillhouse.sources.extracts import CHUNK_LINE_SEP, write_extracts
from tillhouse.sources.folders import temporary_folder
from tillhouse.sources.inputs import read_input
from tillhouse.sources.warehouse import Warehouse


@contextmanager
def _restored_drop_folder(
    spark: SparkSession, data_dir: str
) -> Iterator[IngestionConfig]:
    """Restore the archived ``extract_lines`` as CSV files in a temporary drop folder and yield its config."""
    with temporary_folder(spark, "drop") as drop_folder:
        write_extracts(read_input(spark, data_dir, "extract_lines"), drop_folder.path)
        yield IngestionConfig(drop_folder.path, line_end=CHUNK_LINE_SEP)


def _create_warehouse_with_registry(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    adopt(
        warehouse, FILE_REGISTRY_TABLE, read_input(spark, data_dir, FILE_REGISTRY_TABLE)
    )
    return warehouse


def _load_raw_table(spark: SparkSession, data_dir: str, channel: Channel) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    with _restored_drop_folder(spark, data_dir) as config:
        load_raw(warehouse, config, [channel])
    raw_df = warehouse[channel.raw_table].read()
    return raw_df.select(
        "file_path", "source_row_num", "source_file_name", *channel.raw_names
    )


def _load_clean_table(
    spark: SparkSession, data_dir: str, channel: Channel
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    build_clean(warehouse, {channel: read_input(spark, data_dir, channel.raw_table)})
    lineage_columns = ("batch_id", "source_row_num", "load_type", "source_file_name")
    return (
        warehouse[channel.clean_table]
        .read()
        .select(*lineage_columns, *(column.name for column in channel.columns))
    )


def load_raw_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed records from the offline extracts as raw strings."""
    return _load_raw_table(spark, data_dir, OFFLINE)


def load_raw_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed records from the online extracts as raw strings."""
    return _load_raw_table(spark, data_dir, ONLINE)


def build_clean_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the typed offline table from its raw table."""
    return _load_clean_table(spark, data_dir, OFFLINE)


def build_clean_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the typed online table from its raw table."""
    return _load_clean_table(spark, data_dir, ONLINE)


def master_ingestion_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest extracts not yet marked as processed in the file registry, and report the status of every file."""
    with _restored_drop_folder(spark, data_dir) as config:
        return ingest(_create_warehouse_with_registry(spark, data_dir), config)


def extracts_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending CSV files into the star schema and return fact rows with selected dimension attributes."""
    warehouse = _create_warehouse_with_registry(spark, data_dir)
    with _restored_drop_folder(spark, data_dir) as config:
        ingest_and_load(warehouse, config)
    fact_columns = (
        "row_sig",
        "source_system",
        "transaction_src_id",
        "transaction_date",
        *MEASURES,
    )
    return WarehouseStarSchema(warehouse).sales(
        *fact_columns,
        "day_name",
        "product_category",
        "customer_state",
        "store_location",
    )
