"""Read exported tables from ``<folder>/<table>.parquet`` using the declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.channels import CHANNELS, Channel
from tillhouse.model.tables import (
    DIMENSIONAL_SPECS,
    FACT_TABLE,
    NORMALIZED_SPECS,
    TABLES,
    TableSpec,
)
from tillhouse.session import configure
from tillhouse.sources.folders import Folder

# Maps each prior warehouse export to the table whose schema it uses.
PRIOR_TABLES = {
    "prior_customers": "nf_customers",
    "prior_employees": "nf_employees_scd",
    "prior_transactions": "nf_transactions",
}


def read_input(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table. Declared columns that are missing from its files are null."""
    spec = TABLES[PRIOR_TABLES.get(table_name, table_name)]
    return (
        configure(spark).read.schema(spec.ddl).parquet(f"{folder}/{table_name}.parquet")
    )


def read_raw(
    spark: SparkSession, folder: str, channels: Sequence[Channel] = CHANNELS
) -> dict[Channel, DataFrame]:
    """Read the raw table of each channel."""
    return {
        channel: read_input(spark, folder, channel.raw_table) for channel in channels
    }


def read_optional_input(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame | None:
    """Like :func:`read_input`, but return None if the table is missing."""
    return (
        read_input(spark, folder, table_name)
        if Folder(spark, folder).has(f"{table_name}.parquet")
        else None
    )


def read_prior_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read a prior warehouse's normalized, dimension and fact tables, keyed by their current table names.

    Most are exported as a union in ``prior_normalized`` and ``prior_dimensions``, where rows with a null id
    or SCD validity column are dropped. The exports have no date dimension, business keys or transaction timestamps.
    """
    tables = {
        table: read_input(spark, folder, export)
        for export, table in PRIOR_TABLES.items()
    }
    tables[FACT_TABLE] = _read_exported(
        spark,
        f"{folder}/prior_fact",
        _non_key_columns_except(TABLES[FACT_TABLE], "transaction_dt"),
    )
    for export, layer_specs in (
        ("prior_normalized", NORMALIZED_SPECS),
        ("prior_dimensions", DIMENSIONAL_SPECS),
    ):
        columns_by_table = {
            spec.name: _non_key_columns_except(spec)
            for spec in layer_specs
            if spec.name not in (*tables, "dim_dates")
        }
        all_columns = {
            name: data_type
            for columns in columns_by_table.values()
            for name, data_type in columns.items()
        }
        export_df = _read_exported(
            spark, f"{folder}/{export}", {"table_name": "string", **all_columns}
        )
        for table, columns in columns_by_table.items():
            required_cols = [
                name
                for name in columns
                if name.endswith("_id") or name in ("start_dt", "end_dt", "is_active")
            ]
            tables[table] = (
                export_df.filter(F.col("table_name") == table)
                .select(*columns)
                .dropna(subset=required_cols)
            )
    return tables


def _non_key_columns_except(spec: TableSpec, *excluded: str) -> dict[str, str]:
    return {
        name: data_type
        for name, data_type in spec.columns.items()
        if name not in excluded and not name.endswith("_key")
    }


def _read_exported(
    spark: SparkSession, path: str, columns: dict[str, str]
) -> DataFrame:
    return spark.read.schema(TableSpec(path, columns).ddl).parquet(f"{path}.parquet")
