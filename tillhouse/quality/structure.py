"""Schema drift: compare extract headers and stored tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import is_blank
from tillhouse.model.channels import CHANNELS
from tillhouse.operators.frames import create_literal_df
from tillhouse.quality.grading import pass_if
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import channel_name
from tillhouse.sources.warehouse import Warehouse


def _schema_drift_columns(actual: Column, expected: Column) -> list[Column]:
    misplaced = F.filter(
        expected,
        lambda name, position: F.array_contains(actual, name)
        & ~F.get(actual, position).eqNullSafe(name),
    )
    return [
        F.array_sort(F.array_except(expected, actual)).alias("missing_columns"),
        F.array_sort(F.array_except(actual, expected)).alias("extra_columns"),
        F.size(misplaced).alias("misplaced_columns"),
        pass_if(actual == expected).alias("status"),
    ]


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Compare each extract's header with its channel's columns, ignoring quotes, case and surrounding spaces."""
    path, header = F.col("file_path"), F.col("header")
    headers = (
        lines.filter(channel_name(path).isNotNull())
        .groupBy(path)
        .agg(
            F.get(
                F.collect_set(F.when(F.col("line_no") == 1, F.col("line_text"))), 0
            ).alias("header")
        )
    )
    actual_names = F.transform(
        F.split(F.replace(header, F.lit('"')), ","), lambda name: F.lower(F.trim(name))
    )
    expected_names = F.coalesce(
        *(
            F.when(path.endswith(channel.file_suffix), F.lit(channel.raw_names))
            for channel in CHANNELS
        )
    )
    comparison_df = headers.select(
        path,
        F.when(is_blank(header), F.array()).otherwise(actual_names).alias("found"),
        expected_names.alias("declared"),
    )
    return comparison_df.select(
        path, *_schema_drift_columns(F.col("found"), F.col("declared"))
    )


def table_drift(warehouse: Warehouse, table_names: Sequence[str]) -> DataFrame:
    """Compare tables' file schemas with their specs as 'name type' pairs. A missing table reports all columns missing."""
    tables = [warehouse[name] for name in table_names]
    stored_schemas = run_concurrently(
        warehouse.spark, [table.stored_columns for table in tables]
    )
    records = [
        {
            "table_name": table.spec.name,
            "found": _listed(stored_schema),
            "declared": _listed(table.spec.columns),
        }
        for table, stored_schema in zip(tables, stored_schemas)
    ]
    comparison_df = create_literal_df(
        warehouse.spark,
        records,
        "table_name string, found array<string>, declared array<string>",
    )
    return comparison_df.select(
        "table_name", *_schema_drift_columns(F.col("found"), F.col("declared"))
    )


def _listed(columns: Mapping[str, str]) -> list[str]:
    return [f"{name} {data_type}" for name, data_type in columns.items()]
