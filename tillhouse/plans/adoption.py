"""Adopt the tables of a legacy warehouse as is, data quality issues included, as the baseline for later loads.

Adopted ids never change, and new ids start above every id that an adopted row holds or references, so an orphaned
foreign key can never resolve to a new member. If an adopted table has duplicate keys, lookups use the
minimum id for each key.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_key
from tillhouse.functions.cleaning import coalesce_unknown
from tillhouse.model.changes import RowCounts
from tillhouse.model.tables import FACT_TABLE, MEMBER_TABLES, TABLES
from tillhouse.operators.frames import aggregate_to_rows, union_all
from tillhouse.operators.joins import skew_safe_join
from tillhouse.plans.dimensions import DIMENSION_BY_ENTITY, extend_dates_for_sales
from tillhouse.plans.fact import get_consumed_versions
from tillhouse.plans.load import STEP_ORDER
from tillhouse.plans.normalized import NF_TABLE_BY_ENTITY
from tillhouse.plans.setup import initialize_warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.journal import AuditLog, utc_now
from tillhouse.sources.warehouse import ADOPTED, Warehouse

_KEYED_DIMENSIONS = {
    table: entity
    for entity, table in DIMENSION_BY_ENTITY.items()
    if entity != "employee"
}


def adopt(
    warehouse: Warehouse, table_name: str, df: DataFrame, max_id: int = 0
) -> RowCounts:
    """Seed an empty table with legacy rows. New ids will exceed both the legacy ids and ``max_id``."""
    table = warehouse[table_name].pinned({ADOPTED: True}, max_id)
    if not table.is_empty:
        raise ValueError(f"{table_name} already has rows")
    if table.spec.partition_column:
        df = df.withColumn(table.spec.partition_column, month_key("transaction_dt"))
    # Adopted month partitions count as up to date, so a refresh rebuilds one only after a new sale arrives for it.
    return table.append(
        df,
        consumed=(
            get_consumed_versions(warehouse, df) if table_name == FACT_TABLE else None
        ),
    )


def adopt_warehouse(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    run_time: datetime | None = None,
) -> None:
    """Adopt normalized, dimension and fact tables by name, as one audited batch.

    Missing dimension business keys are backfilled from the normalized tables, and a fact table without timestamps
    defaults to midnight. Missing tables, unknown members and the date dimension are added. Safe to rerun after a failure.
    """
    run_time = run_time or utc_now()
    max_ids = _get_max_ids(tables)

    def adopt_table(table_name: str) -> RowCounts:
        if warehouse[table_name].is_adopted:
            return RowCounts()
        return adopt(
            warehouse,
            table_name,
            _backfill_business_keys(warehouse, table_name, tables[table_name]),
            max_ids.get(table_name) or 0,
        )

    with AuditLog(warehouse).batch("adopt_warehouse") as batch:

        def run_audited_step(table_name: str) -> RowCounts:
            return batch.step(
                STEP_ORDER[table_name],
                f"adopt_{table_name}",
                table_name,
                partial(adopt_table, table_name),
            )

        for is_normalized in (True, False):
            layer_steps = [
                partial(run_audited_step, table_name)
                for table_name in tables
                if table_name.startswith("nf_") == is_normalized
            ]
            run_concurrently(warehouse.spark, layer_steps)
        initialize_warehouse(warehouse, run_time)
        load_dates = partial(
            extend_dates_for_sales, warehouse, warehouse[FACT_TABLE].read(), run_time
        )
        batch.step(STEP_ORDER["dim_dates"], "load_dim_dates", "dim_dates", load_dates)


def _backfill_business_keys(
    warehouse: Warehouse, table_name: str, df: DataFrame
) -> DataFrame:
    if table_name == FACT_TABLE and "transaction_dt" not in df.columns:
        return df.withColumn(
            "transaction_dt", F.col("transaction_date").cast("timestamp")
        )
    entity = _KEYED_DIMENSIONS.get(table_name)
    if not entity or f"{entity}_key" in df.columns:
        return df
    source_id_column = f"{entity}_src_id"
    key_column = f"{entity}_key"
    business_keys = (
        warehouse[NF_TABLE_BY_ENTITY[entity]]
        .read()
        .groupBy(f"{entity}_id")
        .agg(F.min(source_id_column))
        .toDF(source_id_column, key_column)
    )
    return skew_safe_join(df, business_keys, [source_id_column]).withColumn(
        key_column, coalesce_unknown(key_column)
    )


def _get_max_ids(tables: Mapping[str, DataFrame]) -> dict[str, int | None]:
    """Return each member table's maximum id across the id and foreign key columns of ``tables``."""
    table_by_id_column = {spec.id_column: spec.name for spec in MEMBER_TABLES}

    def aggregate_max_ids(table_name: str) -> DataFrame:
        owner_by_column = {
            column: table_by_id_column[column]
            for column in TABLES[table_name].columns
            if column in table_by_id_column
        }
        if entity := _KEYED_DIMENSIONS.get(table_name):
            owner_by_column[f"{entity}_src_id"] = NF_TABLE_BY_ENTITY[entity]
        records = [
            {"owner": owner, "id": F.max(column).cast("bigint")}
            for column, owner in owner_by_column.items()
        ]
        return aggregate_to_rows(tables[table_name], records)

    max_id_exprs = (
        F.max(F.when(F.col("owner") == owner, F.col("id"))).alias(owner)
        for owner in table_by_id_column.values()
    )
    return union_all(map(aggregate_max_ids, tables)).agg(*max_id_exprs).first().asDict()
