"""Initialize a warehouse: create its tables and seed their unknown members."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.model.changes import MERGE_ACTION_COLUMN, UNCHANGED
from tillhouse.model.tables import DIMENSIONAL_SPECS, MAPPING_SPECS, NORMALIZED_SPECS
from tillhouse.operators.frames import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Table, Warehouse


def unknown_member(table: Table, run_time: datetime) -> DataFrame:
    """Build the table's unknown member row (id -1)."""
    values = {**table.spec.unknown_member, "insert_dt": run_time, "update_dt": run_time}
    columns = (
        f"CAST('{values[name]}' AS {data_type}) AS {name}"
        for name, data_type in table.spec.columns.items()
    )
    return table.spark.sql(
        f"SELECT {', '.join(columns)}, '{UNCHANGED}' AS {MERGE_ACTION_COLUMN}"
    )


def with_unknown_member(table: Table, df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the unknown member to ``df`` if the table doesn't have it yet."""
    return (
        df
        if table.state.has_unknown
        else union_all([df, unknown_member(table, run_time)])
    )


def initialize_warehouse(warehouse: Warehouse, run_time: datetime) -> None:
    """Create missing tables and unknown members. This is idempotent and never modifies existing rows."""

    def initialize_table(table: Table) -> None:
        if table.spec.unknown_member and not table.state.has_unknown:
            table.append(unknown_member(table, run_time))
        table.create()

    specs = (*MAPPING_SPECS, *NORMALIZED_SPECS, *DIMENSIONAL_SPECS)
    run_concurrently(
        warehouse.spark,
        [partial(initialize_table, warehouse.table(spec)) for spec in specs],
    )
