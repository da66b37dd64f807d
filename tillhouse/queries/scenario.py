"""Load scenario shared by the predefined jobs: a bulk load in November and an incremental load in January."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.calendar import timestamp_literal
from tillhouse.plans.landing import Landing
from tillhouse.plans.load import STEPS, run_load
from tillhouse.plans.steps import LoadRules
from tillhouse.sources.warehouse import Warehouse

BULK_RUN_TIME = datetime(2024, 11, 25)
INCREMENT_RUN_TIME = datetime(2025, 1, 11)
AS_OF = date(2025, 1, 11)


def build_single_load_warehouse(
    landing: Landing,
    targets: Sequence[str] = tuple(STEPS),
    rules: LoadRules = LoadRules(),
) -> Warehouse:
    """Create a scratch warehouse and load all landed rows in a single run."""
    warehouse = Warehouse.scratch(landing.spark)
    run_load(warehouse, landing, targets, run_time=INCREMENT_RUN_TIME, rules=rules)
    return warehouse


def build_incremental_warehouse(
    landing: Landing,
    targets: Sequence[str] = tuple(STEPS),
    rules: LoadRules = LoadRules(),
) -> Warehouse:
    """Create a scratch warehouse and run the bulk load followed by the incremental load."""
    warehouse = Warehouse.scratch(landing.spark)
    run_load(warehouse, landing.bulk(), targets, run_time=BULK_RUN_TIME, rules=rules)
    run_load(
        warehouse,
        landing.increment(),
        targets,
        run_time=INCREMENT_RUN_TIME,
        rules=rules,
    )
    return warehouse


def load_no() -> Column:
    """Return the number of the load that inserted a row: 1 for bulk, 2 for incremental."""
    return (
        F.when(F.col("insert_dt") == timestamp_literal(BULK_RUN_TIME), 1)
        .otherwise(2)
        .alias("load_no")
    )


def was_updated() -> Column:
    return (F.col("update_dt") > F.col("insert_dt")).alias("was_updated")
