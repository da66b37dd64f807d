"""Maintain the employee history from a change stream with late and out-of-order observations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.calendar import timestamp_literal
from tillhouse.model.changes import MERGE_ACTION_COLUMN, DELETED, INSERTED
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import skew_safe_join
from tillhouse.plans.landing import Landing
from tillhouse.plans.upkeep import (
    EMPLOYEE_HISTORY_TABLE,
    get_dated_observations,
    employee_history,
)
from tillhouse.sources.folders import intermediate_cleanup_scope
from tillhouse.sources.journal import utc_now
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start, read_table_stream

OBSERVATIONS_TABLE = "employee_observations"


def start_employee_history(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that merges employee feed files from ``inbox`` into ``employee_history``."""
    observations = get_dated_observations(
        Landing({}, read_table_stream(warehouse.spark, inbox, "employee_feed"))
    )
    return start(
        warehouse,
        "employee_history",
        observations,
        partial(merge_observations, warehouse),
        every,
    )


def merge_observations(
    warehouse: Warehouse, observations: DataFrame, epoch: int
) -> None:
    """Append a micro-batch of observations, then rebuild the history of the affected employees.

    All observations are stored, not just the versions, because a late one can split a version or reveal
    that an apparent no-op reverted a change. Files with no affected employees are not rewritten.
    """
    source = warehouse[OBSERVATIONS_TABLE]
    history = warehouse[EMPLOYEE_HISTORY_TABLE].pinned()
    join_keys = ["employee_src_id"]
    if f"epoch-{epoch}" not in source.state.labels:
        source.append(
            observations.withColumn("insert_dt", timestamp_literal(utc_now())),
            label=f"epoch-{epoch}",
        )
    new_observations, consumed = history.unseen_in(source)
    affected_keys = new_observations.select(*join_keys).distinct()
    with intermediate_cleanup_scope():
        outdated = skew_safe_join(
            history.located(), affected_keys, join_keys, "left_semi"
        ).withColumn(MERGE_ACTION_COLUMN, F.lit(DELETED))
        rebuilt = employee_history(
            skew_safe_join(source.read(), affected_keys, join_keys, "left_semi")
        )
        history.merge(
            union_all(
                [outdated, rebuilt.withColumn(MERGE_ACTION_COLUMN, F.lit(INSERTED))]
            ),
            consumed=consumed,
        )
