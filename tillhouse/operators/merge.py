"""Slowly changing dimensions (SCD): merge a batch with one row per key into a target table.

Type 0 only inserts new members, Type 1 also overwrites existing ones, and Type 2 keeps a version for each change.
The ``merge_action`` column records the action applied to each returned row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import timestamp_literal
from tillhouse.model.changes import (
    MERGE_ACTION_COLUMN,
    CLOSED,
    INSERTED,
    UNCHANGED,
    UPDATED,
)
from tillhouse.model.markers import OPEN_END_TIMESTAMP, UNKNOWN_TIMESTAMP
from tillhouse.operators.dedup import deduplicate_by_max
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import (
    can_broadcast,
    skew_safe_join,
    materialize_if_large,
    exclude_existing,
)
from tillhouse.operators.numbering import IdAssigner, with_surrogate_ids
from tillhouse.sources.folders import materialize


@dataclass(frozen=True)
class MergeTarget:
    """A target table's existing rows (None if empty), key columns and id assignment strategy."""

    rows: DataFrame | None
    keys: Sequence[str]
    id_column: str
    max_id: int = 0
    numbering: IdAssigner = with_surrogate_ids


def any_column_differs(columns: Sequence[str], struct_column: str) -> Column:
    """Build a null-safe check for whether any column differs from the field of the same name in ``struct_column``."""
    return F.struct(*columns) != F.struct(
        *(f"{struct_column}.{name}" for name in columns)
    )


def _is_superseded_by(columns: Sequence[str], struct_column: str) -> Column:
    return F.struct(*(f"{struct_column}.{name}" for name in columns)) > F.struct(
        *columns
    )


def _mark_inserted(df: DataFrame, run_time: datetime) -> DataFrame:
    return df.withColumns(
        {
            "insert_dt": timestamp_literal(run_time),
            "update_dt": timestamp_literal(run_time),
            MERGE_ACTION_COLUMN: F.lit(INSERTED),
        }
    )


def _assign_ids(df: DataFrame, target: MergeTarget) -> DataFrame:
    return target.numbering(df, target.keys, target.id_column, target.max_id)


def prepare_scd0_inserts(
    target: MergeTarget, batch: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the SCD Type 0 inserts: batch rows whose key is not in the target, with new ids, ready to append."""
    if target.rows is not None:
        batch = exclude_existing(batch, target.rows, target.keys)
    return _mark_inserted(_assign_ids(batch, target), run_time)


def merge_scd1(
    target: MergeTarget,
    batch: DataFrame,
    tracked_columns: Sequence[str],
    run_time: datetime,
    precedence: Sequence[str] = (),
) -> DataFrame:
    """Upsert a batch as SCD Type 1 and return the full merged table.

    If any tracked column of an existing row differs, the batch overwrites all of them, even with nulls.
    With ``precedence``, it does so only if the batch row is greater in those tracked columns. Only
    overwritten rows get a new ``update_dt``, and every existing row keeps its id.
    """
    if target.rows is None:
        return prepare_scd0_inserts(target, batch, run_time)
    if not can_broadcast(target.rows):
        # Once its size is known, a small batch is broadcast and the table is compared without a shuffle.
        batch = materialize_if_large(batch)
    incoming = batch.select(*target.keys, F.struct(*tracked_columns).alias("_offered"))
    should_update = (
        _is_superseded_by(precedence, "_offered")
        if precedence
        else any_column_differs(tracked_columns, "_offered")
    )
    is_updated = F.col(MERGE_ACTION_COLUMN) == UPDATED
    existing = (
        target.rows.join(incoming, list(target.keys), "left")
        .withColumn(
            MERGE_ACTION_COLUMN,
            F.when(F.col("_offered").isNotNull() & should_update, UPDATED).otherwise(
                UNCHANGED
            ),
        )
        .withColumns(
            {
                name: F.when(is_updated, F.col(f"_offered.{name}")).otherwise(
                    F.col(name)
                )
                for name in tracked_columns
            }
        )
    )
    if "update_dt" in target.rows.columns:
        existing = existing.withColumn(
            "update_dt",
            F.when(is_updated, timestamp_literal(run_time)).otherwise(
                F.col("update_dt")
            ),
        )
    return union_all(
        [existing.drop("_offered"), prepare_scd0_inserts(target, batch, run_time)]
    )


def merge_scd2(
    target: MergeTarget,
    batch: DataFrame,
    tracked_columns: Sequence[str],
    run_time: datetime,
    default_start: datetime | None = None,
) -> DataFrame:
    """Merge a batch as SCD Type 2 and return the full history. Batch rows are observations made at ``observed_ts``.

    A key without an active version gets one, starting at ``observed_ts`` or, if that is unknown, at
    ``default_start`` (the run time if omitted). A tracked change observed after the current version's
    start closes all active versions of the key and opens a new one with the same id. A change observed
    at or before the current version's start is stale and is ignored.
    """
    observed_ts = F.col("observed_ts")
    initial_start = F.when(
        observed_ts > timestamp_literal(UNKNOWN_TIMESTAMP), observed_ts
    ).otherwise(timestamp_literal(default_start or run_time))

    def open_versions(df: DataFrame, start: Column) -> DataFrame:
        validity_columns = {
            "start_dt": start,
            "end_dt": timestamp_literal(OPEN_END_TIMESTAMP),
            "is_active": F.lit(True),
        }
        return _mark_inserted(
            df.withColumns(validity_columns).drop("observed_ts", "_current"), run_time
        )

    if target.rows is None:
        return open_versions(_assign_ids(batch, target), initial_start)

    keys = list(target.keys)
    is_new = F.col("_current").isNull()
    active_versions = target.rows.filter("is_active").select(
        *keys,
        F.struct("start_dt", target.id_column, *tracked_columns).alias("_current"),
    )
    is_changed = any_column_differs(tracked_columns, "_current") & (
        observed_ts > F.col("_current.start_dt")
    )
    new_or_changed = materialize(
        batch.join(
            deduplicate_by_max(active_versions, keys, ["_current"]), keys, "left"
        ).filter(is_new | is_changed)
    )
    changes = new_or_changed.filter(~is_new)

    should_close = F.col("is_active") & F.col("_closed_at").isNotNull()
    existing = skew_safe_join(
        target.rows, changes.select(*keys, observed_ts.alias("_closed_at")), keys
    ).withColumns(
        {
            "end_dt": F.when(should_close, F.col("_closed_at")).otherwise(
                F.col("end_dt")
            ),
            "is_active": F.col("is_active") & ~should_close,
            "update_dt": F.when(should_close, timestamp_literal(run_time)).otherwise(
                F.col("update_dt")
            ),
            MERGE_ACTION_COLUMN: F.when(should_close, CLOSED).otherwise(UNCHANGED),
        }
    )
    return union_all(
        [
            existing.drop("_closed_at"),
            open_versions(
                changes.withColumn(
                    target.id_column, F.col(f"_current.{target.id_column}")
                ),
                observed_ts,
            ),
            open_versions(
                _assign_ids(new_or_changed.filter(is_new), target), initial_start
            ),
        ]
    )
