"""Fact table load: one row per sale line, partitioned by month and overwritten by partition."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    date_key,
    timestamp_literal,
    month_key,
    shift_month,
)
from tillhouse.functions.cleaning import is_known
from tillhouse.model.changes import RowCounts
from tillhouse.model.markers import UNKNOWN_MEMBER_ID
from tillhouse.model.tables import FACT_TABLE
from tillhouse.operators.dedup import min_id_per_key
from tillhouse.operators.history import join_as_of
from tillhouse.operators.joins import (
    JoinSpec,
    can_broadcast,
    join_all,
    skew_safe_join,
    materialize_if_large,
)
from tillhouse.operators.layout import (
    ROW_POSITION_COLUMNS,
    PositionedRows,
    mark_prepartitioned,
)
from tillhouse.operators.numbering import infer_id_offset_expr
from tillhouse.plans.dimensions import DIMENSION_BY_ENTITY
from tillhouse.plans.normalized import NF_TABLE_BY_ENTITY, build_id_lookup
from tillhouse.plans.steps import LoadRules, StepRun, step
from tillhouse.sources.folders import materialize
from tillhouse.sources.journal import AuditLog, utc_now
from tillhouse.sources.warehouse import Versions, Warehouse

_EMPLOYEE_DIMENSION = "dim_employees_scd"


def _build_surrogate_lookup(warehouse: Warehouse, entity: str) -> JoinSpec:
    """Build the lookup from normalized ids to surrogate keys for a dimension without history."""
    lookup_df = build_id_lookup(
        warehouse[DIMENSION_BY_ENTITY[entity]], f"{entity}_src_id"
    )
    return JoinSpec(
        lookup_df.withColumnRenamed(f"{entity}_src_id", f"{entity}_id"),
        [f"{entity}_id"],
    )


def _infer_surrogate_expr(warehouse: Warehouse, entity: str) -> Column | None:
    """Return an expression that computes a large dimension's surrogate key, or None to fall back to a join.

    Each load assigns surrogate keys by adding an offset to the normalized ids. The offsets are valid only if
    every sale references an existing member (not guaranteed for adopted tables) and all members are in the dimension.
    """
    dimension = warehouse[DIMENSION_BY_ENTITY[entity]]
    nf_table = warehouse[NF_TABLE_BY_ENTITY[entity]]
    is_adopted = any(
        table.is_adopted
        for table in (dimension, nf_table, warehouse["nf_transactions"])
    )
    if (
        is_adopted
        or can_broadcast(dimension.read())
        or dimension.members().count() != nf_table.members().count()
    ):
        return None
    dimension_df = dimension.members().withColumnRenamed(
        f"{entity}_src_id", f"{entity}_id"
    )
    return infer_id_offset_expr(dimension_df, f"{entity}_id", dimension.spec.id_column)


def _with_employee_surrogate(warehouse: Warehouse, versions: DataFrame) -> DataFrame:
    join_keys = ["employee_src_id", "start_dt"]
    lookup_df = (
        warehouse[_EMPLOYEE_DIMENSION]
        .members()
        .groupBy(join_keys)
        .agg(F.min("employee_surr_id").alias("employee_surr_id"))
    )
    return versions.join(lookup_df, join_keys)


def _get_current_employees(warehouse: Warehouse) -> DataFrame:
    """Map each employee's source key and normalized ids, including pre-rehire ids, to the current surrogate key."""
    history_df = warehouse["nf_employees_scd"].members()
    current_df = (
        history_df.filter("is_active")
        .groupBy("employee_src_id")
        .agg(F.max("start_dt").alias("start_dt"))
    )
    ids_df = history_df.select("employee_src_id", "employee_id").distinct()
    return ids_df.join(
        _with_employee_surrogate(warehouse, current_df), "employee_src_id"
    )


def _build_shared_employee_id_lookup(
    warehouse: Warehouse, months: Sequence[int]
) -> JoinSpec:
    """Resolve ``own_surr_id`` by source key for mapped sales of employees who share an id in an adopted history."""
    employees_df = _get_current_employees(warehouse).withColumnRenamed(
        "employee_surr_id", "own_surr_id"
    )
    shared_ids_df = employees_df.groupBy("employee_id").count().filter("count > 1")
    ambiguous_df = materialize(
        employees_df.join(shared_ids_df, "employee_id", "left_semi")
        .drop("employee_id")
        .distinct()
    )
    mapping_df = (
        warehouse["mapping_transactions"]
        .read(partitions=months)
        .select("row_sig", "employee_src_id")
    )
    lines = skew_safe_join(
        mapping_df.filter(is_known("employee_src_id")),
        ambiguous_df,
        ["employee_src_id"],
        "inner",
    )
    return JoinSpec(
        materialize(lines.drop("employee_src_id")), ["row_sig"], unique_rows=True
    )


def _apply_lookups(lines: DataFrame, lookups: Sequence[JoinSpec]) -> DataFrame:
    """Join the lookups to stored sale lines, shuffling the lines at most once. Large joins carry only id columns."""
    broadcast_mask = [can_broadcast(lookup.members) for lookup in lookups]
    if all(broadcast_mask):
        return mark_prepartitioned(join_all(lines, lookups))
    if can_broadcast(lines) or not lines.inputFiles():
        return join_all(lines, lookups)
    positioned = PositionedRows.of(lines, "month_key")
    lookup_results = (
        join_all(
            positioned.rows.select(*ROW_POSITION_COLUMNS, *lookup.on),
            [replace(lookup, how="inner")],
            lines,
        ).drop(*lookup.on)
        for lookup, is_broadcastable in zip(lookups, broadcast_mask)
        if not is_broadcastable
    )
    return positioned.gather(
        join_all(positioned.rows, list(compress(lookups, broadcast_mask))),
        lookup_results,
        "row_sig",
    )


def fact_rows(
    warehouse: Warehouse, months: Sequence[int], run_time: datetime, rules: LoadRules
) -> DataFrame:
    """Return the normalized sale lines for the given months with their dimension surrogate keys and date key."""
    lines = (
        warehouse["nf_transactions"]
        .read()
        .filter(F.col("month_key").isin(list(months)))
    )
    lines = lines.drop(
        "day_of_week", "week_of_year", "month_of_year", "city_id", "insert_dt"
    )
    surrogate_exprs = {
        entity: _infer_surrogate_expr(warehouse, entity)
        for entity in DIMENSION_BY_ENTITY
        if entity != "employee"
    }
    lines = lines.withColumns(
        {
            f"{entity}_surr_id": expr
            for entity, expr in surrogate_exprs.items()
            if expr is not None
        }
    )
    lookups = [
        _build_surrogate_lookup(warehouse, entity)
        for entity, expr in surrogate_exprs.items()
        if expr is None
    ]
    if rules.sellers_as_of:
        employees_df = _with_employee_surrogate(
            warehouse, warehouse["nf_employees_scd"].members()
        )
        employees_df = materialize(
            employees_df.select("employee_id", "start_dt", "end_dt", "employee_surr_id")
        )
        as_of_df = join_as_of(
            lines, employees_df, ["employee_id"], "transaction_dt", "seller"
        )
        as_of_df = as_of_df.withColumn(
            "employee_surr_id", F.col("seller.employee_surr_id")
        ).drop("seller")
        resolved_df = join_all(as_of_df, lookups, keys_like=lines)
    else:
        current_df = materialize_if_large(
            min_id_per_key(
                _get_current_employees(warehouse), "employee_id", "employee_surr_id"
            )
        )
        lookups = [JoinSpec(current_df, ["employee_id"]), *lookups]
        if warehouse["nf_employees_scd"].is_adopted:
            resolved_df = join_all(
                join_all(lines, lookups),
                [_build_shared_employee_id_lookup(warehouse, months)],
            )
            resolved_df = resolved_df.withColumn(
                "employee_surr_id", F.coalesce("own_surr_id", "employee_surr_id")
            )
        else:
            resolved_df = _apply_lookups(lines, lookups)
    return resolved_df.withColumns(
        {
            **{
                f"{entity}_surr_id": F.coalesce(
                    f"{entity}_surr_id", F.lit(UNKNOWN_MEMBER_ID)
                )
                for entity in DIMENSION_BY_ENTITY
            },
            "transaction_src_id": F.col("transaction_id"),
            "transaction_date": F.to_date("transaction_dt"),
            "transaction_date_sk": date_key("transaction_dt"),
            "insert_dt": timestamp_literal(run_time),
            "update_dt": timestamp_literal(run_time),
        }
    )


def _source_partition_key(month: int) -> str:
    return f"nf_transactions/{month}"


def get_consumed_versions(warehouse: Warehouse, fact: DataFrame) -> Versions:
    """Return the ``consumed`` versions that mark the months in ``fact`` as up to date with the stored sale lines."""
    (months,) = fact.agg(F.collect_set("month_key")).first()
    return dict.fromkeys(
        map(_source_partition_key, months), warehouse["nf_transactions"].state.version
    )


def find_stale_months(warehouse: Warehouse) -> list[int]:
    """Return the months with new sale lines since their fact partition was last built. Reads metadata only."""
    consumed = warehouse[FACT_TABLE].state.consumed
    parts = warehouse["nf_transactions"].state.parts
    return sorted(
        {
            part.partition
            for part in parts
            if part.version > consumed.get(_source_partition_key(part.partition), 0)
        }
    )


def find_missing_months(warehouse: Warehouse) -> list[int]:
    """Return the months with unloaded sale lines after the latest fact partition."""
    latest_month = max(warehouse[FACT_TABLE].state.partitions, default=0)
    return [month for month in find_stale_months(warehouse) if month > latest_month]


def find_outdated_employee_months(warehouse: Warehouse) -> tuple[list[int], Versions]:
    """Return the months with sales at or after their employee version's end date, and the table versions checked."""
    changed_df, consumed = warehouse[FACT_TABLE].unseen_in(
        warehouse[_EMPLOYEE_DIMENSION]
    )
    if warehouse[FACT_TABLE].is_empty:
        return [], consumed
    closed_df = changed_df.filter(
        ~F.col("is_active") & (F.col("employee_surr_id") != UNKNOWN_MEMBER_ID)
    )
    (earliest_month,) = closed_df.agg(F.min(month_key("end_dt"))).first()
    sales_df = warehouse[FACT_TABLE].read().filter(F.col("month_key") >= earliest_month)
    sales_df = sales_df.select("employee_surr_id", "transaction_dt", "month_key")
    joined_df = skew_safe_join(
        sales_df,
        closed_df.select("employee_surr_id", "end_dt"),
        ["employee_surr_id"],
        "inner",
    )
    return (
        joined_df.filter("transaction_dt >= end_dt")
        .agg(F.collect_set("month_key"))
        .first()[0],
        consumed,
    )


def get_retention_start_month(warehouse: Warehouse) -> int:
    """Return the month after the latest partition dropped from the fact table, or 0 if none was dropped."""
    fact_state = warehouse[FACT_TABLE].state
    missing_months = set(warehouse["nf_transactions"].state.partitions) - set(
        fact_state.partitions
    )
    return max(
        (
            shift_month(month, 1)
            for month in missing_months
            if _source_partition_key(month) in fact_state.consumed
        ),
        default=0,
    )


def _format_month_note(
    action: str, months: Sequence[int], obsolete_paths: Sequence[str]
) -> str:
    note = f"Months {action}: {', '.join(map(str, months))}."
    return (
        f"{note} Now obsolete: {', '.join(obsolete_paths)}" if obsolete_paths else note
    )


def rebuild_month_partitions(
    warehouse: Warehouse,
    months: Sequence[int],
    run_time: datetime,
    rules: LoadRules,
    checked: Versions | None = None,
) -> RowCounts:
    """Overwrite the given month partitions in one job and one commit. The result's note lists the obsolete paths."""
    fact = warehouse[FACT_TABLE].pinned()
    if not months:
        fact.create()
        return RowCounts()
    source_version = warehouse["nf_transactions"].state.version
    obsolete_paths = fact.paths(partitions=months)
    consumed = {
        _source_partition_key(month): source_version for month in months
    } | dict(checked or {})
    counts = fact.replace_partitions(
        fact_rows(warehouse, months, run_time, rules), months, consumed=consumed
    )
    return counts.noting(_format_month_note("built", months, obsolete_paths))


def _refresh_stale_months(
    warehouse: Warehouse, run_time: datetime, rules: LoadRules
) -> RowCounts:
    outdated_months, checked = (
        find_outdated_employee_months(warehouse) if rules.sellers_as_of else ([], None)
    )
    return rebuild_month_partitions(
        warehouse,
        sorted({*find_stale_months(warehouse), *outdated_months}),
        run_time,
        rules,
        checked,
    )


@step(
    FACT_TABLE,
    "nf_transactions",
    lookups=["nf_employees_scd", "dim_dates", *DIMENSION_BY_ENTITY.values()],
)
def transactions(run: StepRun) -> RowCounts:
    """Load new months. Late-arriving sales for loaded months are skipped unless ``refresh_late_months`` is set."""
    if run.rules.refresh_late_months:
        return _refresh_stale_months(run.warehouse, run.run_time, run.rules)
    return rebuild_month_partitions(
        run.warehouse, find_missing_months(run.warehouse), run.run_time, run.rules
    )


def rebuild_month(
    warehouse: Warehouse,
    year: int,
    month: int,
    run_time: datetime | None = None,
    rules: LoadRules = LoadRules(),
) -> RowCounts:
    """Rebuild a single month partition from the normalized sale lines, including late-arriving ones."""
    if not 1 <= month <= 12:
        raise ValueError(f"There is no month {month}")
    build = partial(
        rebuild_month_partitions,
        warehouse,
        [year * 100 + month],
        run_time or utc_now(),
        rules,
    )
    return AuditLog(warehouse).run("load_fact_month", FACT_TABLE, build)


def refresh_late_months(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    rules: LoadRules = LoadRules(),
) -> RowCounts:
    """Rebuild only the months that are missing sale lines or, with effective dating, use outdated employee versions."""
    return AuditLog(warehouse).run(
        "refresh_fact",
        FACT_TABLE,
        partial(_refresh_stale_months, warehouse, run_time or utc_now(), rules),
    )


def roll_window(
    warehouse: Warehouse, current_month: int, window_months: int
) -> RowCounts:
    """Drop fact partitions older than the retention window ending at ``current_month`` (yyyymm).

    Later partitions and the normalized lines are kept, so a dropped month can be rebuilt. A refresh does so
    if a late sale arrives for that month. The event log lists the dropped paths, which can then be deleted.
    """
    if window_months < 1:
        raise ValueError("The window must hold at least one month")
    fact = warehouse[FACT_TABLE]
    expired_months = [
        month
        for month in fact.state.partitions
        if month <= shift_month(current_month, -window_months)
    ]

    def drop_expired_partitions() -> RowCounts:
        if not expired_months:
            return RowCounts()
        row_count = fact.read(partitions=expired_months).count()
        obsolete_paths = fact.paths(partitions=expired_months)
        fact.drop_partitions(expired_months)
        return RowCounts(deleted=row_count).noting(
            _format_month_note("dropped", expired_months, obsolete_paths)
        )

    return AuditLog(warehouse).run(
        "roll_fact_window", FACT_TABLE, drop_expired_partitions
    )


STEPS = (transactions,)
