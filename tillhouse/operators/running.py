"""Skew-safe running aggregates per key, ordered by time.

A plain window would sort all rows of a key in one task. Here the rows are bucketed by hour: one window
runs within each hour, and a second over the hourly summaries carries the result across buckets.
This takes four shuffles, so in a large table it is applied only to the hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.measures import or_zero
from tillhouse.operators.joins import (
    can_broadcast,
    build_hot_key_predicate,
    skew_safe_join,
    materialize_if_large,
)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the rows strictly before, or strictly after, each row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum over preceding rows. For a struct whose first field is the timestamp, this acts like ``lag``."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum over following rows. For a struct whose first field is the timestamp, this acts like ``lead``."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def count_before() -> RunningAggregate:
    return RunningAggregate(
        F.lit(1), F.sum, lambda left, right: or_zero(left) + or_zero(right)
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate. Keys and timestamps must not be null.

    Rows are pre-aggregated by key and timestamp, so any number of rows may share both.
    """
    agg_exprs = (
        spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()
    )
    preaggregated = materialize_if_large(
        rows.groupBy(*keys, time_column).agg(*agg_exprs)
    )
    final_aggregates = {
        name: replace(spec, value=F.col(name)) for name, spec in aggregates.items()
    }
    return skew_safe_join(
        rows,
        with_running_aggregates_unique(
            preaggregated, keys, time_column, **final_aggregates
        ),
        [*keys, time_column],
    )


def with_running_aggregates_unique(
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Like :func:`with_running_aggregates`, for rows that are unique by key and timestamp."""
    if can_broadcast(rows):
        return _aggregate_by_hour_buckets(rows, keys, time_column, aggregates)
    rows = rows.dropna(subset=[*keys, time_column])
    window_exprs = {
        name: spec.aggregate(spec.value).over(
            _exclusive_window(keys, time_column, spec)
        )
        for name, spec in aggregates.items()
    }
    output_columns = {
        name: spec.combine(window_exprs[name], F.lit(None))
        for name, spec in aggregates.items()
    }
    is_hot = build_hot_key_predicate(rows, keys)
    if is_hot is None:
        is_hot = F.lit(False)
    return _aggregate_by_hour_buckets(
        rows.filter(is_hot), keys, time_column, aggregates
    ).unionByName(rows.filter(~is_hot).withColumns(output_columns))


def _aggregate_by_hour_buckets(
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    rows = rows.withColumn("_hour", F.date_trunc("hour", time_column))
    bucket_keys = [*keys, "_hour"]
    hourly_summaries = rows.groupBy(*bucket_keys).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    carryover = hourly_summaries.select(
        *bucket_keys,
        *(
            spec.aggregate(F.col(name))
            .over(_exclusive_window(keys, "_hour", spec))
            .alias(f"_carried_{name}")
            for name, spec in aggregates.items()
        ),
    )
    output_columns = {
        name: spec.combine(
            spec.aggregate(spec.value).over(
                _exclusive_window(bucket_keys, time_column, spec)
            ),
            F.col(f"_carried_{name}"),
        )
        for name, spec in aggregates.items()
    }
    return (
        rows.join(carryover, bucket_keys)
        .withColumns(output_columns)
        .drop("_hour", *(f"_carried_{name}" for name in aggregates))
    )


def _exclusive_window(
    keys: Sequence[str], time_column: str, spec: RunningAggregate
) -> WindowSpec:
    """Build a window that excludes the current row.

    Look-ahead aggregates sort descending, because Spark evaluates only expanding frames in linear time.
    """
    sort_order = F.desc(time_column) if spec.looks_ahead else F.asc(time_column)
    return (
        Window.partitionBy(*keys)
        .orderBy(sort_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
