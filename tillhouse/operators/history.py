"""Build SCD Type 2 histories from observations and run point-in-time (as-of) joins against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import timestamp_literal
from tillhouse.model.markers import OPEN_END_TIMESTAMP
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import (
    JoinSpec,
    join_all,
    skew_safe_join,
    materialize_if_large,
)
from tillhouse.operators.merge import any_column_differs
from tillhouse.operators.running import (
    with_running_aggregates_unique,
    count_before,
    max_before,
    min_after,
)
from tillhouse.sources.folders import materialize


def build_scd2_versions(
    observations: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Build a numbered version for each key's first observation and for every later change in a tracked column.

    Observations must be unique by key and ``observed_ts``. Reverting to an earlier value creates a new version.
    The ``passthrough_columns`` take their values from the observation that opens the version.
    """
    start = F.col("observed_ts").alias("start_dt")
    timeline = materialize_if_large(
        observations.select(*keys, start, *tracked_columns, *passthrough_columns)
    )
    with_previous = with_running_aggregates_unique(
        timeline,
        keys,
        "start_dt",
        _previous=max_before(F.struct("start_dt", *tracked_columns)),
    )
    version_starts = materialize(
        with_previous.filter(
            F.col("_previous").isNull()
            | any_column_differs(tracked_columns, "_previous")
        ).drop("_previous")
    )
    with_next = with_running_aggregates_unique(
        version_starts,
        keys,
        "start_dt",
        _next=min_after(F.col("start_dt")),
        _earlier=count_before(),
    )
    return with_next.select(
        *keys,
        "start_dt",
        F.coalesce("_next", timestamp_literal(OPEN_END_TIMESTAMP)).alias("end_dt"),
        F.col("_next").isNull().alias("is_active"),
        (F.col("_earlier") + 1).cast("int").alias("version_no"),
        *tracked_columns,
        *passthrough_columns,
    )


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_column: str,
    output_column: str,
) -> DataFrame:
    """Add the version with ``start_dt <= time_column < end_dt`` as the struct ``output_column``, or null if none matches.

    If versions overlap, the one with the latest start is used, so no event is duplicated or dropped. To avoid
    joining each event to every version of its key, the versions are flattened into change points and each
    event takes the latest one at or before its timestamp.
    """
    change_points = _build_version_timeline(versions, keys).select(
        *keys,
        F.col("_at").alias(time_column),
        F.struct("_at", "_version").alias("_change"),
    )
    combined = union_all([events.select(*keys, time_column), change_points])
    timestamps = combined.groupBy(*keys, time_column).agg(
        F.max("_change").alias("_change")
    )
    timeline = with_running_aggregates_unique(
        materialize(timestamps),
        keys,
        time_column,
        _earlier=max_before(F.col("_change")),
    )
    effective_versions = timeline.select(
        *keys,
        time_column,
        F.coalesce("_change", "_earlier")["_version"].alias(output_column),
    )
    return skew_safe_join(events, effective_versions, [*keys, time_column]).select(
        *events.columns, output_column
    )


def _build_version_timeline(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``_version`` in effect from each start or end boundary (``_at``) of a key's versions.

    With a key's boundaries indexed in time order, each version covers a range of indexes. As in a segment
    tree, that range decomposes into a few aligned blocks whose lengths are powers of two. A boundary falls
    in one block per level, so n versions cost O(n log n) regardless of how much they overlap.
    """
    valid_versions = versions.filter(F.col("start_dt") < F.col("end_dt"))
    payload = F.struct(
        "start_dt",
        *(
            name
            for name in versions.columns
            if name not in (*keys, "start_dt", "end_dt")
        ),
    )
    timestamps = valid_versions.select(
        *keys, F.explode(F.array("start_dt", "end_dt")).alias("_at")
    ).distinct()
    boundaries = materialize(
        with_running_aggregates_unique(timestamps, keys, "_at", _number=count_before())
    )

    def build_index_join(boundary_column: str, alias: str) -> JoinSpec:
        return JoinSpec(
            boundaries.withColumnsRenamed({"_at": boundary_column, "_number": alias}),
            [*keys, boundary_column],
            "inner",
        )

    index_ranges = join_all(
        valid_versions,
        [build_index_join("start_dt", "_from"), build_index_join("end_dt", "_to")],
    )
    version_blocks = index_ranges.select(
        *keys,
        payload.alias("_version"),
        F.inline(_dyadic_intervals(F.col("_from"), F.col("_to"))),
    )
    latest_per_block = materialize(
        version_blocks.groupBy(*keys, "_level", "_block").agg(
            F.max("_version").alias("_version")
        )
    )
    levels = latest_per_block.groupBy(*keys).agg(
        F.collect_set("_level").alias("_levels")
    )
    probes = (
        skew_safe_join(boundaries, levels, keys, "inner")
        .select(*keys, "_at", "_number", F.explode("_levels").alias("_level"))
        .withColumn("_block", _shift_right(F.col("_number"), F.col("_level")))
    )
    candidates = skew_safe_join(probes, latest_per_block, [*keys, "_level", "_block"])
    return candidates.groupBy(*keys, "_at").agg(F.max("_version").alias("_version"))


def _shift_right(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftright", value, num_bits)


def _dyadic_intervals(start: Column, end: Column) -> Column:
    """Return the first and last complete block at each level within [start, end); together they cover it exactly."""

    def get_edge_blocks(level: Column) -> Column:
        first = -_shift_right(-start, level)
        last = _shift_right(end, level) - 1
        edge_blocks = F.array(
            *(
                F.struct(level.alias("_level"), block.alias("_block"))
                for block in (first, last)
            )
        )
        return F.filter(F.array_distinct(edge_blocks), lambda _: first <= last)

    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.length(F.bin(end - start)) - 1), get_edge_blocks
        )
    )
