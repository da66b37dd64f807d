"""Assign surrogate ids and row numbers without moving all rows into a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import materialize_if_large
from tillhouse.sources.folders import materialize

# Takes a DataFrame, its key columns, the id column name and the maximum id in use.
IdAssigner = Callable[[DataFrame, Sequence[str], str, int], DataFrame]

# With ten billion new keys, each bucket holds about 150,000.
NUM_ID_BUCKETS = 65536
# With more id ranges than this, the expression that maps keys to ids grows too large.
_MAX_ID_OFFSETS = 100


def with_surrogate_ids(
    rows: DataFrame, keys: Sequence[str], id_column: str, above: int
) -> DataFrame:
    """Add unique ids greater than ``above`` to rows with unique keys, in one pass.

    Keys are hashed into buckets that are numbered independently and interleaved, like sequences with a common
    increment. The ids have gaps, but depend only on the set of keys, so they are deterministic across retries.
    """
    bucket = F.col("_lane")
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
        - 1
    )
    bucketed = rows.withColumn(
        "_lane", F.pmod(F.xxhash64(*keys), F.lit(NUM_ID_BUCKETS))
    )
    return bucketed.withColumn(
        id_column, row_index * NUM_ID_BUCKETS + bucket + (above + 1)
    ).drop("_lane")


def with_offset_ids(
    rows: DataFrame, keys: Sequence[str], id_column: str, above: int
) -> DataFrame:
    """Derive ids from a single surrogate key column by offsetting it past ``above``, which needs no shuffle."""
    (key,) = map(F.col, keys)
    offset_id = F.when(key >= 0, key + (above + 1)).otherwise(
        F.raise_error(f"{keys[0]} must not be negative")
    )
    return rows.withColumn(id_column, offset_id)


def infer_id_offset_expr(
    lookup_df: DataFrame, key: str, id_column: str
) -> Column | None:
    """Return an expression mapping ``key`` to its id if a few disjoint key ranges each have a constant offset, else None."""
    by_offset = lookup_df.groupBy((F.col(id_column) - F.col(key)).alias("shift"))
    ranges = (
        by_offset.agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .orderBy("low")
        .take(_MAX_ID_OFFSETS + 1)
    )
    if not 0 < len(ranges) <= _MAX_ID_OFFSETS or any(
        lower.high >= upper.low for lower, upper in pairwise(ranges)
    ):
        return None
    return F.coalesce(
        *(
            F.when(F.col(key).between(low, high), F.col(key) + offset)
            for offset, low, high in ranges
        )
    )


def with_consecutive_ids(
    rows: DataFrame, keys: Sequence[str], id_column: str, above: int
) -> DataFrame:
    """Add consecutive ids starting at ``above`` + 1, in key order. This costs a range sort and an extra write."""
    sorted_df = materialize(
        rows.orderBy(*keys).withColumns(
            {
                "_block": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    numbered = with_block_row_numbers(sorted_df, [], "_block", "_place", id_column)
    return numbered.withColumn(id_column, F.col(id_column) + above).drop(
        "_block", "_place"
    )


def with_block_row_numbers(
    rows: DataFrame,
    group_by: Sequence[str],
    block_column: str,
    position_column: str,
    output_column: str,
) -> DataFrame:
    """Number each group's rows from 1, given ordered blocks whose rows have consecutive ``position_column`` values.

    Only one summary row per block is sorted; each row number is the row's position plus its block's offset.
    """
    block_stats = rows.groupBy(*group_by, block_column).agg(
        F.count("*").alias("_size"), F.min(position_column).alias("_first")
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*group_by).orderBy(block_column)
    )
    offsets = block_stats.select(
        *group_by,
        block_column,
        (cumulative_count - F.col("_size") - F.col("_first") + 1).alias("_offset"),
    )
    with_offsets = rows.join(materialize_if_large(offsets), [*group_by, block_column])
    return with_offsets.withColumn(
        output_column, F.col(position_column) + F.col("_offset")
    ).drop("_offset")
