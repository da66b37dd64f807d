"""Deduplication and top-N selection per key.

Deduplication uses aggregation rather than a row_number window: partial aggregation reduces each key to
one row per task before the shuffle, so skewed keys add no extra cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    columns = df.columns
    sort_columns = [
        *order_by,
        *(name for name in columns if name not in keys and name not in order_by),
    ]
    deduplicated = df.groupBy(*keys).agg(
        F.expr(f"{agg_func}(struct(`{'`, `'.join(sort_columns)}`)) AS _survivor")
    )
    return deduplicated.selectExpr(
        *(f"`{name}`" if name in keys else f"_survivor.`{name}`" for name in columns)
    )


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the largest ``order_by`` values per key, nulls last. The other columns break ties."""
    return _deduplicate(df, keys, order_by, "max")


def deduplicate_by_min(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the smallest ``order_by`` values per key, nulls first. The other columns break ties."""
    return _deduplicate(df, keys, order_by, "min")


def deduplicate_colocated(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like :func:`deduplicate_by_min`, for data that is already colocated by key and needs no further shuffle.

    A window needs only one sort, whereas an aggregation would also unpack every wide row twice.
    """
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name not in keys and name not in order_by),
    ]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_columns))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their rank in ``rank_no``.

    Spark applies the limit in every task before the shuffle (WindowGroupLimit, or TakeOrdered without
    groups), so a large group is never sorted in a single task.
    """
    if not group_by:
        df = df.orderBy(*order_by).limit(limit)
    ranked = df.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank_no") <= limit)


def min_id_per_key(lookup_df: DataFrame, key: str, id_column: str) -> DataFrame:
    """Return the minimum id per key, so that a lookup against a table with duplicate keys does not fan out."""
    return lookup_df.groupBy(key).agg(F.min(id_column).alias(id_column))
