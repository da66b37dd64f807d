"""Filter documents by id with skew-safe joins, since a single id, or null, may account for many of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import JoinSpec, join_all


def filter_by_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids_df``, unchanged. Ids are compared with null-safe equality."""
    return _join_on_doc_id(docs_df, ids_df, "left_semi")


def exclude_by_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids_df``, the complement of :func:`filter_by_ids`."""
    return _join_on_doc_id(docs_df, ids_df, "left_anti")


def _join_on_doc_id(docs_df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    # Pack the columns into a struct to avoid name collisions with columns added by the join.
    packed_df = docs_df.select("doc_id", F.struct("*").alias("row"))
    return join_all(
        packed_df,
        [JoinSpec(ids_df.select("doc_id"), ["doc_id"], how, nulls_equal=True)],
    ).select("row.*")
