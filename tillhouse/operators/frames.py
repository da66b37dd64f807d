"""Small helpers for building and reshaping DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Spark analyzes both sides of every union, so a balanced tree of unions is much faster than a linear chain.
    """
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def named(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _to_struct_array(records: Iterable[Mapping[str, object]]) -> Column:
    return F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
            for record in records
        )
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record; values are columns or literals."""
    return F.inline(_to_struct_array(records))


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals, such as check names. Unlike ``createDataFrame`` it needs no Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def aggregate_to_rows(
    df: DataFrame, records: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Compute the aggregates of all records in one pass, and return one row per record."""
    return df.agg(_to_struct_array(records).alias("records")).select(
        F.inline("records")
    )


def fill_missing_labels(
    report_df: DataFrame,
    label_column: str,
    labels: Sequence[str],
    zeros: Sequence[str] = (),
) -> DataFrame:
    """Ensure a small report has a row for every label, filling nulls in the ``zeros`` columns with 0."""
    labels_df = create_literal_df(
        report_df.sparkSession,
        [{label_column: label} for label in labels],
        f"{label_column} string",
    )
    joined = labels_df.join(report_df, label_column, "left")
    return joined.fillna(0, list(zeros)) if zeros else joined
