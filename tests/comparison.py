"""Helpers for comparing a job's output with its reference SQL query."""

from __future__ import annotations

import importlib
import pkgutil
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

import tillhouse.queries
from tillhouse.queries.plain_sql import get_omitted_columns, build_job_sql


def get_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    for module in pkgutil.iter_modules(tillhouse.queries.__path__):
        if job := getattr(
            importlib.import_module(f"tillhouse.queries.{module.name}"), name, None
        ):
            return job
    raise KeyError(name)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every input table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""

    def get_row_key(row: tuple) -> tuple:
        return tuple(
            tuple(value) if isinstance(value, list) else value
            for value in row
            if not isinstance(value, float)
        )

    def index_floats(rows: list[tuple]) -> dict[tuple, float]:
        return {
            (*get_row_key(row), i): value
            for row in rows
            for i, value in enumerate(row)
            if isinstance(value, float)
        }

    actual, expected = list(actual), list(expected)
    actual_counts = Counter(map(get_row_key, actual))
    expected_counts = Counter(map(get_row_key, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra + missing
    ), f"{len(extra)} extra, e.g. {extra[:2]}; {len(missing)} missing, e.g. {missing[:2]}"
    assert index_floats(actual) == pytest.approx(
        index_floats(expected), rel=1e-9, abs=1e-7
    )


def assert_matches_sql(job_name: str, result_df: DataFrame, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(build_job_sql(job_name))
    actual_df = result_df.drop(*get_omitted_columns(job_name))
    assert actual_df.columns == expected.columns
    assert_same_rows(map(tuple, actual_df.collect()), expected.fetchall())
