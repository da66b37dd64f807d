"""Test SQL-expressible corpus jobs against their reference queries, on sample tables with edge-case rows."""

from __future__ import annotations

import re

import pytest

from tests.comparison import assert_same_rows, connect_duckdb, get_physical_plan
from tillhouse.llm import plain_sql, queries

REFERENCE_QUERIES = {
    queries.nearest_embeddings: plain_sql.NEAREST_EMBEDDINGS,
    queries.benchmark_contamination: plain_sql.BENCHMARK_CONTAMINATION,
    queries.warc_round_trip: plain_sql.WARC_ROUND_TRIP,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_sql(spark, corpus_data, job):
    result_df = job(spark, corpus_data)
    expected = connect_duckdb(corpus_data).sql(REFERENCE_QUERIES[job])
    assert result_df.columns == expected.columns
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin", get_physical_plan(result_df)
    )
    assert_same_rows(map(tuple, result_df.collect()), expected.fetchall())
