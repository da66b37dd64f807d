"""Tests for filtering documents by id when key skew requires a salted join."""

from __future__ import annotations

from collections import Counter

from tests.comparison import get_physical_plan
from tests.llm.made_up import documents, table, with_conflicting_columns
from tillhouse.llm.selection import filter_by_ids, exclude_by_ids


def test_skewed_and_null_ids_are_salted_without_losing_rows(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [(doc_id, str(i)) for i in range(1500) for doc_id in (None, -1, i)]
    docs = with_conflicting_columns(documents(spark, rows))
    ids = table(spark, "doc_id bigint", [(None,), (7,)])
    for result, keep_matches in (
        (filter_by_ids(docs, ids), True),
        (exclude_by_ids(docs, ids), False),
    ):
        expected = Counter(row for row in rows if (row[0] in (None, 7)) == keep_matches)
        assert result.columns == docs.columns and "xxhash64" in get_physical_plan(
            result
        )
        assert Counter(row[:2] for row in result.collect()) == expected
