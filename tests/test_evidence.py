"""Test that evidence tables persisted by built-in jobs can be read from a new Warehouse instance."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.comparison import assert_same_rows, get_job
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def run(spark, mixed_data, warehouse, monkeypatch):
    """Run a job in the test warehouse and return its result rows and the rows of a named evidence table."""
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)

    def run_job(job_name: str, table_name: str) -> tuple[list, list]:
        return (
            get_job(job_name)(spark, mixed_data).collect(),
            Warehouse(spark, warehouse.root).kept(table_name).collect(),
        )

    return run_job


@pytest.mark.parametrize(
    ("job", "kept"),
    [("dq_star_keys", "star_key_findings"), ("reconcile_stored_fact", "damaged_sales")],
)
def test_persists_all_violations(run, job, kept):
    assert_same_rows(*run(job, kept))


def test_persists_top_duplicate_keys_per_check(run):
    summary, examples = run("dq_duplicate_keys", "duplicate_key_examples")
    assert {row.check_name: row.rows for row in examples if row.rank_no == 1} == {
        row.check_name: row.largest_group for row in summary if row.duplicate_groups
    }


def test_persists_top_duplicate_customer_keys(run):
    _, examples = run("profile_customer_keys", "repeated_customer_keys")
    assert Counter(row.key_column for row in examples) == {
        "customer_id_nk": 10,
        "customer_src_id": 10,
    }


def test_persists_join_keys_with_highest_fanout(run):
    summary, examples = run("profile_join_fanout", "fanout_keys")
    max_matches = {row.lookup_name: row.matches for row in examples if row.rank_no == 1}
    assert max_matches == {row.lookup_name: row.max_matches for row in summary}


def test_persists_latest_visible_sales_per_session(run):
    visible_rows, evidence = run("visible_customer_transactions", "access_evidence")
    row_counts = Counter(row.session_id for row in visible_rows)
    assert Counter(row.session_id for row in evidence) == {
        session: min(count, 20) for session, count in row_counts.items()
    }
    assert {row[:-1] for row in evidence} <= set(visible_rows)
