"""Tests for incrementally maintained token totals against a full recomputation."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    make_reference_encoder,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.token_counts import (
    TokenRollup,
    count_tokens,
    deleted,
    inserted,
    compute_update_deltas,
)
from tillhouse.llm.vocabulary import Vocabulary

COUNTS_SCHEMA = "source string, lang string, tokenizer_version string, n_bytes bigint, n_tokens bigint"


def reference_totals(counts: list[tuple]) -> set[tuple]:
    groups = {
        row[:3]: [other[3:] for other in counts if other[:3] == row[:3]]
        for row in counts
    }
    return {
        (*key, len(rows), *(sum(filter(None, values)) for values in zip(*rows)))
        for key, rows in groups.items()
    }


def test_edge_case_token_counts_match_tiktoken(spark):
    vocabulary = Vocabulary.read()
    rows = [(*row, "xx") for row in make_edge_case_documents()]
    encode = make_reference_encoder(vocabulary)
    actual = count_tokens(
        with_conflicting_columns(documents(spark, rows)), vocabulary
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (
            doc_id,
            None,
            lang,
            len((text or "").encode()),
            len(encode(text)),
            vocabulary.version,
        )
        for doc_id, text, lang in rows
    )


def test_counts_tokens_in_over_a_million_consecutive_spaces(spark):
    vocabulary = Vocabulary(
        "tiny", {bytes([byte]): byte for byte in range(256)} | {b"  ": 256}
    )
    assert (
        count_tokens(documents(spark, [(1, " " * 1_100_001 + "x")]), vocabulary)
        .first()
        .n_tokens
        == 550_002
    )


def test_vocabulary_version_changes_with_ranks():
    ranks = {bytes([byte]): byte for byte in range(256)}
    assert (
        Vocabulary("tiny", ranks).version
        != Vocabulary("tiny", ranks | {b"aa": 256}).version
    )


def test_rollup_applies_inserts_deletes_and_updates_idempotently(spark, tmp_path):
    rng = random.Random(1)

    def generate_counts(num_rows: int, version: str) -> list[tuple]:
        return [
            (*rng.choices(["a", None], k=2), version, 9, rng.choice([None, 4]))
            for _ in range(num_rows)
        ]

    unchanged = generate_counts(20, "v1")
    removed = generate_counts(5, "gone")
    before = generate_counts(8, "v1")
    after = generate_counts(8, "v2")
    batches = {
        "delete": deleted(table(spark, COUNTS_SCHEMA, removed)),
        7: inserted(table(spark, COUNTS_SCHEMA, unchanged + removed + before)),
        "re/count": compute_update_deltas(
            table(spark, COUNTS_SCHEMA, before), table(spark, COUNTS_SCHEMA, after)
        ),
        "empty": inserted(table(spark, COUNTS_SCHEMA, [])),
    }
    assert TokenRollup(spark, str(tmp_path)).totals().isEmpty()
    for is_new in (True, False):
        assert {
            TokenRollup(spark, str(tmp_path)).commit(*batch)
            for batch in batches.items()
        } == {is_new}
        assert set(
            TokenRollup(spark, str(tmp_path)).totals().collect()
        ) == reference_totals(unchanged + after)


def test_batch_can_be_retried_after_failure_or_commit_conflict(
    spark, tmp_path, monkeypatch
):
    rollup = TokenRollup(spark, str(tmp_path))
    deltas = inserted(table(spark, COUNTS_SCHEMA, [("a", "x", "v1", 9, 4)]))
    with pytest.raises(Exception, match="executor lost"):
        rollup.commit(
            "first",
            deltas.withColumn(
                "n_tokens", F.raise_error("executor lost").cast("bigint")
            ),
        )
    assert rollup.commit("first", deltas)

    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(rollup, "_last_commit", lambda: None)
        rollup.commit("second", deltas)
    assert rollup.commit("second", deltas)
    assert rollup.totals().collect() == [("a", "x", "v1", 2, 18, 8)]
