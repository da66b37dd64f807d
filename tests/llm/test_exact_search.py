"""Test term-at-a-time search against brute-force pairwise scoring."""

from __future__ import annotations

import random

import pytest

from tests.llm.made_up import table, with_conflicting_columns
from tillhouse.llm.exact_search import quantize_vectors, top_k

SPARSE_VECTOR_SCHEMA = "id bigint, terms array<int>, weights array<bigint>"


def make_sparse_df(spark, vectors: dict[int, dict[int, int]]):
    return table(
        spark,
        SPARSE_VECTOR_SCHEMA,
        [
            (vec_id, list(vector), list(vector.values()))
            for vec_id, vector in vectors.items()
        ],
    )


def reference_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries.items()):
        scores = {
            vec_id: sum(query.get(term, 0) * vector[term] for term in vector)
            for vec_id, vector in candidates.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


@pytest.mark.parametrize(
    ("k", "tile_weights", "unit"),
    [(5, 1 << 20, 1), (3, 60, 1), (500, 200, 100_000_001)],
)
def test_tied_zero_and_negative_scores_match_reference_for_any_tile_size(
    spark, k, tile_weights, unit
):
    rng = random.Random(k)
    candidates = {
        vec_id: {
            term: unit * rng.randint(-2, 2)
            for term in rng.sample(range(0, 9000, 1000), rng.randrange(5))
        }
        for vec_id in rng.sample(range(-200, 200), 150)
    }
    queries = {
        vec_id: vector for vec_id, vector in candidates.items() if vec_id % 4 == 0
    } | {999: {7: 1}}
    result_df = top_k(
        make_sparse_df(spark, queries),
        make_sparse_df(spark, candidates),
        k,
        tile_weights,
    )
    assert sorted(result_df.collect()) == reference_top_k(queries, candidates, k)


def test_quantize_drops_invalid_vectors_and_deduplicates_ids(spark):
    rows = [
        (1, [0.5, 0.0, -0.001]),
        (2, []),
        (3, [1.0]),
        (3, [0.25]),
        (4, None),
        (None, [1.0]),
    ]
    rows += [(5, [1.0, None]), (6, [float("nan")]), (7, [float("inf")])]
    vectors_df = with_conflicting_columns(
        table(spark, "vec_id bigint, embedding array<float>", rows)
    )
    expected = [(1, [0, 2], [128, -1]), (2, [], []), (3, [0], [64])]
    assert (
        sorted(quantize_vectors(vectors_df, "vec_id", "embedding").collect())
        == expected
    )


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_df = make_sparse_df(spark, {1: {0: 1}})
    empty_df = make_sparse_df(spark, {})
    assert [
        top_k(*inputs, 5).collect()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [[], [], []]


def test_raises_on_score_overflow(spark):
    large_weights_df = make_sparse_df(spark, {1: {0: 1 << 40}, 2: {0: 1 << 40}})
    with pytest.raises(Exception, match="too large for 64-bit scores"):
        top_k(large_weights_df, large_weights_df, 1).collect()
