"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Vectors are sparse rows of ``id``, ``terms`` and ``weights``, with no duplicate terms. Queries are partitioned into
blocks and candidates into shards, both of bounded size, and each task processes one (block, shard) tile. It builds
an inverted index of the shard, accumulates each query term's weighted postings into dense score arrays, and selects
each query's top k with a partial sort. Spark then merges the per-tile results. No vectors are collected or
broadcast, and pairs outside a tile's top k are never emitted as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.runtime import Columns, map_groups
from tillhouse.operators.dedup import deduplicate_by_min, top_n_per_group

# Approximate number of weights per query block or candidate shard.
MAX_WEIGHTS_PER_TILE = 1 << 20
_SCORE_BATCH_SIZE = 1 << 19


def quantize_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int = 256
) -> DataFrame:
    """Quantize dense vectors into sparse rows, using floor(``scale`` * x) as the weight of each component.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    implicitly zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    df = vectors.select(
        F.col(id_column).alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    df = deduplicate_by_min(
        df.filter(F.col("id").isNotNull() & is_finite), ["id"], ["vector"]
    )

    def quantize_component(value: Column, term: Column) -> Column:
        return F.struct(term.alias("terms"), F.floor(scale * value).alias("weights"))

    entries = F.filter(
        F.transform("vector", quantize_component), lambda entry: entry["weights"] != 0
    )
    return df.select("id", entries.alias("entries")).select(
        "id", "entries.terms", "entries.weights"
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    weights_per_tile: int = MAX_WEIGHTS_PER_TILE,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``id`` and ``score`` for up to ``k`` top candidates per query.

    Ids must be unique within each input, and self-matches (same id) are excluded. Zero and negative scores are
    ranked like any other, with ties broken by ascending id. The result is empty if either input is empty. Raises
    an error if scores could overflow 64 bits. Other columns are ignored.
    """
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = _count_chunks(queries, weights_per_tile)
    num_shards = max(
        _count_chunks(candidates, weights_per_tile), math.ceil(parallelism / num_blocks)
    )

    def assign_tiles(
        df: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ) -> DataFrame:
        bucket = (
            F.pmod(F.xxhash64("id"), F.lit(num_buckets))
            .cast("int")
            .alias(bucket_column)
        )
        replica = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
            replica_column
        )
        return df.select(
            "id", "terms", F.col("weights").cast("array<bigint>"), bucket, replica
        )

    tiled_queries = assign_tiles(
        queries, "block", num_blocks, "shard", num_shards
    ).withColumn("is_query", F.lit(True))
    tiled_candidates = assign_tiles(
        candidates, "shard", num_shards, "block", num_blocks
    ).withColumn("is_query", F.lit(False))
    schema = "query_id bigint, id bigint, score bigint"
    tile_top_k = map_groups(
        tiled_queries.unionByName(tiled_candidates),
        ["block", "shard"],
        lambda tile: _search_tile(tile, k),
        schema,
    )
    global_top_k = top_n_per_group(
        tile_top_k, ["query_id"], [F.desc("score"), F.asc("id")], k
    )
    return global_top_k.select(
        "query_id", F.col("rank_no").alias("rank"), "id", "score"
    )


def _count_chunks(vectors: DataFrame, weights_per_tile: int) -> int:
    num_weights = vectors.agg(F.sum(F.size("terms") + 1)).first()[0] or 1
    return math.ceil(num_weights / weights_per_tile)


def _search_tile(tile: pa.Table, k: int) -> Columns:
    queries = tile.filter(tile["is_query"])
    candidates = tile.filter(pc.invert(tile["is_query"])).sort_by("id")
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidate_ids = candidates["id"].to_numpy()
        dtype = _choose_score_dtype(queries, candidates)
        postings = {
            term: (rows, weights)
            for term, rows, weights in _iter_postings(candidates, dtype)
        }
        batch_size = max(1, _SCORE_BATCH_SIZE // len(candidate_ids))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            scores = _accumulate_scores(batch, postings, len(candidate_ids), dtype)
            query_ids = batch["id"].to_numpy()
            is_self_match = query_ids[:, None] == candidate_ids
            scores[is_self_match] = np.iinfo(dtype).min
            rows, columns = np.nonzero(
                _top_k_mask(scores, min(k, len(candidate_ids))) & ~is_self_match
            )
            results.append(
                np.stack(
                    (query_ids[rows], candidate_ids[columns], scores[rows, columns])
                )
            )
    return dict(zip(("query_id", "id", "score"), np.hstack(results)))


def _choose_score_dtype(queries: pa.Table, candidates: pa.Table) -> type:
    """Return the narrower of int32 and int64 that fits every partial sum, using the Cauchy-Schwarz bound."""

    def max_l2_norm(vectors: pa.Table) -> float:
        squares = np.square(
            pc.list_flatten(vectors["weights"]).to_numpy(), dtype=np.float64
        )
        return math.sqrt(
            np.bincount(
                pc.list_parent_indices(vectors["weights"]).to_numpy(), squares
            ).max(initial=1)
        )

    for dtype in (np.int32, np.int64):
        if max_l2_norm(queries) * max_l2_norm(candidates) < 0.999 * np.iinfo(dtype).max:
            return dtype
    raise OverflowError(
        "The weights are too large for 64-bit scores; use a smaller scale"
    )


def _iter_postings(
    vectors: pa.Table, dtype: type
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Iterate over the posting lists as (term, row indices, weights) tuples."""
    terms, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
    )
    order = np.argsort(terms, kind="stable")
    rows = pc.list_parent_indices(vectors["terms"]).to_numpy()[order]
    weights = weights[order].astype(dtype)
    distinct_terms, starts = np.unique(terms[order], return_index=True)
    return zip(
        distinct_terms.tolist(),
        np.split(rows, starts[1:]),
        np.split(weights, starts[1:]),
    )


def _accumulate_scores(
    queries: pa.Table, postings: dict, num_candidates: int, dtype: type
) -> np.ndarray:
    """Compute the (queries, candidates) score matrix.

    Scores accumulate in candidate-major order, so each posting updates all queries in one contiguous write.
    """
    scores = np.zeros((num_candidates, len(queries)), dtype)
    for term, query_rows, query_weights in _iter_postings(queries, dtype):
        if term in postings:
            candidate_rows, candidate_weights = postings[term]
            dense_query_weights = np.zeros(len(queries), dtype)
            dense_query_weights[query_rows] = query_weights
            scores[candidate_rows] += candidate_weights[:, None] * dense_query_weights
    return scores.T.copy()


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's ``k`` highest scores, breaking ties by lowest column index."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    return above | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )
