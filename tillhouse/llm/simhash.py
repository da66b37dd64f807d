"""Near-duplicate detection using SimHash fingerprints and the pigeonring filter.

Two fingerprints share an edge if their Hamming distance is at most d. Split the bits into a ring of d + 1
segments. By the pigeonring principle (Qin and Xiao, 2018) some segment then starts a chain in which the first
n segments differ in at most n * d / (d + 1) bits, for every n. For n = 1 that means equality, so each
segment's value is a shuffle key; the longer chains prune a bucket's candidates before the full distance
is computed.

Oversized buckets are never dropped. Exact duplicates share a fingerprint and are compared once. Fingerprints
in a bucket that is too large for one task already match on its key bits, so their remaining bits are split
into a new ring and they are rebucketed. Tasks return spanning forests instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.runtime import Batches, Columns, map_batches, map_groups
from tillhouse.llm.selection import filter_by_ids, exclude_by_ids
from tillhouse.llm.text import iter_utf8_bytes
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import skew_safe_join
from tillhouse.sources.folders import WorkFolder, materialize, temporary_folder

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# A bucket with more distinct fingerprints than this is split further.
MAX_BUCKET_SIZE = 4096
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 16
_EDGE_BATCH_SIZE = 1 << 20
_EDGE_SCHEMA = "node bigint, root bigint"
# The ring's bit mask, the index of the chain's first segment, and the value of the bits shared by the bucket.
_BUCKET_KEYS = ["ring_bits", "start", "agreed"]


def compute_fingerprints(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``doc_id`` and 64-bit SimHash ``fingerprint`` of every row.

    Text is split on ASCII whitespace, with A-Z lower-cased. A bit is set if it is set in the XXH64 of more
    than half of the shingles. Text shorter than a shingle counts as one shingle; null or blank text hashes to 0.
    """

    def fingerprint_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            fingerprint_bytes = b"".join(
                _compute_simhash(text, shingle_words)
                for text in iter_utf8_bytes(batch["text"])
            )
            yield {
                "doc_id": batch["doc_id"],
                "fingerprint": np.frombuffer(fingerprint_bytes, np.int64),
            }

    return map_batches(
        docs_df.select("doc_id", "text"),
        fingerprint_batches,
        "doc_id bigint, fingerprint bigint",
    )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Only ``doc_id`` and ``text`` are read. Texts without words are grouped like any others, duplicate rows are
    preserved, and rows with a null id are excluded from grouping and get a null component.
    """
    return group_fingerprints(
        materialize(compute_fingerprints(docs_df, shingle_words)), max_distance
    )


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id`` to materialized (``doc_id``, ``fingerprint``) rows. ``max_bucket_size`` only affects performance."""
    if not 0 <= max_distance < 64 or max_bucket_size < 2**max_distance:
        raise ValueError(
            "max_distance must lie between 0 and 63, and bucket_limit be at least 2 ** max_distance"
        )
    with temporary_folder(fingerprints_df.sparkSession, "simhash") as temp_folder:
        non_null_df = fingerprints_df.filter(F.col("doc_id").isNotNull())
        nodes_df = temp_folder.materialize(
            non_null_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        edges_df = temp_folder.materialize(
            _build_edges(nodes_df, max_distance, max_bucket_size, temp_folder)
        )
        roots_df = find_connected_components(_contract_edges(edges_df))
        component_id = F.coalesce("root", "node").alias("component_id")
        components_df = materialize(
            nodes_df.join(roots_df, "node", "left").select("fingerprint", component_id)
        )
    component_id = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias(
        "component_id"
    )
    joined_df = skew_safe_join(
        fingerprints_df.select("doc_id", "fingerprint"), components_df, ["fingerprint"]
    )
    return joined_df.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate group, with all its columns.

    Rows that share an id are treated as one document, represented by the row whose text sorts first. Rows with
    a null id are always kept.
    """
    groups_df = find_near_duplicate_groups(docs_df, shingle_words, max_distance).filter(
        F.col("doc_id").isNotNull()
    )
    is_root = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads")
    id_stats_df = groups_df.groupBy("doc_id").agg(is_root, F.count("*").alias("rows"))
    duplicate_ids_df = materialize(
        id_stats_df.filter(~F.col("leads") | (F.col("rows") > 1)).drop("rows")
    )
    unique_df = exclude_by_ids(docs_df, duplicate_ids_df)
    duplicate_roots_df = duplicate_ids_df.filter("leads")
    if duplicate_roots_df.isEmpty():
        return unique_df
    candidates_df = filter_by_ids(docs_df, duplicate_roots_df).select(
        "doc_id", "text", F.struct("*").alias("row")
    )
    deduplicated_df = candidates_df.groupBy("doc_id").agg(
        F.min_by("row", F.struct("text")).alias("row")
    )
    return unique_df.unionByName(deduplicated_df.select("row.*"))


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shifted = (
            words[start + offset : start + offset + _SHINGLE_BATCH_SIZE]
            for offset in range(shingle_size)
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)),
            np.uint64,
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _build_edges(
    nodes_df: DataFrame,
    max_distance: int,
    max_bucket_size: int,
    temp_folder: WorkFolder,
) -> DataFrame:
    """Build (``node``, ``root``) edges with the same connected components as the full near-duplicate graph."""
    ddl = "node bigint, fingerprint bigint, ring_bits bigint, start int, agreed bigint, other_bits bigint"
    pending_df = nodes_df.withColumn("ring_bits", F.lit(-1).cast("bigint"))
    completed_dfs = []
    while True:
        bucketed_df = map_batches(
            pending_df, partial(_assign_buckets, max_distance=max_distance), ddl
        )
        oversized_df = temp_folder.materialize(
            bucketed_df.groupBy(_BUCKET_KEYS)
            .count()
            .filter(F.col("count") > max_bucket_size)
        )
        if oversized_df.isEmpty():
            break
        completed_dfs.append(
            skew_safe_join(bucketed_df, oversized_df, _BUCKET_KEYS, "left_anti")
        )
        pending_df = skew_safe_join(
            bucketed_df, oversized_df, _BUCKET_KEYS, "left_semi"
        )
        pending_df = temp_folder.materialize(
            pending_df.select(
                "node", "fingerprint", F.col("other_bits").alias("ring_bits")
            )
        )
    all_buckets_df = (
        union_all([*completed_dfs, bucketed_df])
        .drop("other_bits")
        .repartition(*_BUCKET_KEYS)
    )
    build_forests = partial(_build_spanning_forests, max_distance=max_distance)
    return map_batches(
        all_buckets_df.sortWithinPartitions(*_BUCKET_KEYS, "node"),
        build_forests,
        _EDGE_SCHEMA,
    )


def _contract_edges(links: DataFrame) -> DataFrame:
    """Contract bounded batches of edges into star graphs to reduce the number of passes over the full graph."""
    num_batches = links.count() // _EDGE_BATCH_SIZE + 1
    return map_groups(
        links.withColumn("lot", F.pmod(F.xxhash64("node"), F.lit(num_batches))),
        ["lot"],
        _build_star_edges,
        _EDGE_SCHEMA,
    )


def _build_star_edges(links: pa.Table) -> Columns:
    nodes, (left, right) = np.unique(
        [links["node"].to_numpy(), links["root"].to_numpy()], return_inverse=True
    )
    return _edges_to_roots(nodes, _union_components(np.arange(len(nodes)), left, right))


def compute_segment_masks(ring_bits: int, max_distance: int) -> np.ndarray:
    """Split the set bits of ``ring_bits`` into ``max_distance`` + 1 nearly equal segments and return their masks."""
    bits = np.array(
        [1 << position for position in range(64) if ring_bits >> position & 1],
        np.uint64,
    )
    return np.array(
        [segment.sum() for segment in np.array_split(bits, max_distance + 1)], np.uint64
    )


def viable_chain_mask(
    xors: np.ndarray, segment_masks: np.ndarray, start: int, max_distance: int
) -> np.ndarray:
    """Return the indices of the candidate pairs that stay within the distance threshold at every chain length.

    ``xors`` holds the XOR of each fingerprint pair. The pairs must already match on segment ``start``.
    """
    candidates = np.arange(len(xors))
    chain_mask = segment_masks[start]
    for length in range(2, len(segment_masks)):
        chain_mask |= segment_masks[(start + length - 1) % len(segment_masks)]
        within_threshold = np.bitwise_count(
            xors & chain_mask
        ) <= length * max_distance // len(segment_masks)
        candidates = candidates[within_threshold]
        xors = xors[within_threshold]
    return candidates


def _assign_buckets(batches: Batches, max_distance: int) -> Iterator[Columns]:
    """Assign each fingerprint to one bucket per segment of its ring."""
    for batch in batches:
        ring_bits = batch["ring_bits"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        rings, ring_indices = np.unique(ring_bits, return_inverse=True)
        segment_masks = np.array(
            [compute_segment_masks(int(ring), max_distance) for ring in rings]
        ).view(np.int64)
        for start in range(max_distance + 1):
            other_bits = ring_bits & ~segment_masks[ring_indices, start]
            yield {
                "node": batch["node"],
                "fingerprint": fingerprints,
                "ring_bits": ring_bits,
                "start": np.full(len(batch), start),
                "agreed": fingerprints & ~other_bits,
                "other_bits": other_bits,
            }


def _build_spanning_forests(batches: Batches, max_distance: int) -> Iterator[Columns]:
    for columns in _rebatch_by_bucket(batches):
        segment_masks = compute_segment_masks(
            int(columns["ring_bits"][0]), max_distance
        )
        start = int(columns["start"][0])
        fingerprints = columns["fingerprint"].view(np.uint64)
        nodes = columns["node"]
        left = np.arange(len(nodes))
        roots = np.arange(len(nodes))
        bucket_ends = np.searchsorted(columns["agreed"], columns["agreed"], "right")
        for offset in range(1, int((bucket_ends - left).max())):
            left = left[left + offset < bucket_ends[left]]
            xors = fingerprints[left] ^ fingerprints[left + offset]
            candidates = viable_chain_mask(xors, segment_masks, start, max_distance)
            matches = left[
                candidates[np.bitwise_count(xors[candidates]) <= max_distance]
            ]
            roots = _union_components(roots, matches, matches + offset)
        yield _edges_to_roots(nodes, roots)


def _edges_to_roots(nodes: np.ndarray, roots: np.ndarray) -> Columns:
    non_roots = np.flatnonzero(nodes[roots] != nodes)
    return {"node": nodes[non_roots], "root": nodes[roots[non_roots]]}


def _rebatch_by_bucket(batches: Batches) -> Iterator[dict[str, np.ndarray]]:
    """Rebatch sorted input so that each batch holds complete buckets with the same ``ring_bits`` and ``start``."""
    buffered = None
    for batch in batches:
        columns = {name: batch[name].to_numpy() for name in batch.schema.names}
        if buffered:
            columns = {
                name: np.concatenate((buffered[name], values))
                for name, values in columns.items()
            }
        key_changed = {
            name: columns[name][1:] != columns[name][:-1] for name in _BUCKET_KEYS
        }
        chain_changed = key_changed["ring_bits"] | key_changed["start"]
        last_bucket_boundary = np.flatnonzero(chain_changed | key_changed["agreed"])[
            -1:
        ]
        start = 0
        for end in np.union1d(np.flatnonzero(chain_changed), last_bucket_boundary) + 1:
            yield {name: values[start:end] for name, values in columns.items()}
            start = end
        buffered = {name: values[start:] for name, values in columns.items()}
    if buffered:
        yield buffered


def _union_components(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find on the (``left``, ``right``) pairs and return the smallest index in each row's component."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents
