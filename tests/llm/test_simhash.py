"""Tests for SimHash grouping against a brute-force, all-pairs reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import queries, simhash

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: list[tuple[int, int]], max_distance: int = 4
) -> dict[int, int]:
    groups = {doc_id: {doc_id} for doc_id, _ in fingerprints}
    for (left_id, left_hash), (right_id, right_hash) in combinations(fingerprints, 2):
        if (left_hash ^ right_hash).bit_count() <= max_distance and groups[
            left_id
        ] is not groups[right_id]:
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return {doc_id: min(group) for doc_id, group in groups.items()}


def flip_random_bits(value: int, num_bits: int, rng: random.Random) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_query_matches_brute_force_on_sample(spark, corpus_data):
    docs = queries.read_table(spark, corpus_data, "documents").collect()
    fingerprints = [(row.doc_id, reference_fingerprint(row.text)) for row in docs]
    components = reference_components(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id]) for doc_id, value in fingerprints
    ]
    assert sorted(
        queries.near_duplicate_groups(spark, corpus_data).collect()
    ) == sorted(expected)
    assert len(set(components.values())) < len(docs)


def test_edge_case_rows_match_reference(spark):
    rows = make_edge_case_documents()
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_components(
        [pair for pair in fingerprints if pair[0] is not None]
    )
    actual = simhash.find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = Counter(
        (doc_id, value, components.get(doc_id)) for doc_id, value in fingerprints
    )
    assert (
        Counter(
            (doc_id, value & UINT64_MASK, component)
            for doc_id, value, component in actual
        )
        == expected
    )


def test_single_shingle_fingerprint_equals_spark_xxhash64(spark):
    fingerprints = simhash.compute_fingerprints(
        documents(spark, [(1, " Très\tCOURT ")])
    )
    assert (
        fingerprints.filter(
            F.col("fingerprint") == F.xxhash64(F.lit("très court"))
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(4, 4096), (4, 40), (0, 40), (7, 4096)]
)
def test_near_duplicate_chains_and_dense_cluster_match_reference(
    spark, settings, distance, bucket_limit
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(3)
    cluster_center = rng.getrandbits(64)
    values = [rng.getrandbits(64)]
    for _ in range(150):
        values.append(
            flip_random_bits(values[-1], rng.choice([0, 3, 4, 4, 4, 5, 8]), rng)
        )
    values += [
        flip_random_bits(cluster_center, rng.randint(2, 6), rng) for _ in range(250)
    ]
    fingerprints = list(zip(rng.sample(range(-500, 500), len(values)), values))

    signed = [(doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints]
    fingerprints_df = table(spark, "doc_id bigint, fingerprint bigint", signed)
    result = simhash.group_fingerprints(fingerprints_df, distance, bucket_limit)
    assert dict(
        result.select("doc_id", "component_id").collect()
    ) == reference_components(fingerprints, distance)


def test_chain_filter_keeps_all_close_pairs_and_prunes_most_distant_pairs():
    rng = random.Random(1)
    segments = simhash.compute_segment_masks(-1, 4)
    close_diffs = np.array(
        [flip_random_bits(0, rng.randint(0, 4), rng) for _ in range(5000)], np.uint64
    )
    candidates = set()
    for start, segment in enumerate(segments):
        matching_indices = np.flatnonzero(close_diffs & segment == 0)
        candidates.update(
            matching_indices[
                simhash.viable_chain_mask(
                    close_diffs[matching_indices], segments, start, 4
                )
            ]
        )
    assert len(candidates) == len(close_diffs)

    distant_diffs = (
        np.array([rng.getrandbits(64) for _ in range(5000)], np.uint64) & ~segments[0]
    )
    assert len(simhash.viable_chain_mask(distant_diffs, segments, 0, 4)) < 5


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 3000)
    short_text = generate_text(2, 50)
    rows = [
        (5, long_text),
        (3, long_text.upper() + " more"),
        (9, long_text),
        (7, short_text),
        (7, short_text),
        (8, generate_text(3, 50)),
        (None, long_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [rows[1], rows[3], rows[5], rows[6]]
    )


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
