"""Test phrase and proximity search against a brute-force scan, and the contamination threshold."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.decontamination import detect_contamination, drop_contaminated
from tillhouse.llm.positional_index import PositionalIndex

BENCHMARK_SCHEMA = "item_id bigint, text string"


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


def reference_matches(
    words: list[str], items: list[list[str]], window_words: int, slop: int
) -> list[tuple]:
    matches = []
    for item_id, item in enumerate(items):
        size, spans = min(window_words, len(item)), []
        for window in (
            item[offset : offset + size]
            for offset in range(len(item) - size + 1)
            if size
        ):
            for start in (pos for pos, word in enumerate(words) if word == window[0]):
                remaining, end = list(window), start
                while remaining and end < min(len(words), start + size + slop):
                    remaining, end = remaining[words[end] == remaining[0] :], end + 1
                if not remaining:
                    spans.append((start, end))
        merged = []
        for start, end in sorted(spans):
            if merged and start < merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        matches += [(start, end, str(item_id)) for start, end in merged]
    return sorted(matches)


@pytest.fixture(scope="module")
def texts() -> list[list[str]]:
    rng = random.Random(4)
    return [rng.choices("aaabbcde", k=rng.randrange(40)) for _ in range(60)]


@pytest.fixture(scope="module")
def index_path(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("postings") / "index")
    PositionalIndex.build(
        documents(spark, enumerate(map(" ".join, texts))), path, segment_bytes=300
    )
    return path


@pytest.mark.parametrize(("slop", "lot"), [(0, 10_000), (1, 10_000), (3, 50)])
def test_saved_index_search_matches_brute_force_scan(
    spark, texts, index_path, slop, lot
):
    rng = random.Random(slop)
    items = [
        [],
        ["e"],
        ["a", "unseen"],
        ["a"] * 6,
        *(rng.choices("abcde", k=rng.randint(2, 9)) for _ in range(8)),
    ]
    benchmark_df = table(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    result_df = PositionalIndex(spark, index_path).search(benchmark_df, 4, slop, lot)
    expected = [
        (doc_id, len(words), reference_matches(words, items, 4, slop))
        for doc_id, words in enumerate(texts)
    ]
    assert sorted(result_df.collect()) == expected


def test_contamination_threshold_is_five_percent_and_overlaps_count_once(spark):
    passage = make_numbered_words("w", 13)
    benchmark_df = table(
        spark,
        BENCHMARK_SCHEMA,
        [
            (10, passage),
            (9, f"{passage} tail"),
            (9, passage),
            (8, make_numbered_words("v", 20)),
        ],
    )
    rows = [
        (1, f"{passage.upper().replace(' ', '_, ')} {make_numbered_words('x', 247)}"),
        (2, f"{passage} {make_numbered_words('x', 248)}"),
        (3, f"{passage} tail"),
        (4, make_numbered_words("v", 12)),
        (5, "v12 v13"),
    ]
    result_df = detect_contamination(documents(spark, rows), benchmark_df).select(
        "doc_id", "n_hit", "item_ids", "contaminated"
    )
    assert sorted(result_df.collect()) == [
        (1, 13, ["10", "9"], True),
        (2, 13, ["10", "9"], False),
        (3, 14, ["10", "9"], True),
        (4, 0, [], False),
        (5, 0, [], False),
    ]


def test_edge_case_rows_are_evaluated_independently(spark):
    rows = [*make_edge_case_documents(), (1, "again " * 50_000)]
    benchmark_df = table(
        spark,
        BENCHMARK_SCHEMA,
        [
            (None, "ONE"),
            (1, None),
            (2, "?!"),
            (3, "again " * 14),
            (4, dict(rows)[None]),
        ],
    )
    actual = detect_contamination(
        with_conflicting_columns(documents(spark, rows)),
        with_conflicting_columns(benchmark_df),
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    contaminated = {
        row.doc_id: (row.n_hit, row.item_ids) for row in actual if row.contaminated
    }
    assert contaminated == {1003: (1, []), 1: (50_000, ["3"]), None: (20, ["4"])}


def test_keeps_clean_documents_with_all_columns(spark):
    rows = [
        (1, "secret answer"),
        (2, "clean"),
        (2, "clean"),
        (3, None),
        (None, "the secret answer"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(
        docs, table(spark, BENCHMARK_SCHEMA, [(1, "Secret answer")])
    )
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [2, 2, 3]


def test_drops_only_contaminated_rows_when_ids_are_duplicate_or_null(spark):
    clean_rows = [
        (1, "clean"),
        (1, "clean"),
        (1, None),
        (None, "also clean"),
        (2, "alone"),
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [*clean_rows, *((doc_id, "secret answer") for doc_id in (1, None, 3))],
        )
    )
    clean_df = drop_contaminated(
        docs, table(spark, BENCHMARK_SCHEMA, [(1, "Secret answer")])
    )
    assert clean_df.columns == docs.columns and Counter(
        row[:2] for row in clean_df.collect()
    ) == Counter(clean_rows)


def test_handles_empty_documents_or_benchmark_table(spark):
    assert detect_contamination(
        documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "words")])
    ).isEmpty()
    result_df = detect_contamination(
        documents(spark, [(1, "words"), (2, None)]), table(spark, BENCHMARK_SCHEMA, [])
    )
    assert sorted(result_df.select("doc_id", "n_words", "contaminated").collect()) == [
        (1, 1, False),
        (2, 0, False),
    ]
