"""Test word splitting, ragged array helpers and broadcast size limits."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import table
from tillhouse.llm.arrays import bounded_slices, sizes_to_offsets, sum_segments
from tillhouse.llm.runtime import iter_bounded_batches
from tillhouse.llm.text import NON_ALPHANUMERIC, WHITESPACE, split_words
from tillhouse.llm.word_counts import select_frequent_words

WORD_PATTERNS = {
    WHITESPACE: rb"[^\x20\x09-\x0D]+",
    NON_ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@pytest.mark.parametrize(
    "separators", WORD_PATTERNS, ids=["white space", "non-alphanumeric"]
)
@settings(database=None, deadline=None)
@given(
    texts=st.lists(
        st.none() | st.text("aZ9_ \t\x0b\x1c\x00é\u00a0😀-", max_size=12), max_size=6
    )
)
def test_split_words_matches_regex(separators, texts):
    words, offsets = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], separators
    )
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        re.findall(WORD_PATTERNS[separators], (text or "").encode().lower())
        for text in texts
    ]


def test_sum_segments_handles_empty_segments():
    assert sum_segments(
        np.array([1, 2, 4]), sizes_to_offsets([0, 2, 0, 1, 0])
    ).tolist() == [0, 3, 0, 4, 0]
    assert sum_segments(np.array([]), sizes_to_offsets([0, 0])).tolist() == [0, 0]


def test_slices_respect_limit_unless_single_item_exceeds_it():
    slices = bounded_slices(np.array([2, 3, 9, 0, 1, 5]), 5)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_batches_contain_each_row_exactly_once(spark):
    batches = iter_bounded_batches(
        spark.range(1, 6, numPartitions=2), lambda row: row.id, 4
    )
    assert [[row.id for row in batch] for batch in batches] == [[1, 2], [3], [4], [5]]
    assert list(iter_bounded_batches(spark.range(0), lambda row: 1, 4)) == [[]]


@pytest.mark.parametrize(
    ("limit", "expected"), [(0, ""), (2, "a"), (3, "abc"), (9, "abcd")]
)
def test_frequent_words_respect_count_and_length_limits(spark, limit, expected):
    counts_df = table(
        spark,
        "word binary, count bigint",
        [(b"a", 9), (b"b", 4), (b"c", 4), (b"d", 1), (b"e" * 99, 50)],
    )
    assert (
        b"".join(
            sorted(
                row.word for row in select_frequent_words(counts_df, limit).collect()
            )
        )
        == expected.encode()
    )
