"""Test the Spark SQL BPE encoder against tiktoken, and the encode/decode round trip."""

from __future__ import annotations

import hashlib
import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import get_physical_plan
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    make_reference_encoder,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import bpe, queries
from tillhouse.llm.vocabulary import Vocabulary

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read()


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_job_matches_tiktoken_on_sample_data(spark, corpus_data, vocabulary):
    reference_encode = make_reference_encoder(vocabulary)
    expected = []
    for row in queries.read_table(spark, corpus_data, "documents").collect():
        ids = reference_encode(row.text)
        expected.append(
            (row.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(row.text))
        )
    result_df = queries.bpe_round_trip(spark, corpus_data)
    assert sorted(result_df.collect()) == sorted(expected)
    assert "+- Exchange" not in get_physical_plan(result_df)


def test_edge_cases_match_tiktoken_for_frequent_and_rare_words(spark, vocabulary):
    rng = random.Random(1)
    alphabet = "aaeeinst  \n\t'.0٣é日😀\x1c\x85\u00a0\u0301\U0001e290"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(200)]
    texts += [
        "<|endoftext|>",
        "a" * 20_001,
        " " * 777,
        "=-" * 300,
        "".join(rng.choices("aeinst", k=1500)),
        "語" * 500,
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]

    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, rows)), vocabulary, frequent=300
    )
    actual = encoded_df.select(
        "doc_id", "text", "ids", bpe.decode(F.col("ids"), vocabulary).alias("decoded")
    ).collect()
    reference_encode = make_reference_encoder(vocabulary)
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for row in actual:
        assert (
            row.ids == reference_encode(row.text)
            and row.decoded == (row.text or "").encode()
        )


def test_long_words_match_tiktoken_regardless_of_window_alignment(spark, vocabulary):
    rng = random.Random(2)

    def generate_letters(count: int) -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=count))

    # Synthetic words. A window starting inside a repeated pattern misaligns its tokens, forcing a wider retry.
    long_tokens = [
        token.decode()
        for token in vocabulary.ranks
        if token.isalpha() and len(token) > 8
    ]
    words = [generate_letters(count) for count in (*range(126, 196), 100_000)]
    words += [
        generate_letters(41) + unit * count + generate_letters(41)
        for unit in ("a", "ha", "ing")
        for count in (45, 333, 9001)
    ]
    words += [
        "x" + "o" * 9001,
        "".join(rng.choices(long_tokens, k=400)),
        "".join(rng.choices("日本語の文章é", k=3000)),
    ]
    words_df = table(spark, "word binary", [(word.encode(),) for word in words])
    actual = dict(
        words_df.select(
            F.col("word").cast("string"), bpe.encode_word(F.col("word"), vocabulary)
        ).collect()
    )
    assert actual == dict(zip(words, map(make_reference_encoder(vocabulary), words)))


def test_falls_back_to_whole_word_merge_when_windows_never_align(spark):
    tiny_vocab = Vocabulary("tiny", SINGLE_BYTES | {b"xa": 256, b"aa": 257})
    word_df = table(spark, "word binary", [(b"x" + b"a" * 20_001,)])
    assert (
        word_df.select(bpe.encode_word(F.col("word"), tiny_vocab)).first()[0]
        == [256] + [257] * 10_000
    )


def test_ties_merge_leftmost_first_and_vocabulary_words_skip_merging(spark):
    tiny_vocab = Vocabulary("tiny", SINGLE_BYTES | {b"aa": 256, b"xyz": 257})
    words_df = table(
        spark, "word binary", [(b"aaa",), (b"xyz",), (b"xyzz",), (b"a" * 101,)]
    )
    actual = [
        row[0]
        for row in words_df.select(bpe.encode_word(F.col("word"), tiny_vocab)).collect()
    ]
    assert actual == [[256, 97], [257], list(b"xyzz"), [256] * 50 + [97]]


def test_decode_preserves_partial_characters_and_rejects_unknown_ids(spark):
    tiny_vocab = Vocabulary("tiny", SINGLE_BYTES)
    ids = F.col("ids")
    valid_df = table(spark, "ids array<int>", [([0xE6, 0x97],), ([],), (None,)])
    assert [
        row[0] for row in valid_df.select(bpe.decode(ids, tiny_vocab)).collect()
    ] == [b"\xe6\x97", b"", None]
    with pytest.raises(Exception, match="not in the vocabulary"):
        table(spark, "ids array<int>", [([256],)]).select(
            bpe.decode(ids, tiny_vocab)
        ).collect()


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.encode(documents(spark, []), Vocabulary("tiny", SINGLE_BYTES)).collect()
        == []
    )


def test_rejects_vocabulary_missing_single_bytes():
    with pytest.raises(ValueError, match="lacks single bytes"):
        Vocabulary("partial", {b"a": 0})


def test_rejects_pattern_that_does_not_end_words_at_spaces():
    with pytest.raises(ValueError, match="doesn't end words"):
        Vocabulary("trailing", SINGLE_BYTES, r"\S+ ?|\s")


def test_rejects_pattern_that_skips_characters(spark):
    with pytest.raises(Exception, match="skips characters"):
        bpe.encode(
            documents(spark, [(1, "two words")]),
            Vocabulary("lossy", SINGLE_BYTES, r"\S+"),
        )
