"""Test code lengths against a reference PPM coder, and accuracy on held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import get_physical_plan
from tests.llm.made_up import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import language_id, queries
from tillhouse.llm.language_id import LanguageIdentifier

TRAINING_ROWS = [
    (seed, generate_text(seed, 60, lang), lang)
    for lang in SYLLABLES
    for seed in range(6)
]


def iter_byte_contexts(text: str):
    """Yield (contexts, byte) for each byte, with contexts ordered from longest to empty."""
    padded = b"\xff" * 4 + text.encode()
    return (
        ([padded[pos - order : pos] for order in range(4, -1, -1)], padded[pos])
        for pos in range(4, len(padded))
    )


def reference_code_length(text: str, training_texts: list[str]) -> float:
    context_counts = defaultdict(Counter)
    for contexts, byte in (
        pair
        for training_text in training_texts
        for pair in iter_byte_contexts(training_text)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_byte_contexts(text):
        excluded = set()
        for counts in (
            context_counts[context] for context in contexts if context in context_counts
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            excluded.update(counts)
            if byte in counts:
                break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark) -> LanguageIdentifier:
    invalid_rows = [(90, None, "north"), (91, "", "west"), (None, "unlabelled", None)]
    return LanguageIdentifier.fit(
        with_conflicting_columns(documents(spark, TRAINING_ROWS + invalid_rows))
    )


def test_code_lengths_match_reference_across_chunk_boundaries(model, monkeypatch):
    monkeypatch.setattr(language_id, "_BYTES_AT_ONCE", 100)
    texts = [
        generate_text(77, 40),
        "",
        "k",
        "Unseen ☃ bytes",
        generate_text(78, 5, "south") + generate_text(79, 5),
    ]
    training_corpora = [
        [text for _, text, label in TRAINING_ROWS if label == lang]
        for lang in model.trees
    ]
    expected = [
        [reference_code_length(text, corpus) for corpus in training_corpora]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"kari", b"\xff\xff\xff\xff", b"zzzk", b"????"])
def test_byte_probabilities_sum_to_one(model, context):
    # The padding byte costs zero bits, so substitute another unseen byte for it.
    ngrams = np.array(
        [int.from_bytes(context + bytes([byte])) for byte in [*range(255), 254]]
    )
    assert np.exp2(-model.trees["north"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_job_is_accurate_on_held_out_documents(spark, corpus_data):
    labels = dict(
        queries.read_table(spark, corpus_data, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    result_df = queries.predicted_languages(spark, corpus_data)
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == labels[row.doc_id]
                for row in rows
                if row.held_out and labels[row.doc_id]
            ]
        )
        > 0.97
    )
    assert get_physical_plan(result_df).count(
        "identified("
    ) == 1 and "Exchange" not in get_physical_plan(result_df)


def test_edge_case_rows_are_undetermined_iff_text_has_no_letters(spark, model):
    rows = make_edge_case_documents()
    predictions = model.identify(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert Counter(row[:2] for row in predictions) == Counter(rows)
    for row in predictions:
        if any(character.isalpha() for character in row.text or ""):
            assert (
                row.lang_pred in SYLLABLES
                and 0 <= row.score <= 1
                and row.bits_per_byte > 0
            )
        else:
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)


def test_drops_unknown_languages_regardless_of_label(spark, model):
    rows = [
        (1, generate_text(50, 9), "south"),
        (2, generate_text(51, 9, "south")),
        (3, "Совсем другой язык", "north"),
        (4, "42"),
        (5,),
    ]
    assert [
        row.doc_id for row in model.keep_identified(documents(spark, rows)).collect()
    ] == [1, 2]


def test_ties_are_broken_by_language_name(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    row = LanguageIdentifier.fit(docs).identify(docs).first()
    assert row.lang_pred == "a" and row.score == pytest.approx(0.5)


def test_sampling_respects_size_limit_and_keeps_rare_languages(spark):
    docs = documents(
        spark,
        [
            *((doc_id, "x" * 100, "common") for doc_id in range(500)),
            (500, "y" * 100, "rare"),
        ],
    )
    sizes = dict(
        language_id._sample_per_language(docs, 10_000)
        .groupBy("lang")
        .agg(F.sum(F.length("text")))
        .collect()
    )
    assert 3000 < sizes["common"] <= 5000 and sizes["rare"] == 100


def test_untrained_model_predicts_undetermined_but_keeps_texts_with_letters(spark):
    untrained = LanguageIdentifier.fit(documents(spark, []))
    docs = documents(spark, [(1, "words"), (2, "42")])
    assert {row.lang_pred for row in untrained.identify(docs).collect()} == {"und"}
    assert [row.doc_id for row in untrained.keep_identified(docs).collect()] == [1]
    assert untrained.identify(documents(spark, [])).collect() == []


@pytest.mark.parametrize("training", [TRAINING_ROWS, []], ids=["trained", "untrained"])
def test_save_and_load_preserve_predictions(spark, tmp_path, training):
    fitted = LanguageIdentifier.fit(documents(spark, training), order=2)
    docs = documents(spark, make_edge_case_documents())
    fitted.save(f"{tmp_path}/model")
    loaded = LanguageIdentifier.load(spark, f"{tmp_path}/model")
    assert loaded.identify(docs).collect() == fitted.identify(docs).collect()
