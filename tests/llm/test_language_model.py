"""Test the recurrent language model against a sequential reference, numerical gradients and held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.language_model import LanguageModel
from tillhouse.llm.recurrent import Network, NetworkShape
from tillhouse.sources.folders import intermediate_cleanup_scope

SMALL_SHAPE = NetworkShape(hidden=5, embedding=3, classes=4, class_size=6)
END = 0


def make_random_network() -> Network:
    return Network(
        SMALL_SHAPE,
        np.random.default_rng(1).normal(0, 0.6, Network(SMALL_SHAPE).vector.shape),
    )


def reference_log_probabilities(
    network: Network, symbols: list[int], end_symbol: int = END
) -> list[float]:
    """Compute log probabilities for a single text, one symbol at a time, in double precision."""
    state, log_probs = np.zeros(network.shape.hidden), []
    for previous, symbol in zip([end_symbol, *symbols], symbols):
        input_proj = np.split(
            network.from_input @ network.embedding[previous].astype(float)
            + network.bias[:, 0],
            3,
        )
        state_proj = np.split(network.from_state @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-2 * (input_proj[gate] + state_proj[gate])))
            for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id, member_id = divmod(symbol, network.shape.class_size)
        layers = (network.to_class, network.to_member[class_id])
        class_exp, member_exp = (
            np.exp(layer @ np.append(state, 1)) for layer in layers
        )
        log_probs.append(
            math.log(
                class_exp[class_id]
                / class_exp.sum()
                * member_exp[member_id]
                / member_exp.sum()
            )
        )
    return log_probs


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def reference_unigram_score(
    tokens: list[bytes], counts: Counter
) -> tuple[int, int, float]:
    total = counts.total() + 0.1 * (len(counts) + 1)
    n_known = sum(token in counts for token in tokens)
    return (
        len(tokens),
        n_known,
        sum(math.log10((counts[token] + 0.1) / total) for token in tokens),
    )


def test_batched_scoring_preserves_hidden_state_across_windows():
    rng = random.Random(1)
    network = make_random_network()
    texts = [
        [*rng.choices(range(1, SMALL_SHAPE.symbols), k=length), END]
        for length in (3, 0, 6000, 40, 40, 2500)
    ]
    actual = network.log_probabilities(
        np.concatenate(texts), sizes_to_offsets([len(text) for text in texts])
    )
    expected = [
        value for text in texts for value in reference_log_probabilities(network, text)
    ]
    assert actual == pytest.approx(expected, abs=1e-4)


def test_backpropagation_matches_numerical_gradient():
    network = make_random_network()
    batch = [[[3, 9, END], [20, 3, END]], [[7, 23, 1, 7, 12, END]]]
    targets = np.array([np.concatenate(texts) for texts in batch]).T
    inputs = np.roll(targets, 1, axis=0)
    gradient, _ = network.gradient(
        inputs, targets, (inputs != END).astype(np.float32), np.ones((5, 2), np.float32)
    )

    def compute_loss(delta: np.ndarray) -> float:
        perturbed = Network(SMALL_SHAPE, network.vector + delta)
        return -sum(
            sum(reference_log_probabilities(perturbed, text))
            for texts in batch
            for text in texts
        )

    numerical_grad = [
        (compute_loss(step) - compute_loss(-step)) / 2e-3
        for step in 1e-3 * np.eye(len(network.vector))
    ]
    assert gradient.vector == pytest.approx(numerical_grad, abs=2e-3)


def test_job_matches_reference_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark, corpus_data
):
    texts = dict(
        queries.read_table(spark, corpus_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokenize(texts[doc_id])
    )

    rows = queries.language_model_scores(spark, corpus_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            counts.total(),
        )
        baseline = reference_unigram_score(tokenize(texts[row.doc_id]), counts)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            baseline
        ) and row.score < 0
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_edge_case_scores_combine_network_and_word_emission_probabilities(spark):
    training_texts = [generate_text(seed, 80) for seed in range(20)]
    counts = Counter(token for text in training_texts for token in tokenize(text))
    model = LanguageModel.fit(
        with_conflicting_columns(documents(spark, enumerate(training_texts))),
        SMALL_SHAPE,
        frequent=30,
    )
    lexicon = model.lexicon.value

    def encode_tokens(tokens: list[bytes]) -> list[int]:
        return lexicon.spell(
            pa.array(tokens[:-1], pa.large_binary()), np.array([0, len(tokens) - 1])
        )[0].tolist()

    # Each suffix group reserves a pseudocount for unseen words, so each symbol's word probabilities sum to one.
    symbol_totals = Counter(
        dict.fromkeys(
            lexicon.symbols[lexicon.own : lexicon.own + lexicon.groups].tolist(), 0.1
        )
    )
    vocabulary = sorted(counts, reverse=True)
    for token, symbol in zip(vocabulary, encode_tokens(vocabulary)):
        symbol_totals[symbol] += counts[token] + 0.1

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        tokens = tokenize(text)
        symbols = encode_tokens(tokens)
        emission_score = sum(
            math.log10((counts[token] + 0.1) / symbol_totals[symbol])
            for token, symbol in zip(tokens, symbols)
        )
        network_score = sum(
            reference_log_probabilities(model.network, symbols, lexicon.end)
        ) / math.log(10)
        return (
            doc_id or 0,
            *reference_unigram_score(tokens, counts),
            emission_score + network_score,
        )

    rows = make_edge_case_documents()
    actual = (
        model.score(with_conflicting_columns(documents(spark, rows)))
        .fillna(0)
        .drop("perplexity")
        .collect()
    )
    assert np.array(sorted(actual)) == pytest.approx(
        np.array(sorted(build_expected_row(*row) for row in rows)), rel=1e-5
    )


def test_model_learns_context_beyond_previous_word(spark):
    rng = random.Random(2)
    phrases = ["left then then west", "right then then east"]
    training_texts = [" ".join(rng.choices(phrases, k=30)) for _ in range(64)]
    model = LanguageModel.fit(
        documents(spark, enumerate(training_texts)), schedule=[(1, 0.05), (1, 0.02)]
    )
    eval_texts = [phrases[0], "left then then east"]
    scores = dict(
        model.score(documents(spark, enumerate(eval_texts)))
        .select("doc_id", "score")
        .collect()
    )
    assert scores[0] > scores[1] + 0.5


def test_untrained_model_treats_all_tokens_as_unknown(spark):
    model = LanguageModel.fit(documents(spark, []), SMALL_SHAPE)
    (row,) = model.score(documents(spark, [(1, "two words")])).collect()
    assert (model.tokens, row.n_tokens, row.n_known, row.base_score) == (
        0,
        3,
        0,
        0,
    ) and row.score < 0
    assert model.score(documents(spark, [])).isEmpty()


def test_save_and_load_preserve_scores_after_intermediate_cleanup(spark, tmp_path):
    docs = documents(
        spark,
        enumerate([None, "unseen", *(generate_text(seed, 80) for seed in range(20))]),
    )
    with intermediate_cleanup_scope():
        fitted = LanguageModel.fit(docs.filter("doc_id > 5"), SMALL_SHAPE, frequent=30)
        fitted.save(f"{tmp_path}/model")
        expected = sorted(fitted.score(docs).collect())
    actual = sorted(
        LanguageModel.load(spark, f"{tmp_path}/model").score(docs).collect()
    )
    assert np.array(actual) == pytest.approx(np.array(expected))
