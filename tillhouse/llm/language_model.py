"""Score whole documents with a gated recurrent language model trained on the corpus.

Text is tokenized on ASCII whitespace, with A-Z lowercased and an end-of-sequence (EOS) token appended. The network
predicts symbols: EOS, each of the most frequent words, and buckets of all other words hashed by their last two
bytes. A word's probability within its bucket is proportional to its smoothed corpus count, with one pseudocount
reserved for unseen words. This keeps the network size fixed while the vocabulary table grows with the corpus.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): in each phase, every task trains on its
own partition from the same initial weights, and Spark averages the results. Each document is trained on once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import sum_segments
from tillhouse.llm.recurrent import Network, NetworkShape, Trainer
from tillhouse.llm.runtime import Batches, Columns, map_batches
from tillhouse.llm.text import (
    BLOCK_BYTES,
    WHITESPACE,
    concat_bytes,
    split_words,
    text_blocks,
)
from tillhouse.llm.word_counts import select_frequent_words
from tillhouse.operators.joins import skew_safe_join
from tillhouse.sources.folders import materialize, temporary_folder

# Pseudocount for additive smoothing.
SMOOTHING = 0.1
# Maximum number of word counts to broadcast; the rest are joined. Affects performance only, not results.
MAX_FREQUENT_WORDS = 1 << 19
# (share of documents, learning rate) per phase. A short warm-up phase gives the tasks a common starting point.
TRAINING_SCHEDULE = ((1, 0.02), (7, 0.005))

# Words are never empty, so the empty string is a safe EOS sentinel.
_EOS_TOKEN = b""


@dataclass(frozen=True)
class Lexicon:
    """The frequent ``words``, their ``counts``, and the mapping from any word to a symbol ID.

    The first ``own`` words, starting with EOS, each have a dedicated slot, followed by ``groups`` suffix buckets.
    ``symbols`` ranks the slots by descending mass, so each output class holds symbols of similar frequency.
    """

    words: pa.Array
    counts: np.ndarray
    own: int
    groups: int
    symbols: np.ndarray
    masses: np.ndarray

    @property
    def end(self) -> int:
        return int(self.symbols[0])

    def spell(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode tokenized texts, appending EOS to each, and return the symbol IDs and updated text offsets."""
        word_indices = _lookup_word_indices(words, self.words[: self.own])
        slots = np.where(
            word_indices >= 0,
            word_indices,
            self.own + hash_suffixes(words, self.groups),
        )
        return np.insert(
            self.symbols[slots], offsets[1:], self.end
        ), offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class LanguageModel:
    """Language model with per-token training ``counts``, their total (``tokens``) and cardinality (``distinct``)."""

    counts: DataFrame
    tokens: int
    distinct: int
    lexicon: Broadcast[Lexicon]
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        shape: NetworkShape = NetworkShape(),
        schedule: Sequence[tuple[int, float]] = TRAINING_SCHEDULE,
        frequent: int = MAX_FREQUENT_WORDS,
    ) -> LanguageModel:
        """Train on ``text``, keeping duplicates and treating nulls as empty. Empty input yields an untrained model."""
        num_buckets = shape.symbols // 2
        ddl = "word binary, ending int, count bigint"
        counts = map_batches(
            docs.select("text"),
            lambda batches: _count_tokens(batches, num_buckets),
            ddl,
        )
        counts = materialize(
            counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
        )
        model = cls._untrained(counts, shape, frequent)
        doc_bucket = F.pmod(
            F.xxhash64("doc_id"), F.lit(sum(share for share, _ in schedule))
        )
        phase_start = 0
        for share, lr in schedule:
            phase_df = docs.filter(
                doc_bucket.between(phase_start, phase_start + share - 1)
            )
            model = replace(
                model,
                network=_train_and_average(phase_df, model.lexicon, model.network, lr),
            )
            phase_start += share
        return model

    def save(self, path: str) -> None:
        """Write the model to a new directory. The network is written last, so a partial write cannot be loaded."""
        self.counts.write.parquet(f"{path}/counts")
        network = {
            "shape": [astuple(self.network.shape)],
            "frequent": [len(self.lexicon.value.words) - 1],
            "weights": [self.network.vector],
        }
        self.counts.sparkSession.createDataFrame(pa.table(network)).write.parquet(
            f"{path}/network"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by :meth:`save`. Scores match the original; counts are read lazily from ``path``."""
        network_row = spark.read.parquet(f"{path}/network").first()
        network = Network(
            NetworkShape(*network_row.shape), np.array(network_row.weights)
        )
        model = cls._untrained(
            spark.read.parquet(f"{path}/counts"), network.shape, network_row.frequent
        )
        return replace(model, network=network)

    @classmethod
    def _untrained(
        cls, counts: DataFrame, shape: NetworkShape, frequent: int
    ) -> LanguageModel:
        """Initialize a model from token counts, leaving the network untrained."""
        num_buckets = shape.symbols // 2
        tokens, distinct = np.zeros((2, num_buckets), np.int64)
        for bucket, *totals in (
            counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
        ):
            tokens[bucket], distinct[bucket] = totals
        lexicon = _build_lexicon(
            counts,
            tokens + SMOOTHING * (distinct + 1),
            shape.symbols - num_buckets,
            frequent,
        )
        broadcast_lexicon = counts.sparkSession.sparkContext.broadcast(lexicon)
        return cls(
            counts,
            int(tokens.sum()),
            int(distinct.sum()),
            broadcast_lexicon,
            Network.untrained(shape, lexicon.masses),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the smoothed unigram baseline.
        Null text is treated as empty and scored as a single EOS token. Rows are scored independently, so IDs may
        be null or duplicated. Other columns are ignored.
        """
        broadcast_lexicon = self.lexicon
        network = self.network
        ddl = "doc_id bigint, n_tokens bigint, known bigint, log_counts double, context double, rare array<binary>"
        partial_df = map_batches(
            docs.select("doc_id", "text"),
            lambda batches: _score_batches(batches, broadcast_lexicon.value, network),
            ddl,
        )
        with temporary_folder(docs.sparkSession, "scores") as temp_dir:
            partial_df = temp_dir.materialize(
                partial_df.withColumn("row", F.monotonically_increasing_id())
            )
            rare_df = skew_safe_join(
                partial_df.select("row", F.explode("rare").alias("word")),
                self.counts,
                ["word"],
            )
            rare_df = rare_df.groupBy("row").agg(
                F.count("count").alias("rare_known"),
                F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias(
                    "rare_log_counts"
                ),
            )
            log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
            log_total = math.log10(self.tokens + SMOOTHING * (self.distinct + 1))
            scores_df = partial_df.join(rare_df, "row", "left").select(
                "doc_id",
                "n_tokens",
                (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
                (log_counts + F.col("context")).alias("score"),
            )
            return materialize(scores_df).withColumn(
                "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
            )


def hash_suffixes(words: pa.Array, num_buckets: int) -> np.ndarray:
    """Bucket each word by a multiplicative hash of its last two bytes. Words must be non-empty."""
    data, offsets = concat_bytes(words)
    suffixes = (
        data[np.maximum(offsets[1:] - 2, offsets[:-1])].astype(np.uint32) << 8
        | data[offsets[1:] - 1]
    )
    return (suffixes * np.uint32(2654435761)).astype(np.int64) * num_buckets >> 32


def _lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def _count_tokens(batches: Batches, num_buckets: int) -> Iterator[Columns]:
    for block in text_blocks(batches, 2 * BLOCK_BYTES):
        words, counts = (
            split_words(block["text"], WHITESPACE)[0].value_counts().flatten()
        )
        yield {
            "word": words,
            "ending": hash_suffixes(words, num_buckets),
            "count": counts,
        }
        yield {"word": [_EOS_TOKEN], "ending": [0], "count": [len(block)]}


def _build_lexicon(
    counts: DataFrame, bucket_masses: np.ndarray, dedicated_slots: int, frequent: int
) -> Lexicon:
    is_eos = F.col("word") == _EOS_TOKEN
    eos_row = counts.filter(is_eos).first()
    top = select_frequent_words(
        counts.filter(~is_eos), max(frequent, dedicated_slots)
    ).toArrow()
    top = top.sort_by([("count", "descending"), ("word", "ascending")])
    words = pa.concat_arrays(
        [pa.array([_EOS_TOKEN]), *top["word"].cast(pa.binary()).chunks]
    ).cast(pa.large_binary())
    word_counts = np.append(eos_row["count"] if eos_row else 0, top["count"].to_numpy())

    num_dedicated = min(dedicated_slots, len(words))
    num_buckets = len(bucket_masses)
    word_masses = word_counts[:num_dedicated] + SMOOTHING
    word_buckets = np.append(0, top["ending"].to_numpy())[:num_dedicated]
    bucket_masses = bucket_masses - np.bincount(
        word_buckets, word_masses * (word_counts[:num_dedicated] > 0), num_buckets
    )
    masses = np.concatenate(
        (word_masses, bucket_masses, np.zeros(dedicated_slots - num_dedicated))
    )
    slots_by_mass = np.argsort(-masses, kind="stable")
    return Lexicon(
        words,
        word_counts,
        num_dedicated,
        num_buckets,
        np.argsort(slots_by_mass),
        masses[slots_by_mass],
    )


def _train_and_average(
    docs: DataFrame, broadcast_lexicon: Broadcast[Lexicon], network: Network, lr: float
) -> Network:
    """Train a copy of ``network`` on each partition and average the parameters, weighted by token count."""

    def train_partition(batches: Batches) -> Iterator[Columns]:
        lexicon = broadcast_lexicon.value
        trainer = Trainer(network, lr)
        num_tokens = 0
        for block in text_blocks(batches):
            symbols, _ = lexicon.spell(*split_words(block["text"], WHITESPACE))
            trainer.learn(symbols, lexicon.end)
            num_tokens += len(symbols)
        if num_tokens:
            yield {"tokens": [num_tokens], "weights": [trainer.network.vector]}

    trained_df = map_batches(
        docs.select("text"), train_partition, "tokens bigint, weights array<float>"
    )
    weights_df = trained_df.select(
        "tokens", F.posexplode("weights").alias("place", "weight")
    )
    weighted_mean = F.sum(F.col("weight").cast("double") * F.col("tokens")) / F.sum(
        "tokens"
    )
    means = (
        weights_df.groupBy("place")
        .agg(weighted_mean.alias("mean"))
        .toArrow()
        .sort_by("place")
    )
    return Network(network.shape, means["mean"].to_numpy()) if len(means) else network


def _score_batches(
    batches: Batches, lexicon: Lexicon, network: Network
) -> Iterator[Columns]:
    """Compute the score terms that need no join: the network's contribution and the frequent-word log counts."""
    log_counts = np.append(np.log10(lexicon.counts + SMOOTHING), 0)
    log_masses = np.log(np.maximum(lexicon.masses, SMOOTHING))
    for block in text_blocks(batches, 2 * BLOCK_BYTES):
        words, offsets = split_words(block["text"], WHITESPACE)
        symbols, symbol_offsets = lexicon.spell(words, offsets)
        context_scores = (
            network.log_probabilities(symbols, symbol_offsets) - log_masses[symbols]
        )
        word_indices = _lookup_word_indices(words, lexicon.words)
        rare_positions = np.flatnonzero(word_indices < 0)
        rare_offsets = np.searchsorted(rare_positions, offsets)
        yield {
            "doc_id": block["doc_id"],
            "n_tokens": np.diff(symbol_offsets),
            "known": np.diff(offsets - rare_offsets) + (lexicon.counts[0] > 0),
            "log_counts": sum_segments(log_counts[word_indices], offsets)
            + log_counts[0],
            "context": sum_segments(context_scores, symbol_offsets) / math.log(10),
            "rare": pa.ListArray.from_arrays(rare_offsets, words.take(rare_positions)),
        }
