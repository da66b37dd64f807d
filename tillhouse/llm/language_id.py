"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

Each language has a byte-level context tree for prediction by partial matching (PPM), using escape method C and
full exclusion (Moffat, 1990). The statistics are frozen after training, so a byte's code length depends only on
the immediately preceding bytes, and a task looks up each distinct n-gram once per block of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import bounded_slices, sum_segments
from tillhouse.llm.runtime import (
    Batches,
    Columns,
    arrow_schema,
    map_batches,
    prepare_workers,
    release_memory_on_exit,
)
from tillhouse.llm.text import byte_lengths, concat_bytes, text_blocks

UNDETERMINED = "und"
# Maximum context length, in bytes.
ORDER = 4
# Byte budget for the labeled training sample, split evenly across languages.
SAMPLE_BYTES = 16 << 20
MAX_LANGUAGES = 500
MIN_SCORE = 0.5

# This byte never occurs in UTF-8. It pads the context at the start of a text and has a code length of zero.
_PADDING_BYTE = 0xFF
_BYTES_AT_ONCE = 1 << 21
_LEVELS_SCHEMA = """lang string, depth int, grams array<bigint>, byte_bits array<double>,
    contexts array<bigint>, escape_bits array<double>"""


@dataclass(frozen=True)
class ContextTree:
    """PPM code lengths in bits, by depth, for each observed (context, byte) pair and each context's escape.

    An n-gram is a context plus the next byte, packed into a big-endian integer. An escape excludes the bytes seen
    in its context, which shortens the remaining codes in the parent context; ``escape_bits`` includes that discount.
    """

    byte_bits: list[pd.Series]
    escape_bits: list[pd.Series]

    @classmethod
    def of(cls, counts: pd.Series, order: int) -> ContextTree:
        """Build a tree from counts of n-grams with ``order`` bytes of context."""
        byte_bits = []
        escape_bits = []
        parent_probs = None
        for depth in range(order + 1):
            gram_counts = counts.groupby(
                _last_bytes(counts.index.to_numpy(), depth + 1)
            ).sum()
            grams = gram_counts.index.to_numpy()
            contexts = grams >> 8
            distinct_counts = gram_counts.groupby(contexts).size()
            context_totals = gram_counts.groupby(contexts).sum() + distinct_counts
            if depth:
                remaining_mass = (
                    1
                    - parent_probs.loc[_last_bytes(grams, depth)]
                    .groupby(contexts)
                    .sum()
                )
            else:
                remaining_mass = 256 - distinct_counts
            parent_probs = gram_counts / context_totals.loc[contexts].to_numpy()
            byte_bits.append(-np.log2(parent_probs))
            escape_bits.append(
                np.log2(remaining_mass * context_totals / distinct_counts)
            )
        return cls(byte_bits, escape_bits)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes from longer contexts."""
        bits = np.zeros(len(grams))
        pending_indices = np.flatnonzero(_last_bytes(grams, 1) != _PADDING_BYTE)
        for depth in reversed(range(len(self.byte_bits))):
            suffixes = _last_bytes(grams[pending_indices], depth + 1)
            level_bits = self.byte_bits[depth].reindex(suffixes).to_numpy(copy=True)
            unseen = np.isnan(level_bits)
            level_bits[unseen] = (
                self.escape_bits[depth]
                .reindex(suffixes[unseen] >> 8, fill_value=0)
                .to_numpy()
            )
            bits[pending_indices] += level_bits
            pending_indices = pending_indices[unseen]
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    order: int
    trees: dict[str, ContextTree]

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = ORDER, sample_bytes: int = SAMPLE_BYTES
    ) -> LanguageIdentifier:
        """Train on whole documents with a ``lang`` and non-empty ``text``, sampled by a hash of ID and text.

        Each language's first sampling bucket is included even if it exceeds that language's share of ``sample_bytes``.
        """
        if not 0 <= order <= 6:
            raise ValueError("order must lie between 0 and 6")
        ddl = "lang string, gram bigint, count bigint"
        counts = map_batches(
            _sample_per_language(docs, sample_bytes),
            lambda batches: _count_ngrams(batches, order),
            ddl,
        )
        counts = (
            counts.groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
            .to_pandas()
        )
        counts_by_lang = counts.set_index("gram").groupby("lang")["count"]
        return cls(
            order,
            {
                lang: ContextTree.of(gram_counts, order)
                for lang, gram_counts in counts_by_lang
            },
        )

    def save(self, path: str) -> None:
        """Write the trees to a new directory as a Parquet table with one row per language and depth."""
        levels = [
            {
                "lang": lang,
                "depth": depth,
                "grams": byte_bits.index.to_numpy(),
                "byte_bits": byte_bits.to_numpy(),
                "contexts": escape_bits.index.to_numpy(),
                "escape_bits": escape_bits.to_numpy(),
            }
            for lang, tree in self.trees.items()
            for depth, (byte_bits, escape_bits) in enumerate(
                zip(tree.byte_bits, tree.escape_bits)
            )
        ]
        SparkSession.active().createDataFrame(
            pa.Table.from_pylist(levels, arrow_schema(_LEVELS_SCHEMA))
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageIdentifier:
        """Load a model written by :meth:`save`. It produces the same code lengths as the original."""
        levels = spark.read.parquet(path).toArrow().sort_by("depth").to_pandas()
        trees = {
            lang: ContextTree(
                list(map(pd.Series, lang_levels["byte_bits"], lang_levels["grams"])),
                list(
                    map(pd.Series, lang_levels["escape_bits"], lang_levels["contexts"])
                ),
            )
            for lang, lang_levels in levels.groupby("lang")
        }
        return cls(max(levels["depth"], default=ORDER), trees)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``lang_pred``, ``score`` and ``bits_per_byte`` columns, using only ``text``.

        ``score`` is the predicted language's probability, normalized over the trained languages and a raw-byte
        baseline, so it is near 0 for text that no model compresses. Ties are broken by language name, ascending.
        Text that is null or has no letters gets 'und', score 0 and null ``bits_per_byte``, as does all text if
        the model is untrained. Rows are classified independently.
        """
        prediction = self._verdict(docs.sparkSession)
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score", "bits_per_byte")}
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, or to rows containing a letter if the model is untrained."""
        if not self.trees:
            return docs.where(F.col("text").rlike(r"\p{L}"))
        return docs.where(self._verdict(docs.sparkSession)["score"] >= min_score)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the exact code length in bits of each full text (rows) under each language's model (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for rows in bounded_slices(byte_lengths(texts) + 8, _BYTES_AT_ONCE):
            for grams, offsets in _iter_ngrams(texts[rows], self.order):
                gram_indices, unique_grams = pd.factorize(grams, size_hint=1 << 17)
                for lang_index, tree in enumerate(self.trees.values()):
                    bits[rows, lang_index] += sum_segments(
                        tree.code_lengths(unique_grams).take(gram_indices), offsets
                    )
        return bits

    def _verdict(self, spark: SparkSession) -> Column:
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("struct<lang_pred: string, score: double, bits_per_byte: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            with release_memory_on_exit():
                return broadcast_model.value._verdicts(texts)

        return predict_language("text")

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        sizes = byte_lengths(texts)
        bits = self.code_lengths(texts)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        valid_rows = np.flatnonzero(has_letter & bool(self.trees))
        labels = np.full(len(texts), len(self.trees))
        scores = np.zeros(len(texts))
        bit_rates = np.full(len(texts), np.nan)
        if len(valid_rows):
            labels[valid_rows], min_bits = bits[valid_rows].argmin(axis=1), bits[
                valid_rows
            ].min(axis=1)
            candidate_bits = np.column_stack((bits, 8.0 * sizes))[valid_rows]
            scores[valid_rows] = np.exp2(
                -np.logaddexp2.reduce(min_bits[:, None] - candidate_bits, axis=1)
            )
            bit_rates[valid_rows] = min_bits / sizes[valid_rows]
        fields = [
            pa.array([*self.trees, UNDETERMINED]).take(labels),
            scores,
            pa.array(bit_rates, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "bits_per_byte"]
        )


def _last_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & ((1 << 8 * count) - 1)


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams ending at each byte of the padded texts in bounded chunks, with per-chunk text offsets."""
    data, offsets = concat_bytes(texts)
    padded = np.insert(data, np.repeat(offsets, 7), _PADDING_BYTE)
    offsets = offsets + 7 * np.arange(len(offsets))
    byte_windows = np.ndarray(offsets[-1], ">i8", padded, strides=1)
    for start in range(0, len(byte_windows), _BYTES_AT_ONCE):
        grams = _last_bytes(byte_windows[start : start + _BYTES_AT_ONCE], order + 1)
        yield grams, np.clip(offsets - start, 0, len(grams))


def _count_ngrams(batches: Batches, order: int) -> Iterator[Columns]:
    for block in text_blocks(batches):
        for lang in block["lang"].unique():
            for grams, _ in _iter_ngrams(
                block["text"].filter(pc.equal(block["lang"], lang)), order
            ):
                grams, counts = np.unique(
                    grams[_last_bytes(grams, 1) != _PADDING_BYTE], return_counts=True
                )
                yield {
                    "lang": pa.repeat(lang, len(grams)),
                    "gram": grams,
                    "count": counts,
                }


def _sample_per_language(docs: DataFrame, sample_bytes: int) -> DataFrame:
    """Hash rows into geometrically distributed buckets and take the rarest that fit each language's byte budget."""
    uniform_hash = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) + 1) / float(
        1 << 53
    )
    labeled_df = docs.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    labeled_df = labeled_df.select(
        "lang", "text", F.floor(-8 * F.log2(uniform_hash)).alias("draw")
    )
    sizes = labeled_df.groupBy("lang", "draw").agg(
        F.sum(F.octet_length("text")).alias("bytes")
    )
    sizes = (
        sizes.limit(MAX_LANGUAGES * (8 * 53 + 1) + 1)
        .toArrow()
        .to_pandas()
        .sort_values("draw", ascending=False)
    )
    num_languages = sizes["lang"].nunique()
    if num_languages > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not num_languages:
        return labeled_df.select("lang", "text")
    within_budget = (
        sizes.groupby("lang")["bytes"].cumsum() <= sample_bytes / num_languages
    )
    min_bucket_by_lang = (
        sizes[within_budget | ~sizes["lang"].duplicated()].groupby("lang")["draw"].min()
    )
    min_bucket = F.create_map(
        *(F.lit(value) for pair in min_bucket_by_lang.items() for value in pair)
    )[F.col("lang")]
    return labeled_df.where(F.col("draw") >= min_bucket).select("lang", "text")
