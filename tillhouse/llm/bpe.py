"""Byte-level BPE tokenization with merges implemented as Spark SQL folds.

Merges run in higher-order functions against a literal rank map, and only on distinct words. A bounded number
of frequent words are encoded once and broadcast. The remaining words are encoded inline, once per document.
As a result, only word counts are shuffled, never texts or token ids.

Python only handles pre-tokenization and the id lookup for frequent words. Pre-tokenization cannot run in the
JVM because Java's Unicode classes are older than the ones the split patterns target.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import sizes_to_offsets, sizes_to_segment_ids
from tillhouse.llm.runtime import Batches, Columns, map_batches, release_memory_on_exit
from tillhouse.llm.text import byte_lengths, concat_bytes
from tillhouse.llm.vocabulary import Vocabulary
from tillhouse.llm.word_counts import select_frequent_words
from tillhouse.sources.folders import temporary_folder

# Maximum number of words to broadcast with their token ids. Affects performance only, not results.
MAX_FREQUENT_WORDS = 500_000

# Spark map lookups are linear scans, so the ranks are hash-bucketed into many small maps.
_RANK_BUCKETS = 1 << 14
# Merging one pair at a time is quadratic. Above this threshold, all pairs with the best rank are merged at once.
_MANY_PARTS_THRESHOLD = 64
# Longer words are merged in windows. Each overlap (in bytes) is tried until all adjacent windows share a token.
_LONG_WORD_BYTES = 128
_WINDOW_OVERLAPS = (32, 256, 4096)
# Runs of precomputed ids, the document's distinct rare words, and the rare word index after each run but the last.
_PARTIAL_ENCODING_SCHEMA = (
    "struct<runs: array<array<int>>, rare_words: array<binary>, gaps: array<int>>"
)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, frequent: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, matching tiktoken without special tokens.

    Null or empty text yields no ids, and invalid UTF-8 is read as U+FFFD. Rows are encoded independently,
    including duplicates. All input columns are preserved, except that an existing ``ids`` is overwritten.
    """
    frequent_broadcast = docs.sparkSession.sparkContext.broadcast(
        _encode_frequent_words(docs, vocabulary, frequent)
    )
    pattern = vocabulary.pattern

    @F.arrow_udf(_PARTIAL_ENCODING_SCHEMA)
    def partially_encode_udf(texts: pa.Array) -> pa.Array:
        with release_memory_on_exit():
            return _partially_encode(texts, pattern, frequent_broadcast.value)

    def complete_encoding(partial: Column) -> Column:
        def interleave_rare_ids(rare_ids: Column) -> Column:
            def pair_with_rare_ids(run: Column, gap: Column) -> Column:
                return F.array(run, F.coalesce(rare_ids[gap], F.array()))

            return F.zip_with(partial["runs"], partial["gaps"], pair_with_rare_ids)

        rare_ids = F.transform(
            partial["rare_words"], lambda word: encode_word(word, vocabulary)
        )
        # Flatten outside the lambdas so that generated code copies the ids without boxing.
        return F.flatten(F.flatten(_let(rare_ids, interleave_rare_ids)))

    return docs.withColumn(
        "ids", partially_encode_udf(F.make_valid_utf8("text"))
    ).withColumn("ids", complete_encoding(F.col("ids")))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null input returns null; out-of-vocabulary ids raise an error."""
    tokens = [None] * (max(vocabulary.ranks.values()) + 1)
    for token, rank in vocabulary.ranks.items():
        tokens[rank] = base64.b64encode(token).decode()
    # Casts between binary and string preserve the bytes, and only strings can be concatenated in linear time.
    token_lookup = _large_literal(tokens, "array<binary>").cast("array<string>")
    unknown_id_error = F.raise_error(
        f"An id is not in the vocabulary {vocabulary.name}"
    )
    return F.array_join(
        F.transform(
            ids, lambda rank: F.coalesce(F.get(token_lookup, rank), unknown_id_error)
        ),
        "",
    ).cast("binary")


def encode_word(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode a non-empty binary word as token ids, applying BPE merges unless the whole word is already a token."""
    buckets: list[dict[str, int]] = [{} for _ in range(_RANK_BUCKETS)]
    for token, rank in vocabulary.ranks.items():
        token_hex = token.hex().upper()
        buckets[zlib.crc32(token_hex.encode()) % _RANK_BUCKETS][token_hex] = rank
    # JSON keys cannot hold arbitrary bytes, so tokens and words are hex-encoded (two digits per byte).
    rank_map = _large_literal(buckets, "array<map<string,int>>").cast(
        "array<map<binary,int>>"
    )
    return _let(
        rank_map,
        lambda ranks: _let(
            F.hex(word).cast("binary"), lambda digits: _WordMerger(digits, ranks).ids()
        ),
    )


class _WordMerger:
    """Builds the fold expression that applies BPE merges to one hex-encoded word.

    The fold state holds the token boundaries (``cuts``), the rank of the pair starting at each boundary
    (``ranks``), and the 1-based position of the next pair to merge (``best``), which is null when no merges remain.
    """

    def __init__(self, digits: Column, rank_map: Column):
        self.digits = digits
        self.rank_map = rank_map

    def ids(self) -> Column:
        start, end = F.lit(1), F.length(self.digits) + 1
        is_short = F.length(self.digits) <= 2 * _LONG_WORD_BYTES
        merged_ids = F.when(is_short, self._merged(start, end, self._rank)).otherwise(
            self._long_word_ids(end)
        )
        return _let(
            self._rank(start, end),
            lambda word_rank: F.when(word_rank.isNull(), merged_ids).otherwise(
                F.array(word_rank)
            ),
        )

    def _merged(
        self, start: Column, end: Column, map_span: Callable[[Column, Column], Column]
    ) -> Column:
        """Run BPE on a slice of the word in isolation and apply ``map_span`` to each token's start and end."""

        def map_tokens(state: Column) -> Column:
            boundaries = state["cuts"]
            return F.transform(
                F.array_remove(boundaries, start),
                lambda boundary, i: map_span(boundaries[i], boundary),
            )

        byte_boundaries = F.sequence(start, end, F.lit(2))
        return F.aggregate(
            byte_boundaries, self._ranked(byte_boundaries), self._step, map_tokens
        )

    def _long_word_ids(self, end: Column) -> Column:
        """Encode a long word in half-overlapping windows, in time linear in the number of windows.

        The final attempt falls back to a single window covering the whole word.
        """

        def try_overlap(acc: Column, overlap: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(end - overlap - 1, F.lit(1)), overlap
            )
            windows = F.transform(
                starts,
                lambda start: self._merged(
                    start, F.least(start + 2 * overlap, end), _pack_span
                ),
            )
            return F.coalesce(acc, _let(windows, _stitch_windows))

        overlaps = F.array(
            *(F.lit(2 * overlap) for overlap in _WINDOW_OVERLAPS), F.length(self.digits)
        )
        spans = F.aggregate(overlaps, F.lit(None).cast("array<bigint>"), try_overlap)
        return F.transform(spans, lambda span: self._rank(*_unpack_span(span)))

    def _rank(self, start: Column, end: Column) -> Column:
        token = F.substring(self.digits, start, end - start)
        return _let(
            token,
            lambda token: self.rank_map[F.crc32(token).bitwiseAND(_RANK_BUCKETS - 1)][
                token
            ],
        )

    def _ranked(self, boundaries: Column) -> Column:
        def rank_pairs(boundaries: Column) -> Column:
            return _state(
                boundaries,
                F.transform(
                    boundaries,
                    lambda boundary, i: self._rank(boundary, F.get(boundaries, i + 2)),
                ),
            )

        return _let(boundaries, rank_pairs)

    def _step(self, state: Column, _: Column) -> Column:
        when_finished = F.when(state["best"].isNull(), state)
        has_few_parts = F.size(state["cuts"]) <= _MANY_PARTS_THRESHOLD
        return when_finished.when(has_few_parts, self._merge_first(state)).otherwise(
            self._merge_all(state)
        )

    def _merge_first(self, state: Column) -> Column:
        boundaries = state["cuts"]
        ranks = state["ranks"]
        best = state["best"]

        def update_rank(boundary: Column, i: Column) -> Column:
            unchanged_rank = F.when(i >= best, ranks[i + 1]).when(
                i < best - 2, ranks[i]
            )
            return unchanged_rank.otherwise(
                self._rank(boundary, F.get(boundaries, i + 3))
            )

        remaining = F.array_remove(boundaries, boundaries[best])
        return _state(remaining, F.transform(remaining, update_rank))

    def _merge_all(self, state: Column) -> Column:
        """Merge all non-overlapping pairs with the best rank in one step.

        This is equivalent to merging left to right, because training ranks a token after both of its components.
        """
        boundaries, ranks = state["cuts"], state["ranks"]

        def has_best_rank(i: Column) -> Column:
            return F.get(ranks, i).eqNullSafe(ranks[state["best"] - 1])

        indices = F.sequence(state["best"] - 1, F.size(ranks) - 1)
        run_starts = F.filter(
            indices, lambda i: has_best_rank(i) & ~has_best_rank(i - 1)
        )
        run_ends = F.filter(indices, lambda i: has_best_rank(i) & ~has_best_rank(i + 1))
        pair_indices = F.flatten(
            F.zip_with(
                run_starts,
                run_ends,
                lambda first, last: F.sequence(first, last, F.lit(2)),
            )
        )
        return self._ranked(
            F.array_except(
                boundaries, F.transform(pair_indices, lambda i: boundaries[i + 1])
            )
        )


def _pack_span(start: Column, end: Column) -> Column:
    """Pack a token's start and end positions into one bigint that sorts by start."""
    return F.shiftleft(start.cast("bigint"), 32) + end


def _unpack_span(span: Column) -> tuple[Column, Column]:
    return F.shiftright(span, 32).cast("int"), span.bitwiseAND(0x7FFFFFFF).cast("int")


def _stitch_windows(windows: Column) -> Column:
    """Combine the token spans of adjacent windows at a shared token. Return null if any adjacent pair shares none.

    The result is exact. The first merge across a boundary would also occur with its two tokens in isolation, and
    therefore in any window containing both. Every pair of adjacent tokens in the result is adjacent in some window.
    """

    def stitch_at(shared_spans: Column) -> Column:
        def trim_window(spans: Column, i: Column) -> Column:
            lower = F.get(shared_spans, i - 1)
            upper = F.get(shared_spans, i)
            return F.filter(
                spans, lambda span: ~((span < lower) | (span >= upper)).eqNullSafe(True)
            )

        return F.when(
            F.forall(shared_spans, F.isnotnull),
            F.flatten(F.transform(windows, trim_window)),
        )

    next_windows = F.slice(windows, 2, F.size(windows) - 1)
    return _let(
        F.transform(
            next_windows,
            lambda spans, i: F.array_min(F.array_intersect(windows[i], spans)),
        ),
        stitch_at,
    )


def _state(boundaries: Column, ranks: Column) -> Column:
    def build_state(ranks: Column) -> Column:
        best = F.array_position(ranks, F.array_min(ranks)).cast("int")
        return F.struct(
            boundaries.alias("cuts"), ranks.alias("ranks"), best.alias("best")
        )

    return _let(ranks, build_state)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, using a fold over an empty array as a let binding.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def _large_literal(value: object, schema: str) -> Column:
    """Send a large constant to the JVM as one JSON string, which the optimizer folds into a single literal."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), schema)


def _encode_frequent_words(
    docs: DataFrame, vocabulary: Vocabulary, limit: int
) -> pa.Table:
    """Build a lookup table of ``word`` and ``ids`` for up to ``limit`` of the most frequent words."""

    def count_words(
        batches: Batches, pattern: str = vocabulary.pattern
    ) -> Iterator[Columns]:
        for batch in batches:
            words, codes, _ = _pretokenize(batch["text"], pattern)
            yield {"word": words, "count": np.bincount(codes)}

    counts = map_batches(
        docs.select(F.make_valid_utf8("text").alias("text")),
        count_words,
        "word binary, count bigint",
    )
    with temporary_folder(docs.sparkSession, "bpe") as temp_folder:
        counts = temp_folder.materialize(
            counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        encoded = select_frequent_words(counts, limit).select(
            "word", encode_word(F.col("word"), vocabulary).alias("ids")
        )
        return encoded.toArrow().combine_chunks()


def _pretokenize(
    texts: pa.Array, pattern: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into dictionary-encoded words.

    Returns the distinct words, the code of each word occurrence, and each text's offset into the codes. Texts are
    first chunked at guaranteed word boundaries, so the regex runs only once over each distinct chunk.
    """
    data, offsets = concat_bytes(texts)
    is_boundary = _find_safe_word_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    chunks = chunks.dictionary_encode()

    # Batch consecutive distinct chunks into one regex call when they meet at a safe word boundary.
    chunk_bytes, chunk_offsets = concat_bytes(chunks.dictionary)
    batch_offsets = chunk_offsets[
        ~_find_safe_word_boundaries(chunk_bytes)[chunk_offsets]
    ].tolist()
    find_words = regex.compile(pattern).findall
    words = []
    for start, end in zip(batch_offsets, batch_offsets[1:]):
        words += find_words(chunk_bytes[start:end].tobytes().decode(), concurrent=False)
    words = pa.array(words, pa.binary())
    encoded = words.dictionary_encode()
    word_offsets = sizes_to_offsets(byte_lengths(words))
    if word_offsets[-1] != chunk_offsets[-1]:
        raise ValueError(
            "The split pattern skips characters, so the text could not be decoded again"
        )
    chunk_codes = pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, chunk_offsets), encoded.indices
    ).take(chunks.indices)
    return (
        encoded.dictionary,
        chunk_codes.flatten().to_numpy(),
        chunk_codes.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
    )


def _find_safe_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that fall between a visible ASCII character and a following space."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[:-1].view(np.int8) > ord(" ")) & (data[1:] == ord(" "))
    return is_boundary


def _partially_encode(texts: pa.Array, pattern: str, frequent: pa.Table) -> pa.Array:
    words, codes, offsets = _pretokenize(texts, pattern)
    known_ids = (
        frequent["ids"]
        .take(pc.index_in(words, frequent["word"]))
        .combine_chunks()
        .take(codes)
    )
    rare_positions = np.flatnonzero(known_ids.is_null())
    run_offsets = known_ids.offsets.to_numpy()[
        np.sort(np.concatenate((offsets, rare_positions)))
    ]
    gap_offsets = np.searchsorted(rare_positions, offsets)

    doc_indices = sizes_to_segment_ids(np.diff(gap_offsets))
    doc_word_keys, gaps = np.unique(
        doc_indices << 32 | codes[rare_positions], return_inverse=True
    )
    rare_word_offsets = np.searchsorted(doc_word_keys, np.arange(len(offsets)) << 32)
    runs = pa.ListArray.from_arrays(run_offsets, known_ids.flatten())
    fields = {
        "runs": pa.ListArray.from_arrays(gap_offsets + np.arange(len(offsets)), runs),
        "rare_words": pa.ListArray.from_arrays(
            rare_word_offsets, words.take(doc_word_keys.astype(np.int32))
        ),
        "gaps": pa.ListArray.from_arrays(
            gap_offsets, pa.array(gaps - rare_word_offsets[doc_indices], pa.int32())
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
