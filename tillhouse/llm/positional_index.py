"""A positional inverted index over a corpus, supporting phrase and proximity search.

The index is a document-partitioned Parquet table, as in a search engine. Each task splits its documents into
segments of bounded size and stores one posting list per segment and term, so building needs no shuffle and
posting lists stay bounded even for very frequent terms. A search shuffles only the posting lists of the query
terms, and each segment intersects them in order of increasing term frequency.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from tillhouse.llm.runtime import (
    Batches,
    Columns,
    iter_bounded_batches,
    map_batches,
    map_groups,
)
from tillhouse.llm.text import NON_ALPHANUMERIC, split_words, text_blocks
from tillhouse.operators.frames import union_all
from tillhouse.sources.folders import materialize

SEGMENT_BYTES = 8 << 20
# Query items are broadcast in batches of at most this many characters. Each batch scans the index once.
MAX_BATCH_CHARACTERS = 8 << 20

# Positions are relative to the segment. A row with a null term holds a document's start and end positions.
_POSTINGS_SCHEMA = "segment bigint, term binary, doc_id bigint, positions array<int>"
_DOCUMENT_SCHEMA = "segment bigint, first int, doc_id bigint, n_words bigint"
_MATCHES_SCHEMA = "matches array<struct<start: bigint, end: bigint, item_id: string>>"
_WINDOW_BATCH_SIZE = 1 << 16
_CANDIDATE_BATCH_SIZE = 1 << 19


class PositionalIndex:
    """A positional inverted index stored as Parquet at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls, docs_df: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> PositionalIndex:
        """Index each row's ``text`` by ``doc_id`` and write the index to ``path``, which must not exist yet."""
        postings_df = map_batches(
            docs_df.select("doc_id", "text"),
            lambda rows: _build_postings(rows, segment_bytes),
            _POSTINGS_SCHEMA,
        )
        postings_df.write.option("parquet.enable.dictionary", "false").option(
            "parquet.block.size", 32 << 20
        ).parquet(path)
        return cls(docs_df.sparkSession, path)

    def search(
        self,
        items_df: DataFrame,
        window_words: int,
        slop: int = 0,
        max_batch_chars: int = MAX_BATCH_CHARACTERS,
    ) -> DataFrame:
        """Search for items (``item_id``, ``text``) and return ``doc_id``, ``n_words`` and ``matches`` per indexed row.

        Each item is split into sliding windows of ``window_words`` words. A shorter item forms a single window,
        unless it is null or has no words. A window matches where its words appear in order with at most ``slop``
        intervening words in total, so 0 requires the exact phrase. ``matches`` is a sorted list of word ranges
        from ``start`` to ``end`` (exclusive), with each item's overlapping matches merged.
        """
        queries_df = items_df.select(F.col("item_id").cast("string"), "text").filter(
            F.col("text").isNotNull()
        )
        batches = iter_bounded_batches(
            queries_df, lambda item: len(item.text) + 1, max_batch_chars
        )
        result_df, *other_dfs = (
            self._search_lot(_QueryWindows.of(batch, window_words), slop)
            for batch in batches
        )
        if other_dfs:
            grouped_by_doc = union_all([result_df, *other_dfs]).groupBy(
                *result_df.drop("matches").columns
            )
            result_df = grouped_by_doc.agg(
                F.flatten(F.collect_list("matches")).alias("matches")
            )
        return result_df.select(
            "doc_id", "n_words", F.sort_array("matches").alias("matches")
        )

    def _search_lot(self, windows: _QueryWindows, slop: int) -> DataFrame:
        spark = self.postings.sparkSession
        broadcast_windows = spark.sparkContext.broadcast(windows)
        query_terms = pa.concat_arrays(
            [pa.nulls(1, pa.binary()), windows.terms.cast(pa.binary())]
        )
        terms_df = spark.createDataFrame(pa.table({"wanted": query_terms}))
        postings_df = self.postings.join(
            F.broadcast(terms_df),
            F.col("term").eqNullSafe(F.col("wanted")),
            "left_semi",
        )

        def search_segment(rows: pa.Table) -> Columns:
            return _Segment(rows, broadcast_windows.value.terms).search(
                broadcast_windows.value, slop
            )

        matches_df = materialize(
            map_groups(
                postings_df,
                ["segment"],
                search_segment,
                f"{_DOCUMENT_SCHEMA}, {_MATCHES_SCHEMA}",
            )
        )
        broadcast_windows.unpersist()
        return matches_df


def _build_postings(batches: Batches, segment_bytes: int) -> Iterator[Columns]:
    for segment_id, block in enumerate(
        text_blocks(batches, segment_bytes), TaskContext.get().partitionId() << 32
    ):
        words, offsets = split_words(block["text"], NON_ALPHANUMERIC)
        # Skip one position after each document so that even empty documents have distinct start positions.
        doc_starts = offsets[:-1] + np.arange(len(block))
        doc_lengths = np.diff(offsets)
        doc_bounds = np.column_stack((doc_starts, doc_starts + doc_lengths)).ravel()
        yield {
            "segment": np.full(len(block), segment_id),
            "term": pa.nulls(len(block)),
            "doc_id": block["doc_id"],
            "positions": pa.ListArray.from_arrays(
                2 * np.arange(len(block) + 1), doc_bounds
            ),
        }
        encoded_words = words.dictionary_encode()
        terms = encoded_words.dictionary
        term_ids = encoded_words.indices.to_numpy().astype(np.int64)
        posting_keys = term_ids << 32 | concat_ranges(doc_starts, doc_lengths)
        posting_keys.sort()
        yield {
            "segment": np.full(len(terms), segment_id),
            "term": terms,
            "doc_id": pa.nulls(len(terms)),
            "positions": pa.ListArray.from_arrays(
                sizes_to_offsets(np.bincount(term_ids)), posting_keys.astype(np.int32)
            ),
        }


@dataclass(frozen=True)
class _QueryWindows:
    """Query ``words`` encoded as indices into ``terms``, plus each window's item index, start offset and length."""

    item_ids: pa.Array
    terms: pa.Array
    words: np.ndarray
    items: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, items: list[Row], window_words: int) -> _QueryWindows:
        words, offsets = split_words(
            pa.array([item.text for item in items], pa.string()), NON_ALPHANUMERIC
        )
        encoded_words = words.dictionary_encode()
        word_counts = np.diff(offsets)
        encoded_ids = pa.array(
            [item.item_id for item in items], pa.string()
        ).dictionary_encode(null_encoding="encode")
        lengths = np.minimum(word_counts, window_words)
        window_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
        item_indices = np.repeat(encoded_ids.indices.to_numpy(), window_counts)
        starts = concat_ranges(offsets[:-1], window_counts)
        return cls(
            encoded_ids.dictionary,
            encoded_words.dictionary,
            encoded_words.indices.to_numpy(),
            item_indices,
            starts,
            lengths.repeat(window_counts),
        )

    def term(self, window_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self.words[self.firsts[window_ids] + offsets].astype(np.int64)


class _Segment:
    """One segment's documents and posting lists, with postings packed into a sorted array of term << 32 | position."""

    def __init__(self, rows: pa.Table, terms: pa.Array):
        docs = rows.filter(rows["term"].is_null())
        postings = rows.filter(rows["term"].is_valid())
        docs = docs.take(pc.sort_indices(pc.list_element(docs["positions"], 0)))
        self.number = docs["segment"][0].as_py()
        self.doc_ids = docs["doc_id"]
        self.doc_firsts, self.doc_ends = (
            pc.list_flatten(docs["positions"]).to_numpy().reshape(-1, 2).T
        )

        postings = postings.append_column(
            "number", pc.index_in(postings["term"].cast(terms.type), terms)
        ).sort_by("number")
        self.sizes = np.zeros(len(terms), np.int64)
        self.sizes[postings["number"].to_numpy()] = pc.list_value_length(
            postings["positions"]
        ).to_numpy()
        self.offsets = sizes_to_offsets(self.sizes)
        self.positions = pc.list_flatten(postings["positions"]).to_numpy()
        self.keys = np.append(
            sizes_to_segment_ids(self.sizes) << 32 | self.positions, len(terms) << 32
        )

    def search(self, windows: _QueryWindows, slop: int) -> Columns:
        spans = [np.empty((3, 0), np.int64)]
        for window_ids, candidate_starts in self._intersections(windows, slop):
            window_ids, starts, ends = self._in_order(
                windows, window_ids, candidate_starts, slop
            )
            within_doc = ends <= self.doc_ends[self._doc_at(starts)]
            spans.append(
                _merged(
                    np.stack((windows.items[window_ids], starts, ends))[:, within_doc]
                )
            )
        spans = _merged(np.hstack(spans))
        item_indices, starts, ends = spans[:, np.argsort(spans[1])]
        doc_indices = self._doc_at(starts)
        fields = [
            starts - self.doc_firsts[doc_indices],
            ends - self.doc_firsts[doc_indices],
            windows.item_ids.take(item_indices),
        ]
        matches = pa.StructArray.from_arrays(fields, ["start", "end", "item_id"])
        return {
            "segment": np.full(len(self.doc_ids), self.number),
            "first": self.doc_firsts,
            "doc_id": self.doc_ids,
            "n_words": self.doc_ends - self.doc_firsts,
            "matches": pa.ListArray.from_arrays(
                np.searchsorted(doc_indices, np.arange(len(self.doc_ids) + 1)), matches
            ),
        }

    def _intersections(
        self, windows: _QueryWindows, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield window ids and candidate starts where every word is within ``slop`` of its expected position."""
        for batch_start in range(0, len(windows.firsts), _WINDOW_BATCH_SIZE):
            lengths = windows.lengths[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            window_ids = batch_start + np.arange(len(lengths))
            # Pad shorter windows by repeating their last word.
            offsets = np.minimum(np.arange(lengths.max()), lengths[:, None] - 1)
            frequency_order = np.argsort(
                self.sizes[windows.term(window_ids[:, None], offsets)], axis=1
            )
            anchor_offsets, *other_offsets = np.take_along_axis(
                offsets, frequency_order, axis=1
            ).T
            anchor_terms = windows.term(window_ids, anchor_offsets)
            for chunk in bounded_slices(
                self.sizes[anchor_terms], _CANDIDATE_BATCH_SIZE // (slop + 1)
            ):
                sizes = self.sizes[anchor_terms[chunk]]
                rows = chunk.start + sizes_to_segment_ids(sizes)
                candidate_starts = (
                    self.positions[
                        concat_ranges(self.offsets[anchor_terms[chunk]], sizes)
                    ]
                    - anchor_offsets[rows]
                )
                for offset in other_offsets:
                    expected = candidate_starts + offset[rows]
                    within_slop = (
                        self._next(
                            windows.term(batch_start + rows, offset[rows]),
                            expected - slop,
                        )
                        <= expected + slop
                    )
                    rows = rows[within_slop]
                    candidate_starts = candidate_starts[within_slop]
                yield batch_start + rows, candidate_starts

    def _in_order(
        self,
        windows: _QueryWindows,
        window_ids: np.ndarray,
        candidate_starts: np.ndarray,
        slop: int,
    ) -> list[np.ndarray]:
        """Return window ids, starts and ends of candidates whose words appear in order within the total ``slop``."""
        window_ids = window_ids.repeat(slop + 1)
        starts = (candidate_starts[:, None] - np.arange(slop + 1)).ravel()
        ends = starts
        for offset in range(windows.lengths[window_ids].max(initial=0)):
            last_offsets = windows.lengths[window_ids] - 1
            next_ends = (
                self._next(
                    windows.term(window_ids, np.minimum(offset, last_offsets)), ends
                )
                + 1
            )
            ends = np.where(offset <= last_offsets, next_ends, ends)
            within_slop = ends - starts <= offset + 1 + (slop if offset else 0)
            window_ids = window_ids[within_slop]
            starts = starts[within_slop]
            ends = ends[within_slop]
        return [window_ids, starts, ends]

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or an out-of-range value if none."""
        base_keys = term_ids << 32
        return self.keys[np.searchsorted(self.keys, base_keys + positions)] - base_keys

    def _doc_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_firsts, positions, "right") - 1


def _merged(spans: np.ndarray) -> np.ndarray:
    """Merge each item's overlapping spans. Input and output have three rows: item indices, starts and ends."""
    item_indices, starts, ends = spans[:, np.lexsort(spans[::-1])]
    running_max_end = np.maximum.accumulate(item_indices << 32 | ends)
    group_starts = np.flatnonzero(
        (item_indices << 32 | starts) >= np.append(0, running_max_end)[:-1]
    )
    return np.stack(
        (
            item_indices[group_starts],
            starts[group_starts],
            np.maximum.reduceat(ends, group_starts),
        )
    )
