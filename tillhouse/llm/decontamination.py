"""Detect and drop training documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.positional_index import PositionalIndex
from tillhouse.llm.selection import filter_by_ids, exclude_by_ids
from tillhouse.sources.folders import materialize, temporary_folder

WINDOW_WORDS = 13
# A document is contaminated if benchmark matches cover at least 1 / CONTAMINATION_DENOMINATOR of its words.
CONTAMINATION_DENOMINATOR = 20


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    threshold_denominator: int = CONTAMINATION_DENOMINATOR,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, ``n_hit``, ``item_ids`` and ``contaminated`` for each document.

    ``n_hit`` counts the words covered by the ``matches`` from :meth:`PositionalIndex.search`. Null and empty texts
    have no words and are never flagged, and an empty benchmark flags nothing. Rows are evaluated independently, so
    ids may be null or duplicated. Other columns are ignored. Benchmark rows that share an id form one item; items
    with a null id count towards ``n_hit`` but are omitted from ``item_ids``. To check several benchmarks, reuse
    one index and call :func:`flag_contaminated`.
    """
    with temporary_folder(docs.sparkSession, "postings") as temp_folder:
        search_results = PositionalIndex.build(docs, temp_folder.path).search(
            benchmark, window_words, slop
        )
    return flag_contaminated(search_results, threshold_denominator)


def flag_contaminated(
    search_results: DataFrame, threshold_denominator: int = CONTAMINATION_DENOMINATOR
) -> DataFrame:
    """Add ``n_hit``, ``item_ids`` (sorted as strings) and ``contaminated`` to the search results."""
    item_ids = F.sort_array(F.array_distinct(F.array_compact("matches.item_id")))
    hit_counts = search_results.withColumns(
        {"n_hit": _count_covered_words(F.col("matches")), "item_ids": item_ids}
    )
    return hit_counts.withColumn(
        "contaminated",
        (F.col("n_hit") > 0)
        & (threshold_denominator * F.col("n_hit") >= F.col("n_words")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop contaminated rows, preserving all columns.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    by_id = detect_contamination(docs, benchmark, window_words).groupBy("doc_id")
    by_id = by_id.agg(
        F.bool_or("contaminated").alias("flagged"),
        F.bool_or(~F.col("contaminated")).alias("partly_clean"),
    )
    flagged_ids = materialize(by_id.filter("flagged"))
    clean_docs = exclude_by_ids(docs, flagged_ids)
    ambiguous_ids = flagged_ids.filter("partly_clean")
    if ambiguous_ids.isEmpty():
        return clean_docs
    # These ids are shared by clean and contaminated rows, so re-evaluate those rows under unique surrogate keys.
    ambiguous_docs = filter_by_ids(docs, ambiguous_ids).select(
        F.struct("*").alias("row")
    )
    rekeyed_docs = materialize(
        ambiguous_docs.withColumn("doc_id", F.monotonically_increasing_id())
    ).select("*", "row.text")
    return clean_docs.unionByName(
        drop_contaminated(rekeyed_docs, benchmark, window_words).select("row.*")
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        newly_covered = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["words"] + newly_covered).alias("words"), max_end.alias("reach")
        )

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, F.struct(zero.alias("words"), zero.alias("reach")), merge_span
    )["words"]
