"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

An update processes only the changed rows: they are aggregated to one row per group and added to the stored
totals without rescanning earlier documents. Addition is commutative, so batches may arrive in any order.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.runtime import Batches, Columns, map_batches
from tillhouse.llm.text import iter_strings
from tillhouse.llm.vocabulary import Vocabulary
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources.folders import Folder, WorkFolder

GROUP = ["source", "lang", "tokenizer_version"]
MEASURES = ["n_docs", "n_bytes", "n_tokens"]
_TOTALS_SCHEMA = ", ".join(
    [*(f"{name} string" for name in GROUP), *(f"{name} bigint" for name in MEASURES)]
)


@dataclass
class _TokenCounter:
    """Token counter that lazily builds its encoders once per worker."""

    vocabulary: Vocabulary

    def count(self, text: str) -> int:
        try:
            return len(self._of_texts.encode(text, disallowed_special=()))
        except ValueError:
            # tiktoken's regex engine fails on a million consecutive whitespace characters, so pre-tokenize here.
            words = regex.findall(self.vocabulary.pattern, text)
            return sum(len(self._of_words.encode_ordinary(word)) for word in words)

    @cached_property
    def _of_texts(self) -> tiktoken.Encoding:
        return self._encoding(self.vocabulary.pattern)

    @cached_property
    def _of_words(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        name = self.vocabulary.name
        ranks = self.vocabulary.ranks
        return tiktoken.Encoding(
            name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def count_tokens(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``n_bytes``, ``n_tokens`` and ``tokenizer_version`` for each row.

    Null text is treated as empty and has zero tokens. Rows are not deduplicated, and extra columns are ignored.
    """
    broadcast_counter = docs_df.sparkSession.sparkContext.broadcast(
        _TokenCounter(vocabulary)
    )

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            counts = [
                broadcast_counter.value.count(text)
                for text in iter_strings(batch["text"])
            ]
            yield {**dict(zip(batch.schema.names, batch.columns)), "n_tokens": counts}

    input_df = docs_df.select(
        "doc_id",
        "source",
        "lang",
        "text",
        F.zeroifnull(F.octet_length("text")).alias("n_bytes"),
    )
    counts_df = map_batches(
        input_df,
        count_partition,
        "doc_id bigint, source string, lang string, n_bytes bigint, n_tokens bigint",
    )
    return counts_df.withColumn("tokenizer_version", F.lit(vocabulary.version))


def inserted(counts: DataFrame) -> DataFrame:
    """Return positive deltas for documents inserted into the corpus."""
    return _to_signed_deltas(counts, 1)


def deleted(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _to_signed_deltas(counts, -1)


def compute_update_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return deltas for documents whose counts or grouping keys have changed."""
    return deleted(before_df).unionByName(inserted(after_df))


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    measure_cols = {
        "n_docs": F.lit(1),
        "n_bytes": F.zeroifnull("n_bytes"),
        "n_tokens": F.zeroifnull("n_tokens"),
    }
    return counts.select(
        *GROUP,
        *((sign * measure_cols[name].cast("bigint")).alias(name) for name in MEASURES),
    )


class TokenRollup:
    """Token totals stored in a folder. Each commit writes a snapshot, then a numbered commit file pointing to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def totals(self) -> DataFrame:
        """Return one row per group, omitting all-zero groups. A null source or language forms its own group."""
        return self._totals_of(self._last_commit())

    def commit(self, batch_id: str | int, deltas_df: DataFrame) -> bool:
        """Add a batch of deltas all at once, unless its id was committed before; returns whether it was added.

        So a failed job, or ``foreachBatch``, can simply offer it again. If another writer commits meanwhile, this one
        fails with FileExistsError and leaves the totals as they are.
        """
        batch_hash = hashlib.sha256(str(batch_id).encode()).hexdigest()
        last_commit = self._last_commit()
        # A commit file records only its own batch, so persist that batch's marker before starting the next commit.
        if last_commit and not self.folder.has(f"batch-{last_commit['batch']}"):
            self.folder.publish_text(f"batch-{last_commit['batch']}", "")
        if self.folder.has(f"batch-{batch_hash}"):
            return False

        combined_df = self._totals_of(last_commit).unionByName(
            deltas_df.select(*GROUP, *MEASURES)
        )
        totals_df = combined_df.groupBy(GROUP).agg(
            *(F.sum(name).alias(name) for name in MEASURES)
        )
        snapshot_folder = WorkFolder(self.folder.spark, self.folder.path, "totals-")
        totals_df.filter(
            " OR ".join(f"{name} != 0" for name in MEASURES)
        ).write.parquet(snapshot_folder.path)
        commit = {
            "number": last_commit["number"] + 1 if last_commit else 1,
            "batch": batch_hash,
            "totals": snapshot_folder.name,
        }
        try:
            self.folder.publish_text(
                _commit_file_name(commit["number"]), json.dumps(commit)
            )
        except FileExistsError:
            snapshot_folder.discard()
            raise
        return True

    def _last_commit(self) -> dict | None:
        number = self.folder.last_number(_commit_file_name)
        return (
            json.loads(self.folder.read_text(_commit_file_name(number)))
            if number
            else None
        )

    def _totals_of(self, commit: dict | None) -> DataFrame:
        if not commit:
            return create_literal_df(self.folder.spark, [], _TOTALS_SCHEMA)
        return self.folder.spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self.folder.path}/{commit['totals']}"
        )


def _commit_file_name(number: int) -> str:
    return f"commit-{number:010d}.json"
