"""Turn a table of raw documents into training tokens.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of input tables, and processes the full
output of the previous stage. Filter stages return the retained rows unchanged, with all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import bpe, decontamination, simhash
from tillhouse.llm.language_id import LanguageIdentifier
from tillhouse.llm.queries import read_table, token_digests
from tillhouse.llm.vocabulary import Vocabulary
from tillhouse.sources.folders import intermediate_cleanup_scope, create_work_folder


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the documents' labels and drop texts that probably match no trained language.

    Null texts, empty texts and texts without letters are dropped. A missing or wrong label alone never drops a row.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash cluster to a single row with the smallest id. Rows with a null id are kept."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the words match benchmark passages. Texts without words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the ids and decoded text. Nulls yield no tokens."""
    vocabulary = Vocabulary.read()
    return bpe.encode(docs, vocabulary).select(
        "doc_id", *token_digests(vocabulary), "lang", "source", "ids"
    )


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each stage's checkpoint until the next stage completes."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = create_work_folder(spark, name)
        with intermediate_cleanup_scope():
            docs = checkpoint.materialize(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        previous_checkpoint = checkpoint
    return docs
