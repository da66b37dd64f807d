"""Predefined corpus jobs over a directory of ``<table>.parquet`` inputs. Each job takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, decontamination, exact_search, licenses, simhash, warc
from tillhouse.llm.capture_index import CaptureIndex
from tillhouse.llm.language_id import LanguageIdentifier
from tillhouse.llm.language_model import LanguageModel
from tillhouse.llm.vocabulary import Vocabulary
from tillhouse.operators.joins import estimate_size_bytes
from tillhouse.session import configure
from tillhouse.sources.folders import materialize, create_work_folder

_TASK_BYTES = 1 << 20
_SMALL_TABLE_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table. Small tables with few files are repartitioned so the file count does not cap parallelism."""
    df = configure(spark).read.parquet(f"{data_dir}/{table_name}.parquet")
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _TASK_BYTES
    )
    return (
        df.repartition(num_partitions)
        if size_bytes <= _SMALL_TABLE_BYTES and len(df.inputFiles()) < num_partitions
        else df
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. CRC32 makes this reproducible in any tool. Null ids never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a recurrent model and a unigram baseline, with a 10% holdout."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(0, 10)
    model = LanguageModel.fit(docs_df.filter(~is_held_out))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    columns = [
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    ]
    return model.score(docs_df).select("doc_id", *columns)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, find the top five other vectors by integer inner product."""
    vectors_df = materialize(
        exact_search.quantize_vectors(
            read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    return exact_search.top_k(
        vectors_df.filter(F.col("id") % 50 == 0), vectors_df, 5
    ).withColumnRenamed("id", "vec_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, training on the labels outside a 25% holdout."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    predictions_df = LanguageIdentifier.fit(docs_df.filter(~is_held_out)).identify(
        docs_df
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE-encode each document and return its token count, with digests of the token ids and the decoded bytes."""
    vocabulary = Vocabulary.read()
    encoded_df = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return encoded_df.select("doc_id", *token_digests(vocabulary))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to indexed WARC archives, look up every URL, and summarize the records read back."""
    pages_df = read_table(spark, data_dir, "pages")
    work_dir = create_work_folder(spark, "crawl").path
    index = CaptureIndex.build(
        warc.write_archives(pages_df, f"{work_dir}/archives"), f"{work_dir}/index"
    )
    return warc.read_records(index.find(pages_df), f"{work_dir}/archives").select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest, its full-text license match and any license notices in its lines."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def token_digests(vocabulary: Vocabulary) -> list[Column]:
    """Build the audit columns ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` from the token ``ids`` column."""
    return [
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    ]
