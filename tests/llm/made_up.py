"""Test data builders. All texts, URLs and labels here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.runtime import arrow_schema
from tillhouse.llm.vocabulary import Vocabulary

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "north": "ka ri to mu se lo".split(),
    "south": "éz ñaw qüy bäx jôp vîg".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "12 34 !?",
    "É\u00a0É\u2003x\x0by\x1cz\x00",
    "日本語 😀 ΑΣ İ",
    "it's  'S\n\n a ",
]
# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = """ids score lang_pred count word row fingerprint component_id node leads rows n_tokens n_bytes lines digest
    host path rule grams features probability prediction label first_id record key id terms weights block draw
    _salt _spread _member_doc_id""".split()


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with at most two partitions, filling omitted trailing values with null."""
    schema = arrow_schema(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def generate_text(seed: int, num_words: int, lang: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_documents(
    first_id: int = 1000,
) -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows: edge-case texts, a very long text, a duplicate row, a duplicate id and a null id."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(-1, 70_000), generate_text(-2, 30)],
            first_id,
        )
    )
    return [
        *rows,
        rows[-1],
        (first_id + 50, generate_text(-3, 20)),
        (first_id + 50, generate_text(-4, 25)),
        (None, generate_text(-5, 20)),
    ]


def make_reference_encoder(vocabulary: Vocabulary) -> Callable[[str | None], list[int]]:
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")
