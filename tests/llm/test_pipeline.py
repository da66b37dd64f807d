"""End-to-end tests of the corpus pipeline on synthetic documents with known outcomes."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from tests.llm.made_up import documents, generate_text, table, with_conflicting_columns

BENCHMARK_PASSAGE = generate_text(900, 30)


def run_pipeline(spark, data_dir, rows: list[tuple]):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, "item_id bigint, text string", [(1, BENCHMARK_PASSAGE)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_each_stage_drops_expected_rows_and_clean_documents_are_encoded_losslessly(
    spark, tmp_path
):
    clean = [
        (i, generate_text(i, 80, lang), lang)
        for i, lang in enumerate(10 * ["north", "south"])
    ]
    long_text = generate_text(50, 70_000)
    clean += [
        (20, long_text, "north"),
        (21, generate_text(21, 80)),
        (22, f"{generate_text(22, 600)} {BENCHMARK_PASSAGE}"),
        (None, generate_text(23, 80)),
    ]
    unknown_language = [
        (30, None, "north"),
        (31, ""),
        (32, "12 34 !?", "south"),
        (33, "Совсем другой язык"),
    ]
    duplicates = [
        (40, *clean[0][1:]),
        (41, long_text.replace(" ", "\n", 9) + " kari"),
        clean[1],
    ]
    contaminated = [
        (
            50,
            f"{generate_text(51, 100)} {BENCHMARK_PASSAGE} {generate_text(52, 100)}",
            "north",
        )
    ]

    actual = run_pipeline(
        spark, tmp_path, clean + unknown_language + duplicates + contaminated
    ).collect()
    assert len(actual) == len(clean) and all(
        row.n_tokens == len(row.ids) > 0 for row in actual
    )
    expected = {
        doc_id: hashlib.sha256(text.encode()).hexdigest() for doc_id, text, *_ in clean
    }
    assert {row.doc_id: row.decoded_sha256 for row in actual} == expected


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).isEmpty()
