"""End-to-end tests for each CLI command. All texts, pages and labels are synthetic."""

from __future__ import annotations

from collections.abc import Callable

import pytest

from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    make_reference_encoder,
    generate_text,
    table,
)
from tillhouse.llm.cli import main
from tillhouse.llm.token_counts import TokenRollup
from tillhouse.llm.vocabulary import Vocabulary

ROWS = [
    (i, generate_text(i, 60, lang), lang, "web")
    for i, lang in enumerate(3 * ["north", "south"])
]
PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture
def stored(spark, tmp_path_factory) -> Callable[[str, list[tuple]], str]:
    """Provide a function that writes rows to a temporary Parquet table and returns its path."""

    def write_table(ddl: str, rows: list[tuple]) -> str:
        path = f"{tmp_path_factory.mktemp('input')}/table"
        table(spark, ddl, rows).write.parquet(path)
        return path

    return write_table


def read_sorted_rows(spark, path: str, *columns: str) -> list[tuple]:
    return sorted(map(tuple, spark.read.parquet(path).select(*columns).collect()))


def test_identify_predicts_languages_with_saved_model(spark, stored, tmp_path):
    main(["fit-languages", stored(DOCUMENTS_SCHEMA, ROWS), f"{tmp_path}/model"])
    eval_path = stored(
        DOCUMENTS_SCHEMA,
        [(1, generate_text(70, 20, "south")), (2, generate_text(71, 20)), (3, None)],
    )
    main(["identify", eval_path, f"{tmp_path}/model", f"{tmp_path}/found"])
    assert read_sorted_rows(spark, f"{tmp_path}/found", "doc_id", "lang_pred") == [
        (1, "south"),
        (2, "north"),
        (3, "und"),
    ]


def test_in_distribution_text_has_lower_perplexity(spark, stored, tmp_path):
    main(["fit-lm", stored(DOCUMENTS_SCHEMA, ROWS[::2]), f"{tmp_path}/model"])
    eval_path = stored(
        DOCUMENTS_SCHEMA,
        [(1, generate_text(70, 50, "south")), (2, generate_text(71, 50))],
    )
    main(["score", eval_path, f"{tmp_path}/model", f"{tmp_path}/scores"])
    assert [
        doc_id
        for _, doc_id in read_sorted_rows(
            spark, f"{tmp_path}/scores", "perplexity", "doc_id"
        )
    ] == [2, 1]


def test_dedup_decontaminate_and_encode_can_be_chained(spark, stored, tmp_path):
    main(
        [
            "dedup",
            stored(DOCUMENTS_SCHEMA, [*ROWS, (9, ROWS[2][1])]),
            f"{tmp_path}/unique",
        ]
    )
    benchmark_path = stored("item_id bigint, text string", [ROWS[0][:2]])
    main(["decontaminate", f"{tmp_path}/unique", benchmark_path, f"{tmp_path}/clean"])
    main(["encode", f"{tmp_path}/clean", f"{tmp_path}/tokens"])
    reference_encode = make_reference_encoder(Vocabulary.read())
    assert read_sorted_rows(spark, f"{tmp_path}/tokens", "doc_id", "ids") == [
        (row[0], reference_encode(row[1])) for row in ROWS[1:]
    ]


def test_count_tokens_is_idempotent_per_batch(spark, stored, tmp_path, capsys):
    main(
        [
            "count-tokens",
            str(tmp_path),
            "first",
            "--added",
            stored(DOCUMENTS_SCHEMA, ROWS[:2]),
        ]
    )
    batch_args = [
        "--removed",
        stored(DOCUMENTS_SCHEMA, ROWS[:2]),
        "--added",
        stored(DOCUMENTS_SCHEMA, ROWS[2:3]),
    ]
    for _ in range(2):
        main(["count-tokens", str(tmp_path), "second", *batch_args])
    totals = (
        TokenRollup(spark, str(tmp_path))
        .totals()
        .select("lang", "n_docs", "n_tokens")
        .collect()
    )
    assert totals == [
        ("north", 1, len(make_reference_encoder(Vocabulary.read())(ROWS[2][1])))
    ]
    assert capsys.readouterr().out.count("committed before") == 1
    with pytest.raises(SystemExit, match="--added"):
        main(["count-tokens", str(tmp_path), "third"])


def test_licenses_uses_custom_catalog(spark, stored, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Use this licence freely.")
    docs_path = stored(
        DOCUMENTS_SCHEMA, [(1, "USE this license, freely"), (2, "Other words")]
    )
    main(["licenses", docs_path, f"{tmp_path}/found", "--catalog", str(tmp_path)])
    assert read_sorted_rows(spark, f"{tmp_path}/found", "doc_id", "license_id") == [
        (1, "Own-1.0"),
        (2, None),
    ]


def test_rules_override_saved_url_classifier(spark, stored, tmp_path):
    labelled_urls = [
        (f"http://{site}{i}.org/", site == "casino")
        for site in ("casino", "news")
        for i in range(9)
    ]
    main(
        [
            "fit-urls",
            stored("url string, blocked boolean", labelled_urls),
            f"{tmp_path}/model",
        ]
    )
    urls = [
        "http://casino.org/",
        "http://news.org/",
        "http://casino.net/",
        "http://news.org/ads/1",
    ]
    rule_args = ["--allow", "Casino.net", "--block", "news.org/ads/"]
    main(
        [
            "judge-urls",
            stored(PAGES_SCHEMA, list(enumerate(urls))),
            f"{tmp_path}/model",
            f"{tmp_path}/verdicts",
            *rule_args,
        ]
    )
    assert read_sorted_rows(
        spark, f"{tmp_path}/verdicts", "page_id", "rule", "verdict"
    ) == [
        (0, None, "block"),
        (1, None, "allow"),
        (2, "casino.net/", "allow"),
        (3, "news.org/ads/", "block"),
    ]


def test_fetch_site_reads_crawl_and_archive_rejects_overwrite(spark, stored, tmp_path):
    pages_path = stored(
        PAGES_SCHEMA,
        [
            (1, "http://a.org/", "one"),
            (2, "http://www.a.org/x", "two"),
            (3, "http://b.org/", ""),
        ],
    )
    main(["archive", pages_path, f"{tmp_path}/crawl"])
    main(["fetch-site", f"{tmp_path}/crawl", "a.org", f"{tmp_path}/site"])
    assert read_sorted_rows(spark, f"{tmp_path}/site", "page_id", "payload") == [
        (1, b"one"),
        (2, b"two"),
    ]
    with pytest.raises(SystemExit, match="not empty"):
        main(["archive", pages_path, f"{tmp_path}/crawl"])


def test_search_accepts_separate_query_and_candidate_tables(spark, stored, tmp_path):
    ddl = "vec_id bigint, embedding array<float>"
    candidates_path = stored(ddl, [(1, [0.5, 0.0]), (2, [1.0, 1.0]), (3, [-1.0, 0.0])])
    main(
        [
            "search",
            stored(ddl, [(9, [1.0, 0.0])]),
            candidates_path,
            f"{tmp_path}/found",
            "-k",
            "2",
        ]
    )
    assert read_sorted_rows(spark, f"{tmp_path}/found", "rank", "vec_id", "score") == [
        (1, 2, 65536),
        (2, 1, 32768),
    ]
