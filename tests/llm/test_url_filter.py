"""Tests for URL rule matching and classifier accuracy on held-out URLs. All URLs and labels are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.comparison import get_physical_plan
from tests.llm.made_up import table, with_conflicting_columns
from tillhouse.llm.url_filter import ALLOW, BLOCK, Rule, UrlFilter

PAGES = "page_id bigint, url string"
LABELS = "url string, blocked boolean"
RULES = [
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
]


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs. 'casino' blocks a URL only in the host, and 'promo' only in the path."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        host_word, path_word = rng.choices(["casino", "promo", "news", "wiki"], k=2)
        noise = "".join(rng.choices("bdfgklmt", k=5))
        url = f"https://{noise}{host_word}.example/{path_word}/{rng.randrange(999)}"
        rows.append((url, host_word == "casino" or path_word == "promo"))
    return rows


@pytest.fixture(scope="module")
def url_filter(spark) -> UrlFilter:
    """Fit a filter in a session that has used an Observation, like any session that has written a warehouse table."""
    spark.range(1).observe(Observation(), F.count("*")).collect()
    training_df = table(
        spark, LABELS, [*generate_labelled_urls(1, 400), (None, True), ("x://y", None)]
    )
    return UrlFilter.fit(with_conflicting_columns(training_df))


def test_classifier_distinguishes_hosts_from_paths_on_held_out_urls(spark, url_filter):
    held_out = generate_labelled_urls(2, 200)
    result = url_filter.judge(
        table(spark, PAGES, enumerate(url for url, _ in held_out))
    )
    assert (
        sum(
            (row.verdict == BLOCK) == held_out[row.page_id][1]
            for row in result.collect()
        )
        >= 196
    )
    assert "Python" not in get_physical_plan(
        result
    ) and "Exchange" not in get_physical_plan(result)


def test_longest_matching_rule_overrides_classifier(spark, url_filter):
    expected = {
        "http://casino.com/promo/": ("casino.com", "/promo/", "com/", ALLOW),
        "HTTP://A.Example.COM/en/X?q=/#f": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            BLOCK,
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "a://É.com/b://c\n": ("É.com", "/b://c\n", "com/", ALLOW),
        "http://bdcasino.example?/promo/": ("bdcasino.example", "", None, BLOCK),
    }
    actual = url_filter.judge(table(spark, PAGES, enumerate(expected)), RULES).collect()
    assert [row[1:5] for row in sorted(actual)] == list(expected.values())


def test_equal_length_rules_prefer_longer_host_then_block(spark, url_filter):
    rules = [
        Rule(BLOCK, "b.org", "/xy"),
        Rule(ALLOW, "a.b.org"),
        Rule(ALLOW, "c.org"),
        Rule(BLOCK, "c.org"),
    ]
    actual = url_filter.judge(
        table(spark, PAGES, [(1, "x://a.b.org/xy"), (2, "x://c.org/")]), rules
    ).collect()
    assert [row.verdict for row in sorted(actual)] == [ALLOW, BLOCK]


def test_every_edge_case_row_gets_a_verdict(spark, url_filter):
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "example.com/en/"),
        (3, "x://example.com"),
    ]
    rows.append((4, "x://h/" + "é" * 200_000))
    actual = url_filter.judge(
        with_conflicting_columns(table(spark, PAGES, rows)), RULES
    ).collect()
    assert [(row.page_id, row.host, len(row.path)) for row in actual] == [
        *((page_id, "", 0) for page_id in (None, 1, 1, 2)),
        (3, "example.com", 0),
        (4, "h", 200_001),
    ]
    assert all(row.rule is None and row.verdict in (ALLOW, BLOCK) for row in actual)
    assert url_filter.judge(table(spark, PAGES, [])).isEmpty()


def test_classifier_defaults_to_allow_without_labels(spark):
    actual = (
        UrlFilter.fit(table(spark, LABELS, []))
        .judge(table(spark, PAGES, [(1, "x://a.org/")]))
        .first()
    )
    assert (actual.verdict, actual.block_probability) == (ALLOW, 0.5)
