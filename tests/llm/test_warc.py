"""Tests for WARC archives and the capture index: round trip, file format and lookup I/O. All pages are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.capture_index import CaptureIndex, url_key
from tillhouse.llm.warc import WarcRecord, read_records, write_archives

PAGES_SCHEMA = "page_id bigint, url string, html string"
DUPLICATE_HTML = "<p>é</p>\r\n\r\n" * 20
LONG_URL = "http://long.example/" + "x" * 5000
ROWS = [
    *(
        (page_id, f"https://{host}/{page_id}", generate_text(page_id, 40))
        for page_id, host in enumerate(3 * ["a.org", "www.a.org"])
    ),
    (6, "https://ab.org/", generate_text(6, 300_000)),
    *((page_id, "http://busy.example/", DUPLICATE_HTML) for page_id in range(10, 30)),
    *((page_id, None, text) for page_id, text in enumerate(2 * EDGE_CASE_TEXTS, 30)),
    (10, "http://busy.example/", DUPLICATE_HTML),
    (None, "http://odd.example/a b\r\nWARC-Type: é", DUPLICATE_HTML),
    (50, LONG_URL + "1", "one"),
    (51, LONG_URL + "2", "two"),
]


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory) -> Path:
    crawl_dir = tmp_path_factory.mktemp("crawl") / "with space"
    crawl_time = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
    captures = write_archives(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, ROWS)),
        f"{crawl_dir}/warc",
        crawl_time,
        file_bytes=3000,
    )
    CaptureIndex.build(captures, f"{crawl_dir}/index", block_lines=3, shard_blocks=2)
    return crawl_dir


def collect_page_ids(captures) -> list[int]:
    return sorted(row.page_id for row in captures.collect())


def test_all_pages_round_trip_through_index_with_full_payload(spark, crawl):
    captures = CaptureIndex(spark, f"{crawl}/index", shard_lot=3).find(
        table(spark, PAGES_SCHEMA, ROWS)
    )
    actual = (
        read_records(captures, f"{crawl}/warc")
        .select("page_id", "record_type", "refers_to", "payload")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (
            page_id,
            *(("revisit", 10) if page_id in range(11, 30) else ("response", None)),
            (html or "").encode(),
        )
        for page_id, _, html in ROWS
    )


def test_archives_are_standard_gzipped_warc_files(crawl):
    files = list((crawl / "warc").glob("*.warc.gz"))
    records = []
    for file in files:
        with gzip.open(file) as stream:
            while stream.readline() == b"WARC/1.1\r\n":
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                records.append((headers, stream.read(int(headers["Content-Length"]))))
                assert stream.read(4) == b"\r\n\r\n"
    responses = {
        headers["WARC-Record-ID"]: block
        for headers, block in records
        if headers["WARC-Type"] == "response"
    }
    revisits = [
        (headers, block)
        for headers, block in records
        if headers["WARC-Type"] == "revisit"
    ]

    assert len(files) > 2 and len(records) == len(ROWS) and len(revisits) == 19
    assert {headers["WARC-Date"] for headers, _ in records} == {"2024-05-01T12:00:00Z"}
    assert all(
        responses[headers["WARC-Refers-To"]] == block + DUPLICATE_HTML.encode()
        for headers, block in revisits
    )


def test_find_returns_only_requested_urls_and_find_site_includes_subdomains(
    spark, crawl
):
    index = CaptureIndex(spark, f"{crawl}/index")
    urls = [
        ("HTTP://A.org/0#top",),
        ("https://a.org/",),
        (LONG_URL + "2",),
        ("https://zzz/",),
    ]
    assert collect_page_ids(index.find(table(spark, "url string", urls))) == [0, 51]
    assert collect_page_ids(index.find_site("a.org")) == list(range(6))


def test_lookup_broadcasts_one_key_range_per_shard_instead_of_full_directory(
    spark, crawl, monkeypatch
):
    index = CaptureIndex(spark, f"{crawl}/index")
    broadcast_items = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_items.extend(value) or original_broadcast(value),
    )
    assert collect_page_ids(index.find_site("busy.example")) == [10, *range(10, 30)]
    assert (
        len(broadcast_items)
        == index.directory.select("shard").distinct().count()
        < index.directory.count()
    )


def test_lookup_skips_unrelated_blocks_and_detects_corruption(spark, tmp_path):
    pages = table(
        spark,
        PAGES_SCHEMA,
        [(page_id, f"x://h/{page_id}", "text") for page_id in range(9)],
    ).coalesce(1)
    index = CaptureIndex.build(
        write_archives(pages, f"{tmp_path}/warc"), f"{tmp_path}/index", block_lines=2
    )
    # Deliberately corrupt the blocks that cannot contain the lookup key.
    for file, offset, length in (
        row.block for row in index.directory.filter("first_key > 'h)/1'").collect()
    ):
        with open(tmp_path / "index" / "blocks" / file, "r+b") as stream:
            stream.seek(offset)
            stream.write(bytes(length))
    assert collect_page_ids(index.find(pages.filter("page_id = 1"))) == [1]
    with pytest.raises(Exception, match="decompressing"):
        index.find(pages).collect()


def test_url_key_reverses_host_labels(spark):
    urls = table(spark, "url string", [("https://WWW.Example.org/A b?c#d",), (None,)])
    assert [row[0] for row in urls.select(url_key(F.col("url"))).collect()] == [
        "org,example,www)/A%20b?c",
        ")",
    ]


def test_parse_rejects_truncated_record():
    content = bytes(WarcRecord({"WARC-Type": "response"}, b"head\r\n\r\nbody"))
    assert WarcRecord.parse(content).payload == b"body"
    with pytest.raises(ValueError, match="Not a whole"):
        WarcRecord.parse(content[:-5])


def test_empty_input_produces_empty_crawl(spark, tmp_path):
    pages = table(spark, PAGES_SCHEMA, [])
    index = CaptureIndex.build(
        write_archives(pages, f"{tmp_path}/warc"), f"{tmp_path}/index"
    )
    assert read_records(index.find_site("a.org"), f"{tmp_path}/warc").isEmpty()
    assert not list((tmp_path / "warc").iterdir())
