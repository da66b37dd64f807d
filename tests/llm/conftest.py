from __future__ import annotations

import math
from pathlib import Path

import pytest

from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.made_up import copy_tables_with_rows


@pytest.fixture(scope="session")
def corpus_data(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the smallest sample tables with synthetic edge-case rows added to each corpus table."""
    vectors = [
        None,
        [],
        [0.0] * 64,
        [1.0, None],
        [math.nan] * 64,
        [-math.inf, 1.0],
        [0.5],
        [0.5],
        [-0.001] * 70,
    ]
    payloads = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\n",
    ]
    urls = [
        None,
        "",
        "no scheme",
        "HTTP://WWW.Example.COM/en/A?b#c",
        "x://example.com",
        "x://net/fr/ é\n",
        None,
        "://",
    ]
    rows_by_table = {
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(EDGE_CASE_TEXTS, 90_000)
        ],
        "embeddings": [
            {"vec_id": 50 * i, "embedding": vector}
            for i, vector in enumerate(vectors, 1000)
        ],
        "pages": [
            {"page_id": -1 - i, "url": url, "html": payloads[i]}
            for i, url in enumerate(urls)
        ],
        "benchmark": [
            {"item_id": 900},
            {"item_id": 901, "text": "12, 34"},
            {"item_id": 91, "text": "34"},
        ],
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    copy_tables_with_rows(data_root / "sf0.001", data_dir, rows_by_table)
    return str(data_dir)
