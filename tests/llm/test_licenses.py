"""Tests for which text variations preserve a license's digest. All copyright holders are fictional."""

from __future__ import annotations

import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from tests.comparison import get_physical_plan
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.known_licenses import LICENSE_DIGESTS, MIT, generate_license_variants
from tillhouse.llm.licenses import read_catalog, scan_licenses

CATALOG_SCHEMA = "license_id string, text string"
# The license directory on Debian-based systems, and the file names there that differ from their SPDX id.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
FILE_NAMES = {
    "Artistic-1.0-Perl": "Artistic",
    "GPL-1.0": "GPL-1",
    "GPL-2.0": "GPL-2",
    "GPL-3.0": "GPL-3",
    "LGPL-2.0": "LGPL-2",
    "LGPL-3.0": "LGPL-3",
}
NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def scan_license_ids(spark, texts: list[str], catalog=None) -> list[str | None]:
    return [
        row.license_id
        for row in sorted(
            scan_licenses(documents(spark, enumerate(texts)), catalog).collect()
        )
    ]


def test_known_license_variants_match_their_ids(spark):
    ids, texts = zip(*generate_license_variants())
    assert scan_license_ids(spark, texts) == list(ids)


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="This system has no folder of licence texts",
)
def test_long_licenses_match_by_digest(spark):
    ids = [license_id for license_id, _ in LICENSE_DIGESTS]
    texts = [
        (SYSTEM_LICENSES_DIR / FILE_NAMES.get(license_id, license_id)).read_text()
        for license_id in ids
    ]
    apache = texts[ids.index("Apache-2.0")]
    filled_in = apache.replace(
        "[yyyy] [name of copyright owner]", "2020 Nobody"
    ).upper()
    truncated = [
        apache.partition(marker)[0] for marker in ("APPENDIX:", "END OF TERMS")
    ]
    modified = apache.replace("royalty-free", "paid")
    assert scan_license_ids(spark, [*texts, filled_in, *truncated, modified]) == [
        *ids,
        *["Apache-2.0"] * 3,
        None,
    ]


def test_catalog_row_without_text_matches_by_digest(spark):
    digest = scan_licenses(documents(spark, [(1, "Use it.")])).first().digest
    rows = [("a", "Keep it.", digest), ("b", None, digest), ("c", None, None)]
    catalog = table(spark, f"{CATALOG_SCHEMA}, canonical_digest string", rows)
    assert scan_license_ids(spark, ["keep it", "USE IT", None], catalog) == [
        "a",
        "b",
        None,
    ]


def test_matching_ignores_case_layout_punctuation_copyright_lines_and_spelling(spark):
    variants = [
        MIT.upper(),
        f"\n# Copyright The Nobody Foundation and contributors\n{MIT}",
        *(textwrap.fill(MIT, width, break_long_words=False) for width in (1, 30, 72)),
        textwrap.indent(
            f"Copyright (C) 1999-2024 Nobody\nAll rights reserved.\n{MIT}", " * "
        ).replace("\n", "\r\n"),
        f"The MIT Licence (MIT)\n\n© Someone\n(c) 2001 Another\nCopyright <year> <holder>\n{MIT}",
        MIT.replace('"', "”")
        .replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace(" and ", " & "),
    ]
    assert scan_license_ids(spark, variants) == ["MIT"] * len(variants)


def test_modified_terms_do_not_match(spark):
    modified = [
        MIT.replace("free of charge", "for a fee"),
        MIT[:-30],
        f"{MIT}\nNot for resale.",
        f"Preface\n{MIT}",
    ]
    assert scan_license_ids(spark, modified) == [None] * len(modified)


def test_query_finds_notices_in_sample_without_python_udfs(spark, corpus_data):
    texts = dict(
        queries.read_table(spark, corpus_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.document_licenses(spark, corpus_data)
    actual = dict(result.select("doc_id", "notice_ids").collect())
    lines_by_doc = {
        doc_id: set((text or "").split("\n")) for doc_id, text in texts.items()
    }
    assert actual == {
        doc_id: sorted(NOTICES[line] for line in lines & NOTICES.keys())
        for doc_id, lines in lines_by_doc.items()
    }
    assert any(actual.values())
    assert "BroadcastHashJoin" in get_physical_plan(result) and not re.search(
        "Python|Pandas|Arrow|RDD", get_physical_plan(result)
    )


def test_edge_case_rows_match_nothing_and_are_deduplicated(spark):
    rows = make_edge_case_documents()
    actual = scan_licenses(with_conflicting_columns(documents(spark, rows))).collect()
    assert len(actual) == len(set(rows)) and all(
        row[2:] == (None, []) for row in actual
    )
    assert {
        row.doc_id for row in actual if row.digest == hashlib.sha256().hexdigest()
    } == {1000, 1001, 1002}


def test_scan_handles_catalog_ties_nulls_and_empty_inputs(spark):
    catalog = table(
        spark,
        CATALOG_SCHEMA,
        [("b", "Use it."), ("a", "USE IT"), (None, "other"), ("c", None), ("d", "...")],
    )
    assert scan_license_ids(spark, ["use it", "other", "", None], catalog) == [
        "a",
        None,
        None,
        None,
    ]
    assert scan_license_ids(spark, [MIT], table(spark, CATALOG_SCHEMA, [])) == [None]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_reads_catalog_from_directory_of_text_files(spark, tmp_path):
    (tmp_path / "LicenseRef-Made-Up-1.0+.txt").write_text(
        "Copyright 2020 Nobody\n\nDo as you like,\nbut gently.\n"
    )
    actual = scan_license_ids(
        spark, ["Do as you like; but gently!", MIT], read_catalog(spark, str(tmp_path))
    )
    assert actual == ["LicenseRef-Made-Up-1.0+", None]
