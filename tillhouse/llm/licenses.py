"""Detect licenses by the digest of their canonical text, using only Spark SQL functions.

Canonicalization removes differences the SPDX matching guidelines treat as insignificant: case, layout, punctuation,
copyright lines and equivalent spellings. Any other wording change produces a different digest and will not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.known_licenses import build_license_catalog
from tillhouse.operators.joins import skew_safe_join

# Maps spelling variants found in licenses to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "licencor": "licensor",
    "merchantibility": "merchantability",
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "percent": "per cent",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sub license",
    "sublicense": "sub license",
    "whilst": "while",
}

# Matches a lowercased copyright line. Requiring a following symbol, year or placeholder avoids false positives on
# wrapped lines that start with 'copyright' and on '(c)' list items.
_COPYRIGHT_LINE_PATTERN = (
    r"^[^\p{L}\p{N}]*?(?:copyright[\s:]*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\s*\d{4})"
)
# The first line cannot be a continuation line, so a leading 'copyright' is enough to match there.
_LEADING_COPYRIGHT_PATTERN = r"\A[^\p{L}\p{N}]*+copyright [^\r\n]*+(?=[\r\n])"
# On its own line, this phrase is part of the copyright notice rather than the license.
_ALL_RIGHTS_RESERVED = "all rights reserved"


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, canonical ``digest``, ``license_id`` and ``notice_ids`` for each document.

    ``license_id`` is the license matching the full text. ``notice_ids`` is a sorted list of licenses matching a full
    line, such as 'Released under the MIT License.' ``catalog`` has ``license_id`` and ``text`` columns and defaults
    to the built-in catalog. If several IDs share a text, ``license_id`` is the first in sort order. A catalog row
    with null text may supply a ``canonical_digest`` instead: the ``digest`` this function returns for that license.

    Null or empty text gets the digest of the empty string and never matches. Rows are deduplicated by ID (including
    null IDs) and canonical text. Other columns are ignored.
    """
    lookup_df = _build_passage_lookup(
        build_license_catalog(docs.sparkSession) if catalog is None else catalog
    )
    canonical_df = _with_canonical_lines(docs, "doc_id").withColumn(
        "digest", _text_digest(F.col("lines"))
    )
    digests = F.concat(
        F.array("digest"), F.transform("lines", lambda line: F.sha2(line, 256))
    )
    passages_df = canonical_df.select(
        "doc_id", "digest", F.posexplode_outer(digests).alias("place", "passage")
    )
    is_full_text = F.col("place") == 0
    matched_df = skew_safe_join(passages_df, lookup_df, ["passage"]).filter(
        is_full_text | F.col("license_id").isNotNull()
    )
    return matched_df.groupBy("doc_id", "digest").agg(
        F.min(F.when(is_full_text, F.col("license_id"))).alias("license_id"),
        F.sort_array(F.collect_set(F.when(~is_full_text, F.col("license_id")))).alias(
            "notice_ids"
        ),
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog from a directory of ``<license_id>.txt`` files, the layout used by the SPDX license list."""
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    files_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.txt")
    return files_df.select(
        F.regexp_replace(file_name, r"\.txt$", "").alias("license_id"),
        F.col("value").alias("text"),
    )


def canonicalize_lines(text: Column) -> Column:
    """Split text into lines, normalize case, spelling and word separators, and drop empty and copyright lines."""
    spellings = F.create_map(
        *(F.lit(word) for pair in EQUIVALENT_SPELLINGS.items() for word in pair)
    )

    def normalize_spelling(word: Column) -> Column:
        return F.when(word.isin(*EQUIVALENT_SPELLINGS), spellings[word]).otherwise(word)

    def normalize_line(line: Column) -> Column:
        return F.trim(
            F.array_join(
                F.transform(F.split(line, r"[^\p{L}\p{N}]+"), normalize_spelling), " "
            )
        )

    lowercased = F.replace(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(" & "), F.lit(" and ")
    )
    lines = F.split(
        F.regexp_replace(lowercased, _LEADING_COPYRIGHT_PATTERN, ""), r"[\r\n]"
    )
    lines = F.filter(lines, lambda line: ~line.rlike(_COPYRIGHT_LINE_PATTERN))
    return F.array_remove(F.transform(lines, normalize_line), "")


def _build_passage_lookup(catalog: DataFrame) -> DataFrame:
    valid_df = catalog.filter(F.col("license_id").isNotNull())
    canonical_df = _with_canonical_lines(valid_df, "license_id").filter(
        F.size("lines") > 0
    )
    passages_df = canonical_df.select(
        "license_id", _text_digest(F.col("lines")).alias("passage")
    )
    if "canonical_digest" not in catalog.columns:
        return passages_df
    precomputed_digest = F.col("canonical_digest").cast("string").alias("passage")
    return passages_df.unionByName(
        valid_df.filter(F.col("text").isNull()).select("license_id", precomputed_digest)
    )


def _with_canonical_lines(df: DataFrame, key_col: str) -> DataFrame:
    # Use a generator expression so the lines are computed once, however many projections or filters reference them.
    return df.select(
        key_col,
        F.explode_outer(F.array(canonicalize_lines(F.col("text")))).alias("lines"),
    )


def _text_digest(lines: Column) -> Column:
    license_lines = F.when(
        F.size(lines) > 1, F.array_remove(lines, _ALL_RIGHTS_RESERVED)
    ).otherwise(lines)
    return F.sha2(F.array_join(license_lines, " "), 256)
