"""Spark expressions for parsing URLs. All components are empty if the URL is null or lacks '://'."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def extract_host(url: Column) -> Column:
    """Extract the text between the first '://' and the next '/', '?' or '#', lowercasing only ASCII letters."""
    return F.translate(
        _extract_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    return _extract_part(url, 2)


def extract_query(url: Column) -> Column:
    """Extract the query string, including the leading '?'."""
    return _extract_part(url, 3)


def _extract_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group_index)
