"""Lossless string encodings that reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGITS, _VERBATIM = b"\x00", b"\x01"
_SEPARATOR, _NULL = "\x1f", "\x1e"


def pack_key(column: str) -> Column:
    """Encode a string key as tagged binary, halving the size of MD5 hex digests. Distinct keys never collide."""
    is_digest = F.col(column).rlike(r"^[0-9a-f]{32}\z")
    verbatim = F.concat(F.lit(_VERBATIM), F.col(column).cast("binary"))
    return F.when(is_digest, F.concat(F.lit(_DIGITS), F.unhex(column))).otherwise(
        verbatim
    )


def unpack_key(column: str) -> Column:
    """Restore the original string from a key encoded by :func:`pack_key`."""
    tag = F.substring(column, 1, 1)
    payload = F.substr(F.col(column), F.lit(2))
    return F.when(tag == F.lit(_DIGITS), F.lower(F.hex(payload))).otherwise(
        payload.cast("string")
    )


def pack_strings(columns: Sequence[str]) -> tuple[Column, Column]:
    """Pack string columns into one delimited string to avoid per-field offset and padding overhead.

    Returns the delimited string and a fallback array, exactly one of which is non-null. The array is used when a
    value contains invalid UTF-8 or a reserved character and could not be split back safely.
    """
    packed = F.concat_ws(
        _SEPARATOR, *(F.coalesce(column, F.lit(_NULL)) for column in columns)
    )
    content = F.concat_ws(" ", *columns)
    can_split = (
        F.is_valid_utf8(content)
        & ~content.contains(_SEPARATOR)
        & ~content.contains(_NULL)
    )
    return F.when(can_split, packed), F.when(~can_split, F.array(*columns))


def with_unpacked_strings(
    df: DataFrame, packed_column: str, fallback_column: str, columns: Sequence[str]
) -> DataFrame:
    """Restore the columns encoded by :func:`pack_strings` and drop the packed and fallback columns."""
    parts = [F.col("_texts")[i] for i in range(len(columns))]
    unpacked = {
        column: F.when(part != _NULL, part).otherwise(F.col(fallback_column)[i])
        for i, (column, part) in enumerate(zip(columns, parts))
    }
    return (
        df.withColumn("_texts", F.split(packed_column, _SEPARATOR))
        .withColumns(unpacked)
        .drop("_texts", packed_column, fallback_column)
    )
