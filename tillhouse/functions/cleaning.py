"""Parse raw extract strings into typed values. Invalid values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.model.channels import ParseRule
from tillhouse.model.markers import UNKNOWN_TEXT

# Accepted input formats. Patterns end in \z because $ would also accept a trailing newline.
_DAY_FIRST_PATTERN = r"^\d\d([-/])\d\d\1(?!0000)\d{4}"
DATE_PATTERN = _DAY_FIRST_PATTERN + r"\z"
TIMESTAMP_PATTERN = _DAY_FIRST_PATTERN + r" (?:[01]\d|2[0-3]):[0-5]\d\z"
COUNT_PATTERN = r"^\d+\z"
SIGNED_COUNT_PATTERN = r"^-?\d+\z"
AMOUNT_PATTERN = r"^-?\d+(?:\.\d+)?\z"


def is_blank(col: Column) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return col.isNull() | (F.trim(col) == "")


def is_known(*names: str) -> Column:
    """Check whether all the given cleaned string columns differ from the unknown placeholder."""
    condition = F.col(names[0]) != UNKNOWN_TEXT
    return condition & is_known(*names[1:]) if names[1:] else condition


def coalesce_unknown(col: Column | str) -> Column:
    return F.coalesce(col, F.lit(UNKNOWN_TEXT))


def _to_iso_date(col: Column) -> Column:
    """Reformat a day-first date as yyyy-MM-dd so that ``try_cast`` can reject invalid dates without raising."""
    return F.concat_ws(
        "-", F.substring(col, 7, 4), F.substring(col, 4, 2), F.substring(col, 1, 2)
    )


def clean_value(raw: Column, rule: ParseRule) -> Column:
    """Parse a raw field using ``rule``. Blank text becomes 'n.a.'; invalid dates and numbers become null."""
    trimmed = F.trim(raw)
    match rule:
        case ParseRule.KEEP_CASE:
            return F.when(trimmed != "", trimmed).otherwise(UNKNOWN_TEXT)
        case ParseRule.LOWER_CASE:
            return F.when(trimmed != "", F.lower(trimmed)).otherwise(UNKNOWN_TEXT)
        case ParseRule.LABEL:
            return F.when(
                trimmed != "", F.replace(F.lower(trimmed), F.lit(" "), F.lit("_"))
            ).otherwise(UNKNOWN_TEXT)
        case ParseRule.DATE:
            return F.when(
                trimmed.rlike(DATE_PATTERN), _to_iso_date(trimmed).try_cast("date")
            )
        case ParseRule.TIME:
            iso_timestamp = F.concat(_to_iso_date(trimmed), F.substring(trimmed, 11, 6))
            return F.when(
                trimmed.rlike(TIMESTAMP_PATTERN), iso_timestamp.try_cast("timestamp")
            )
        case ParseRule.COUNT:
            return F.when(trimmed.rlike(COUNT_PATTERN), trimmed.try_cast("int"))
        case ParseRule.SIGNED_COUNT:
            return F.when(trimmed.rlike(SIGNED_COUNT_PATTERN), trimmed.try_cast("int"))
        case ParseRule.AMOUNT:
            return F.when(
                trimmed.rlike(AMOUNT_PATTERN), trimmed.try_cast("decimal(10,2)")
            )
