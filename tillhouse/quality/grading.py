"""Statuses, severities and tolerance rules for data quality checks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
CRITICAL = "CRITICAL"
HIGH = "HIGH"
MEDIUM = "MEDIUM"
GO, NO_GO = "GO", "NO_GO"

# A deviation of at most this fraction of the checked total is a warning rather than a failure.
WARN_THRESHOLD = Decimal("0.05")


def pass_if(condition: Column) -> Column:
    return F.when(condition, PASS).otherwise(FAIL)


def is_within_tolerance(
    deviation: Column, baseline: Column, warn_threshold: Decimal
) -> Column:
    return F.abs(deviation) <= F.abs(baseline) * F.lit(warn_threshold)


def derive_check_status(passed: Column, within_tolerance: Column) -> Column:
    return F.when(passed, PASS).when(within_tolerance, WARN).otherwise(FAIL)


def is_blocking() -> Column:
    """Flag failed critical checks, the only results that block a release."""
    return (F.col("severity") == CRITICAL) & (F.col("status") == FAIL)
