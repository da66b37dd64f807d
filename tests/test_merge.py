"""Tests for slowly changing dimension (SCD) type 0, 1 and 2 merges."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.made_up import OPEN_END
from tillhouse.operators.merge import (
    MergeTarget,
    prepare_scd0_inserts,
    merge_scd1,
    merge_scd2,
)

JANUARY, MARCH, MAY, NOW = (datetime(2024, month, 1) for month in (1, 3, 5, 12))
AUDIT_COLUMNS_DDL = "insert_dt timestamp, update_dt timestamp"


@pytest.fixture
def members(spark):
    rows = [
        (row_id, key, value, JANUARY, JANUARY)
        for row_id, (key, value) in enumerate(TARGET_VALUES.items(), 1)
    ]
    return MergeTarget(
        spark.createDataFrame(
            rows, f"id bigint, key string, value int, {AUDIT_COLUMNS_DDL}"
        ),
        ["key"],
        "id",
        max_id=6,
    )


TARGET_VALUES = {
    "same": 1,
    "both null": None,
    "raised": 1,
    "emptied": 1,
    "filled": None,
    "absent": 1,
}
SOURCE_VALUES = {
    "same": 1,
    "both null": None,
    "raised": 2,
    "emptied": None,
    "filled": 1,
    "new": 1,
}


@pytest.fixture
def batch(spark):
    return spark.createDataFrame(list(SOURCE_VALUES.items()), "key string, value int")


def test_scd0_inserts_only_new_keys(members, batch):
    (inserted,) = prepare_scd0_inserts(members, batch, NOW).collect()
    assert inserted.key == "new" and inserted.id > 6


def test_scd1_overwrites_values_and_timestamps_only_changed_rows(members, batch):
    merged = {
        row.key: row for row in merge_scd1(members, batch, ["value"], NOW).collect()
    }
    assert {
        key: row.value for key, row in merged.items()
    } == TARGET_VALUES | SOURCE_VALUES
    assert {key for key, row in merged.items() if row.merge_action == "updated"} == {
        "raised",
        "emptied",
        "filled",
    }
    assert {key for key, row in merged.items() if row.update_dt == JANUARY} == {
        "same",
        "both null",
        "absent",
    }
    assert [merged[key].id for key in TARGET_VALUES] == [1, 2, 3, 4, 5, 6]


def test_scd1_keeps_target_row_with_higher_precedence(members, batch):
    merged = merge_scd1(members, batch, ["value"], NOW, precedence=["value"]).collect()
    assert {row.key for row in merged if row.merge_action == "updated"} == {
        "raised",
        "filled",
    }


def test_scd2_applies_only_changes_newer_than_current_version(spark):
    active_keys = ["changed", "same", "stale", "simultaneous", "doubled"]
    target_rows = [
        (row_id, key, 1, MARCH, OPEN_END, True, JANUARY, JANUARY)
        for row_id, key in enumerate(active_keys, 1)
    ]
    target_rows += [
        (6, "doubled", 0, JANUARY, OPEN_END, True, JANUARY, JANUARY),
        (7, "left", 1, JANUARY, MARCH, False, JANUARY, JANUARY),
    ]
    schema = f"id bigint, key string, pay int, start_dt timestamp, end_dt timestamp, is_active boolean, {AUDIT_COLUMNS_DDL}"
    source_rows = [
        ("changed", None, MAY),
        ("same", 1, MAY),
        ("stale", 2, JANUARY),
        ("simultaneous", 2, MARCH),
        ("doubled", 2, MAY),
        ("left", 1, MAY),
        ("undated", 1, datetime(1900, 1, 1)),
    ]
    target = MergeTarget(
        spark.createDataFrame(target_rows, schema), ["key"], "id", max_id=7
    )
    source_df = spark.createDataFrame(
        source_rows, "key string, pay int, observed_ts timestamp"
    )
    merged = merge_scd2(target, source_df, ["pay"], NOW).collect()

    changes = {
        (
            row.merge_action,
            row.key,
            row.id if row.id <= 7 else "new id",
            row.start_dt,
            row.end_dt,
            row.is_active,
        )
        for row in merged
        if row.merge_action != "unchanged"
    }
    assert len(merged) == len(target_rows) + 4
    assert changes == {
        ("closed", "changed", 1, MARCH, MAY, False),
        ("inserted", "changed", 1, MAY, OPEN_END, True),
        ("closed", "doubled", 5, MARCH, MAY, False),
        ("closed", "doubled", 6, JANUARY, MAY, False),
        ("inserted", "doubled", 5, MAY, OPEN_END, True),
        ("inserted", "left", "new id", MAY, OPEN_END, True),
        ("inserted", "undated", "new id", NOW, OPEN_END, True),
    }
