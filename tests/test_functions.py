"""Unit tests for cleaning, key and calendar functions. Malformed inputs are synthetic."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.made_up import make_landing
from tillhouse.functions.calendar import fiscal_attributes, shift_month
from tillhouse.functions.cleaning import clean_value
from tillhouse.model.channels import OFFLINE, ONLINE, ParseRule
from tillhouse.operators.frames import named
from tillhouse.plans.dimensions import build_calendar

PARSE_CASES = {
    ParseRule.KEEP_CASE: {
        " Ab 1 ": "Ab 1",
        "": "n.a.",
        "   ": "n.a.",
        None: "n.a.",
        "N.A.": "N.A.",
    },
    ParseRule.LOWER_CASE: {" ÅB 1 ": "åb 1", "N.A.": "n.a.", "\tx": "\tx", " x": " x"},
    ParseRule.LABEL: {" Old  Town ": "old__town", "CRÈME": "crème", " ": "n.a."},
    ParseRule.DATE: {
        " 29-02-2024 ": date(2024, 2, 29),
        "01/02/2024": date(2024, 2, 1),
        "10-10-1582": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "29-02-2023",
                "01-13-2024",
                "1/2/2024",
                "01-02/2024",
                "2024-02-01",
                "01-02-2024\n",
            ]
        ),
        **dict.fromkeys(["01-02-2024 10:00", "01-01-0000", "", None]),
    },
    ParseRule.TIME: {
        "31/12/2024 23:59": datetime(2024, 12, 31, 23, 59),
        **dict.fromkeys(
            [
                "31-12-2024 24:00",
                "31-12-2024 10:60",
                "31-12-2024",
                "31-12-2024 10:00:00",
                "31-04-2024 10:00",
            ]
        ),
    },
    ParseRule.COUNT: {
        "007": 7,
        "2147483647": 2147483647,
        **dict.fromkeys(["2147483648", "-1", "+1", "1.0", "٣", "1\n"]),
    },
    ParseRule.SIGNED_COUNT: {" -5 ": -5, **dict.fromkeys(["--5", "5-", "1e3"])},
    ParseRule.AMOUNT: {
        "12.345": Decimal("12.35"),
        "-0.005": Decimal("-0.01"),
        "0." + "4" * 100: Decimal("0.44"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(
            ["99999999.995", "9" * 100, ".5", "5.", "1e3", "$5", "5,5", "NaN"]
        ),
    },
}


@pytest.mark.parametrize("reading", PARSE_CASES)
def test_clean_value_parses_strictly(spark, reading):
    input_df = spark.range(1).select(
        F.explode(F.lit(list(PARSE_CASES[reading]))).alias("text")
    )
    assert (
        dict(input_df.select("text", clean_value(F.col("text"), reading)).collect())
        == PARSE_CASES[reading]
    )


def test_channel_column_counts_match_extracts():
    assert (len(OFFLINE.columns), len(ONLINE.columns)) == (44, 45)


def test_row_signature_is_md5_of_source_ids_and_timestamps(spark):
    landing = make_landing(
        spark,
        [
            {
                "product_id": " P1 ",
                "promotion_end_date": "soon",
                "employee_name": "Ann Bo",
            }
        ],
    )
    hash_input = (
        "sl_offline_retail|src_offline_retail|t1|2024-03-15 10:00:00|customer_id1|P1|promotion_id1|delivery_id1|"
        "ann_bo|2024-03-15 10:00:00|1900-01-01 00:00:00"
    )
    assert (
        landing.select("row_sig").first().row_sig
        == hashlib.md5(hash_input.encode()).hexdigest()
    )


def test_source_keys_use_fallbacks_for_missing_values(spark):
    row = {
        "date_of_birth": "",
        "store_location": "",
        "store_state": "",
        "employee_hire_date": "",
        "employee_name": "Bo",
    }
    keys = (
        make_landing(spark, [row])
        .select("customer_src_id", "store_src_id", "city_src_id", "employee_src_id")
        .first()
    )
    assert tuple(keys) == (
        "gender1-marital_status1-n.a.-2000-02-01-customer_zip_code1-customer_city1-customer_state1",
        "n.a.",
        "customer_city1-customer_state1",
        "bo-1900-01-01",
    )


def test_calendar_matches_python_across_year_boundaries_and_leap_day(spark):
    rows = build_calendar(spark, date(2019, 12, 25), date(2021, 1, 5)).collect()
    assert [row.full_date for row in rows] == [
        date(2019, 12, 25) + timedelta(offset) for offset in range(378)
    ]
    for row in rows:
        day = row.full_date
        next_day = row.full_date + timedelta(1)
        assert (row.date_surr_id, row.week_of_year) == (
            int(f"{day:%Y%m%d}"),
            day.isocalendar().week,
        )
        assert row.is_weekend == (day.weekday() >= 5)
        assert row.is_quarter_end == (next_day.day == 1 and next_day.month % 3 == 1)


@pytest.mark.parametrize(
    ("day", "first_month", "expected"),
    [
        ("2024-03-31", 4, (2023, 4, "spring")),
        ("2024-04-01", 4, (2024, 1, "spring")),
        ("2024-12-31", 1, (2024, 4, "winter")),
        ("2024-10-31", 11, (2023, 4, "autumn")),
    ],
)
def test_fiscal_periods(spark, day, first_month, expected):
    assert (
        tuple(
            spark.range(1)
            .select(*named(fiscal_attributes(F.to_date(F.lit(day)), first_month)))
            .first()
        )
        == expected
    )


def test_shift_month_crosses_year_boundaries():
    assert [shift_month(202501, months) for months in (-13, -1, 0, 11, 12)] == [
        202312,
        202412,
        202501,
        202512,
        202601,
    ]
