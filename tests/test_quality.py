"""Tests for the quality suite on valid and corrupted warehouses, the batch quality gate, and persisted findings."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.made_up import make_landing, make_raw_dfs, make_raw_row, write_extract
from tillhouse.model.channels import CHANNELS
from tillhouse.model.tables import FACT_TABLE, TABLES, TableSpec
from tillhouse.plans.fact import roll_window
from tillhouse.plans.ingestion import IngestionConfig, ingest_and_load
from tillhouse.plans.load import run_load
from tillhouse.profiling.keys import measure_join_fanout, profile_key_columns
from tillhouse.quality import gate, stored
from tillhouse.quality.cases import run_suite
from tillhouse.quality.grading import is_blocking
from tillhouse.quality.keys import duplicate_keys
from tillhouse.quality.losses import dropped_rows
from tillhouse.quality.structure import table_drift
from tillhouse.quality.suite import (
    CHILD,
    PARENT,
    UNIQUE,
    QualityCase,
    KeyProbe,
    AggregateProbe,
    run_cases,
)
from tillhouse.sources.journal import utc_now
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def sound(spark, tmp_path_factory):
    """Load valid sales from 400 days ago and today, replacing the landing data in between, then drop the old month."""
    input_dir = tmp_path_factory.mktemp("drop")
    now = utc_now()
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("sound")))
    for age_days in (400, 0):
        for row_number, channel in enumerate(CHANNELS, age_days):
            row = make_raw_row(
                channel,
                row_number,
                transaction_date=f"{now - timedelta(age_days):%d-%m-%Y} 00:00",
            )
            unique_columns = [
                "customer_id",
                "gender",
                "product_id",
                "product_name",
                "delivery_id",
                "delivery_type",
            ]
            row |= dict.fromkeys(unique_columns, f"{channel.name}{age_days}")
            write_extract(
                input_dir / f"{age_days}{channel.file_suffix}", channel, [row]
            )
        ingest_and_load(warehouse, IngestionConfig(str(input_dir), replace=True))
    roll_window(warehouse, now.year * 100 + now.month, 12)
    return warehouse


def findings(results_df) -> dict[tuple[str, str], int]:
    return {
        (row.table_name, row.finding): row.observed
        for row in results_df.collect()
        if row.status != "PASS"
    }


def test_valid_warehouse_passes_all_checks(sound):
    results_df = run_suite(sound, utc_now().date())
    rows = results_df.collect()
    assert findings(results_df) == {}
    assert {row.decision for row in rows} == {"GO"}
    assert {row.test_level for row in rows} == {
        "smoke",
        "unit",
        "system",
        "integration",
        "acceptance",
    }
    assert len({(row.table_name, row.finding) for row in rows}) == len(rows) > 140


def test_corrupted_data_triggers_only_relevant_checks(spark, sound, tmp_path):
    broken = Warehouse(spark, str(shutil.copytree(sound.root, tmp_path / "broken")))
    broken[FACT_TABLE].append(
        broken[FACT_TABLE]
        .read()
        .filter("transaction_src_id = 't0'")
        .withColumn("total_sales", F.lit(-5))
    )
    broken["nf_states"].replace(broken["nf_states"].members())

    results_df = run_suite(broken, utc_now().date())
    assert findings(results_df) == {
        (FACT_TABLE, "repeated row_sig"): 2,
        (FACT_TABLE, "repeated transaction_date and transaction_src_id"): 2,
        (
            FACT_TABLE,
            "negative quantity or unit_price or discount_applied or total_sales",
        ): 1,
        (FACT_TABLE, "total that breaks the amount formula"): 1,
        (FACT_TABLE, "rows differ from nf_transactions"): 1,
        (FACT_TABLE, "sales differ from nf_transactions"): 5,
        (FACT_TABLE, "sales differ from offline_clean and online_clean"): 5,
        ("nf_states", "not exactly one unknown member"): 1,
        ("nf_cities", "state_id missing from nf_states"): 1,
    }
    assert {row.decision for row in broken.kept("quality_results").collect()} == {
        "NO_GO"
    }


def test_orphaned_or_duplicate_surrogate_key_is_blocking_and_reported(
    spark, sound, tmp_path
):
    checks = (stored.check_star_keys, stored.reconcile_fact, stored.reconcile_ids)
    assert [check(sound).decision for check in checks] == ["GO"] * 3

    broken = Warehouse(spark, str(shutil.copytree(sound.root, tmp_path / "broken")))
    broken["dim_customers"].replace(
        broken["dim_customers"].read().filter("gender != 'online0'")
    )
    broken["dim_stores"].append(broken["dim_stores"].members())
    broken["nf_transactions"].replace(
        broken["nf_transactions"].read().filter("transaction_id != 't0'")
    )
    results_df = run_suite(broken, utc_now().date())
    blocking = {
        (row.table_name, row.finding)
        for row in results_df.filter(is_blocking()).collect()
    }
    assert blocking >= {
        (FACT_TABLE, "customer_surr_id missing from dim_customers"),
        ("dim_stores", "repeated store_surr_id"),
    }

    assert [check(broken).decision for check in checks] == ["NO_GO"] * 3
    key_findings_df = broken.kept("star_key_findings").select(
        "dimension_name", "finding", "sales_error"
    )
    assert sorted(key_findings_df.collect()) == [
        ("customer", "dangling", -10),
        ("store", "repeated", 10),
    ]
    assert broken.kept("damaged_sales").select(
        "transaction_id", "finding"
    ).collect() == [("t0", "missing_in_nf")]
    assert broken.kept("missing_ids").collect() == [("mapping_to_nf", "t0", 1)]


def test_check_status_depends_on_failure_rate(spark):
    tables = {
        "hundred": spark.range(100),
        "most": spark.range(95),
        "fewer": spark.range(94),
        "none": spark.range(0),
    }

    def make_case(finding: str, *probes) -> QualityCase:
        return QualityCase("t", finding, "unit", "integrity", "HIGH", probes)

    cases = [
        make_case(
            "five percent",
            KeyProbe("hundred", F.col("id"), CHILD),
            KeyProbe("most", F.col("id"), PARENT),
        ),
        make_case(
            "six percent",
            KeyProbe("hundred", F.col("id"), CHILD),
            KeyProbe("fewer", F.col("id"), PARENT),
        ),
        replace(
            make_case(
                "strict",
                KeyProbe("hundred", F.col("id"), CHILD),
                KeyProbe("most", F.col("id"), PARENT),
            ),
            strict=True,
        ),
        make_case("no keys", KeyProbe("none", F.col("id"), UNIQUE)),
        make_case("not measurable", AggregateProbe("none", F.max("id"))),
    ]
    results = {
        row.finding: (row.status, row.example_key)
        for row in run_cases(tables, cases).collect()
    }
    assert results == {
        "five percent": ("WARN", "95"),
        "six percent": ("FAIL", "94"),
        "strict": ("FAIL", "95"),
        "no keys": ("PASS", None),
        "not measurable": ("FAIL", None),
    }


def test_detects_schema_drift_from_table_spec(spark, sound, warehouse):
    drifted_spec = TableSpec(
        "nf_states", {**TABLES["nf_states"].columns, "state_id": "int"}
    )
    warehouse.table(drifted_spec).append(sound["nf_states"].read())
    warehouse["nf_cities"].create()
    drift = table_drift(
        Warehouse(spark, warehouse.root), ["nf_states", "nf_cities", "nf_addresses"]
    ).collect()
    assert [row.status for row in drift] == ["FAIL", "PASS", "FAIL"]
    assert (drift[0].missing_columns, drift[0].extra_columns) == (
        ["state_id bigint"],
        ["state_id int"],
    )


def test_quality_gate_rejects_replayed_batch_until_revalidated(spark, warehouse):
    replayed = make_landing(
        spark,
        [
            {},
            {"batch_id": 2, "transaction_id": "t1"},
            {"batch_id": 2, "total_sales": "1"},
        ],
    )
    results = {
        (row.batch_id, row.check_name): row
        for row in gate.run_quality_gate(warehouse, replayed).collect()
    }
    assert results[2, "repeated_signature"].decision == "NO_GO"
    assert results[2, "repeated_signature"].example_keys == [
        replayed.select("row_sig").first().row_sig
    ]
    assert results[2, "amount_formula"].example_keys == ["t3"]
    assert gate.exclude_rejected_batches(warehouse, replayed).select(
        "batch_id"
    ).collect() == [(1,)]

    corrected_results = gate.run_quality_gate(
        warehouse, make_landing(spark, [{"batch_id": 2}])
    ).collect()
    assert len(corrected_results) == 8 and {
        row.decision for row in corrected_results
    } == {"GO"}


def test_quality_gate_counts_loaded_rows_as_duplicates_only_in_other_batches(
    spark, warehouse
):
    def check_duplicates(landing) -> dict[int, tuple]:
        results = (
            gate.run_quality_gate(warehouse, landing)
            .filter("check_name = 'repeated_signature'")
            .collect()
        )
        return {row.batch_id: (row.failed_rows, row.decision) for row in results}

    original = make_landing(spark, [{}] * 20 + [{"transaction_id": "t1"}])
    replayed = make_landing(spark, [{"batch_id": 2}] * 22)
    assert check_duplicates(original) == {1: (1, "GO")}
    run_load(warehouse, original, ["mapping_transactions"])
    assert (
        check_duplicates(replayed)
        == check_duplicates(original)
        == {1: (1, "GO"), 2: (20, "NO_GO")}
    )


def test_dropped_rows_keep_their_raw_values(spark):
    (row,) = dropped_rows(
        make_raw_dfs(spark, [{}], [{"transaction_date": " Soon "}])
    ).collect()
    assert (row.reason, row.raw_values.transaction_date, row.raw_values.store_city) == (
        "no_transaction_time",
        " Soon ",
        None,
    )


def test_key_diagnostics_report_most_duplicated_keys_and_handle_nulls(spark):
    df = spark.createDataFrame(
        [("a", "x"), ("a", "y"), ("a", None), ("b", "x"), (None, "x")],
        "card string, key string",
    )
    cards_df = df.select("card")

    assert duplicate_keys({"cards": cards_df})[1].collect() == [("cards", "a", 3, 1)]

    summary_df, top_fanout_df = measure_join_fanout(
        {"self": (cards_df, cards_df)}, examples=1
    )
    assert (
        summary_df.first().joined_rows
        == cards_df.join(cards_df, "card", "left").count()
    )
    assert top_fanout_df.select("lookup_key", "matches").collect() == [("a", 3)]

    metrics_df, duplicates_df = profile_key_columns(df, "owner", "card", "key")
    assert [row.result_value for row in metrics_df.collect()] == [
        5,
        4,
        4,
        2,
        2,
        1,
        1,
        1,
        1,
    ]
    assert set(duplicates_df.select("key_value", "row_count").collect()) == {
        ("a", 3),
        ("x", 3),
    }
