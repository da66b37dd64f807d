"""Tests for query plan properties that matter at scale and for code paths used only by large tables."""

from __future__ import annotations

import re

import pytest

from tests.comparison import assert_matches_sql, get_job, get_physical_plan
from tests.made_up import generate_edge_case_rows, make_raw_row, copy_tables_with_rows
from tillhouse.model.channels import OFFLINE
from tillhouse.plans import mapping
from tillhouse.plans.landing import Landing
from tillhouse.queries import profiling, reporting


def test_cleaning_prunes_columns_and_pushes_down_filters(spark, mixed_data, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(
        mapping.DELIVERY.descriptions(
            Landing.from_folder(spark, mixed_data, [OFFLINE]).bulk()
        )
    )
    scanned_columns = set(re.findall(r"(\w+):string", plan.partition("ReadSchema")[2]))
    assert scanned_columns == {
        "delivery_id",
        "delivery_type",
        "delivery_status",
        "shipping_partner",
        "load_type",
    }
    assert "PushedFilters: [EqualNullSafe(load_type,BULK)]" in plan


def test_daily_sales_shuffles_once_to_deduplicate_and_once_to_aggregate(
    spark, mixed_data
):
    plan = get_physical_plan(reporting.report_daily_sales(spark, mixed_data))
    assert (
        plan.count("Exchange") == 2
        and "TakeOrderedAndProject" in plan
        and "Window" not in plan
    )


def test_approx_hot_keys_avoids_shuffle_by_key(spark, mixed_data):
    assert "hashpartitioning" not in get_physical_plan(
        profiling.approx_hot_keys(spark, mixed_data)
    )


@pytest.fixture(scope="module")
def skewed_data(data_root, tmp_path_factory):
    """Write a dataset with edge cases and enough rows for one customer, product and employee to trigger salting."""
    rows_by_table = generate_edge_case_rows(seed=3)
    rows_by_table["offline_raw"] += [
        make_raw_row(
            OFFLINE, i, batch_id=904, load_type="BULK" if i % 2 else "INCREMENTAL"
        )
        for i in range(2400)
    ]
    data_dir = tmp_path_factory.mktemp("skewed")
    copy_tables_with_rows(data_root / "sf0.001", data_dir, rows_by_table)
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["load_fact_catchup", "report_customer_360", "resolve_employee_as_of"]
)
def test_results_match_sql_with_broadcast_disabled(name, spark, settings, skewed_data):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(name, get_job(name)(spark, skewed_data), skewed_data)
