"""Tests for consumers of a loaded warehouse: reports, row-level security and the CLI."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from tests.comparison import assert_same_rows, get_physical_plan
from tests.made_up import format_csv_line, make_raw_row
from tillhouse.cli import main
from tillhouse.model.channels import OFFLINE
from tillhouse.model.tables import FACT_TABLE
from tillhouse.plans.landing import Landing
from tillhouse.queries.scenario import AS_OF, build_single_load_warehouse
from tillhouse.reporting import sales
from tillhouse.reporting.star import LandedStarSchema, WarehouseStarSchema
from tillhouse.reporting.visibility import (
    CUSTOMER_ROLE,
    EMPLOYEE_ROLE,
    AppSession,
    read_with_row_level_security,
)

REPORTS = {
    "daily": sales.daily_sales,
    "monthly": sales.aggregate_monthly_sales,
    "fiscal": sales.aggregate_sales_by_fiscal_season,
    "recent": partial(sales.get_recent_transactions, as_of=AS_OF),
    "customers": partial(sales.build_customer_360, as_of=AS_OF),
    "profiles": lambda star: star.customer_profiles(),
}


@pytest.fixture(scope="module")
def landing(spark, mixed_data):
    return Landing.from_folder(spark, mixed_data, with_feed=True)


@pytest.fixture(scope="module")
def loaded(landing):
    return build_single_load_warehouse(landing)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_between_warehouse_and_landed_star_schemas(name, loaded, landing):
    warehouse_df = REPORTS[name](WarehouseStarSchema(loaded))
    landed_df = REPORTS[name](LandedStarSchema(landing))
    assert warehouse_df.dtypes == landed_df.dtypes
    assert_same_rows(warehouse_df.collect(), landed_df.collect())


def test_recent_sales_query_prunes_partitions_and_scans_only_required_dimensions(
    loaded,
):
    recent_sales = WarehouseStarSchema(loaded).sales(
        "total_sales", "store_key", since=date(2024, 12, 12)
    )
    plan = get_physical_plan(recent_sales)
    assert (
        ">= 202412" in plan.partition("PartitionFilters")[2]
        and plan.count("FileScan") == 2
    )


def test_daily_sales_prunes_warehouse_partitions_and_filters_landed_rows_before_shuffle(
    loaded, landing, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    since = (
        sales.daily_sales(WarehouseStarSchema(loaded)).collect()[-1].transaction_date
    )
    assert (
        f">= {since:%Y%m}"
        in get_physical_plan(sales.daily_sales(WarehouseStarSchema(loaded))).partition(
            "PartitionFilters"
        )[2]
    )
    assert (
        f">= {since} 00:00:00"
        in get_physical_plan(sales.daily_sales(LandedStarSchema(landing))).rpartition(
            "Exchange"
        )[2]
    )


@pytest.mark.parametrize("table", ["nf_employees_scd", "dim_employees_scd"])
def test_employee_sees_own_rows_and_allowed_positions(loaded, table):
    all_rows = loaded[table].read().collect()
    employee_src_id = next(
        row.employee_src_id
        for row in all_rows
        if row.employee_position not in ("cashier", "n.a.")
    )
    visible_df = read_with_row_level_security(
        loaded,
        table,
        AppSession(
            EMPLOYEE_ROLE, employee_src_id, allowed_employee_positions="cashier,cashier"
        ),
    )
    expected = [
        row
        for row in all_rows
        if row.employee_src_id == employee_src_id or row.employee_position == "cashier"
    ]
    assert 1 < len(expected) < len(all_rows)
    assert_same_rows(visible_df.collect(), expected)
    assert read_with_row_level_security(
        loaded, table, AppSession(EMPLOYEE_ROLE)
    ).isEmpty()


def test_customer_sees_own_profiles_transactions_and_locations(loaded):
    rows = {
        name: loaded[f"nf_{name}"].read().collect()
        for name in ("customers", "transactions", "addresses", "cities", "states")
    }
    customer_id_nk = min(
        row.customer_id_nk for row in rows["customers"] if row.address_id > 0
    )

    def semi_join(name: str, join_key: str, right_rows: list) -> list:
        return [
            row
            for row in rows[name]
            if row[join_key] in {right_row[join_key] for right_row in right_rows}
        ]

    expected = {
        "customers": [
            row for row in rows["customers"] if row.customer_id_nk == customer_id_nk
        ]
    }
    expected["transactions"] = semi_join(
        "transactions", "customer_id", expected["customers"]
    )
    expected["addresses"] = semi_join("addresses", "address_id", expected["customers"])
    expected["cities"] = semi_join("cities", "city_id", expected["addresses"])
    expected["states"] = semi_join("states", "state_id", expected["cities"])
    for name, expected_rows in expected.items():
        assert 0 < len(expected_rows) < len(rows[name])
        assert_same_rows(
            read_with_row_level_security(
                loaded,
                f"nf_{name}",
                AppSession(CUSTOMER_ROLE, current_customer_id_nk=customer_id_nk),
            ).collect(),
            expected_rows,
        )


@pytest.mark.parametrize("card", [None, "", "n.a."])
def test_unidentified_customer_sees_no_rows(loaded, card):
    assert read_with_row_level_security(
        loaded,
        "nf_transactions",
        AppSession(CUSTOMER_ROLE, current_customer_id_nk=card),
    ).isEmpty()


def test_roles_can_read_only_granted_tables(loaded):
    assert (
        read_with_row_level_security(
            loaded, FACT_TABLE, AppSession("role_bi_reader")
        ).count()
        == loaded[FACT_TABLE].read().count()
    )
    for role, table in (
        ("role_bi_reader", "nf_customers"),
        (CUSTOMER_ROLE, FACT_TABLE),
        (EMPLOYEE_ROLE, "nf_states"),
        ("guest", FACT_TABLE),
    ):
        with pytest.raises(PermissionError):
            read_with_row_level_security(loaded, table, AppSession(role))


@pytest.mark.parametrize("role", ["role_auditor", "role_dq_analyst"])
def test_audit_roles_can_read_audit_log_tables(loaded, role):
    tables = ("etl_batch_run", "etl_step_run", "etl_log")
    assert [
        read_with_row_level_security(loaded, table, AppSession(role)).count()
        for table in tables
    ] == [1, 31, 33]


def test_cli_runs_end_to_end_from_files_to_reports(spark, tmp_path, capsys):
    def run_cli(*args: str) -> str:
        assert main([str(tmp_path / "warehouse"), *args]) == 0
        return capsys.readouterr().out

    (tmp_path / "drop").mkdir()
    record = format_csv_line(OFFLINE, make_raw_row(OFFLINE, total_sales="12.34"))
    (tmp_path / "drop" / "a_off.csv").write_text(
        f"{format_csv_line(OFFLINE)}\n{record}\n"
    )
    assert "PASS" in run_cli("headers", str(tmp_path / "drop"))
    assert "DONE" in run_cli("ingest", str(tmp_path / "drop"))
    assert f"{FACT_TABLE}: 1 inserted" in run_cli("load", "--gate")
    assert "12.34" in run_cli("report", "daily")
    assert "Friday" in run_cli(
        "sql",
        f"SELECT day_name FROM {FACT_TABLE} JOIN dim_dates ON date_surr_id = transaction_date_sk",
    )
    assert "1 updated" in run_cli("fiscal-year", "1")
    assert "spring" in run_cli("report", "fiscal")
    assert "sales_error" in run_cli("offenders", "keys")
    assert "wanted_key" in run_cli("explain-unknown")
    assert "1 deleted" in run_cli("roll-window", "202501", "3")
    assert "Months built: 202403." in run_cli("rebuild-month", "2024", "3")
    assert "roll_fact_window" in run_cli("runs")
