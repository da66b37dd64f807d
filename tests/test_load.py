"""Tests for the warehouse load: idempotency, restartability and load options."""

from __future__ import annotations

import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.made_up import OPEN_END, make_table_df, make_landing, make_raw_dfs
from tillhouse.model.changes import RowCounts
from tillhouse.model.channels import OFFLINE
from tillhouse.model.tables import FACT_TABLE, MEMBER_TABLES
from tillhouse.operators.frames import union_all
from tillhouse.plans import fact, normalized, upkeep
from tillhouse.plans.adoption import adopt, adopt_warehouse
from tillhouse.plans.dimensions import load_dates, set_fiscal_year
from tillhouse.plans.ingestion import update_clean_table
from tillhouse.plans.landing import Landing
from tillhouse.plans.load import STEP_ORDER, STEPS, run_load, resolve_steps
from tillhouse.plans.setup import initialize_warehouse
from tillhouse.plans.steps import LoadRules
from tillhouse.reporting.sales import aggregate_sales_by
from tillhouse.reporting.star import WarehouseStarSchema
from tillhouse.sources.journal import AuditLog
from tillhouse.sources.warehouse import Warehouse

FIRST_RUN = datetime(2024, 4, 1)
SECOND_RUN = datetime(2024, 6, 1)
BULK = [{"transaction_date": "10-01-2024 09:00"}, {}]
INCREMENTAL_ROWS = [
    {"transaction_id": "t2", "total_sales": "99"},
    {"transaction_id": "late", "transaction_date": "20-01-2024 09:00"},
    {
        "transaction_id": "gap",
        "transaction_date": "20-02-2024 09:00",
        "product_id": "p2",
        "product_stock": "9",
    },
    {
        "transaction_id": "new",
        "transaction_date": "02-05-2024 09:00",
        "employee_salary": "20",
        "customer_id": "d",
        "gender": "x",
    },
]


def snapshot_warehouse(warehouse: Warehouse) -> list:
    """Collect all rows from every load target, including IDs and timestamps."""
    table_dfs = (
        warehouse[name]
        .read()
        .select(F.lit(name).alias("name"), F.to_json(F.struct("*")).alias("row"))
        for name in STEPS
    )
    return sorted(union_all(table_dfs).collect())


def collect_fact_ids(warehouse: Warehouse) -> list[str]:
    return sorted(
        row.transaction_src_id for row in warehouse[FACT_TABLE].read().collect()
    )


def copy_warehouse(warehouse: Warehouse, dest_dir: Path) -> Warehouse:
    return Warehouse(
        warehouse.spark, str(shutil.copytree(warehouse.root, dest_dir / "copy"))
    )


@pytest.fixture(scope="module")
def after_bulk(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("bulk")))
    run_load(warehouse, make_landing(spark, BULK), run_time=FIRST_RUN)
    return warehouse


@pytest.fixture(scope="module")
def after_increment(spark, after_bulk, tmp_path_factory):
    warehouse = copy_warehouse(after_bulk, tmp_path_factory.mktemp("increment"))
    run_load(warehouse, make_landing(spark, INCREMENTAL_ROWS), run_time=SECOND_RUN)
    return warehouse


@pytest.fixture
def loaded(after_increment, tmp_path):
    return copy_warehouse(after_increment, tmp_path)


def test_steps_are_in_dependency_order():
    assert len(STEPS) == 31
    assert all(
        STEP_ORDER[name] < STEP_ORDER[step.target]
        for step in STEPS.values()
        for name in step.inputs
    )


def test_single_target_load_writes_only_required_tables(spark, warehouse):
    run_load(warehouse, make_landing(spark, BULK), ["dim_promotions"])
    written_tables = {path.name for path in Path(warehouse.root).iterdir()}
    assert written_tables == {
        "journal",
        "mapping_promotions",
        "nf_promotion_types",
        "nf_promotions",
        "dim_promotions",
    }
    with pytest.raises(ValueError, match="Unknown target dim_weather"):
        resolve_steps(["dim_weather"])


def test_load_is_idempotent(spark, loaded):
    before = snapshot_warehouse(loaded)
    result = run_load(loaded, make_landing(spark, INCREMENTAL_ROWS))
    assert {counts.status for counts in result.counts.values()} == {"NO_CHANGE"}
    assert snapshot_warehouse(loaded) == before


def test_resumed_load_matches_uninterrupted_load(
    spark, after_bulk, after_increment, tmp_path, monkeypatch
):
    warehouse = copy_warehouse(after_bulk, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="executor lost"
    ):
        patch.setattr(
            normalized,
            "or_zero",
            lambda name: F.raise_error("executor lost").cast("int"),
        )
        run_load(warehouse, make_landing(spark, INCREMENTAL_ROWS), run_time=SECOND_RUN)
    assert warehouse["nf_transactions"].read().count() == 2 and collect_fact_ids(
        warehouse
    ) == ["t1", "t2"]

    restarted = Warehouse(spark, warehouse.root)
    run_load(restarted, make_landing(spark, INCREMENTAL_ROWS), run_time=SECOND_RUN)
    assert snapshot_warehouse(restarted) == snapshot_warehouse(after_increment)
    audit_log = AuditLog(restarted)
    assert [
        row.status for row in audit_log.batches().orderBy("batch_id").collect()
    ] == ["SUCCESS", "FAILED", "SUCCESS"]
    (failed_step,) = audit_log.steps().filter("status = 'FAILED'").collect()
    assert (
        failed_step.target_object == "nf_transactions"
        and "executor lost" in failed_step.error_message
    )


@pytest.mark.parametrize(
    "table",
    [
        "nf_customers",
        "nf_products",
        "nf_employees_scd",
        "dim_products",
        "dim_employees_scd",
    ],
)
def test_surrogate_keys_are_stable_across_loads(after_bulk, after_increment, table):
    before, after = (
        {row[:2] for row in warehouse[table].read().collect()}
        for warehouse in (after_bulk, after_increment)
    )
    assert before <= after


def test_catch_up_skips_loaded_months_and_late_arriving_sales(
    after_bulk, after_increment
):
    assert collect_fact_ids(after_increment) == ["new", "t1", "t2"]
    assert set(after_bulk[FACT_TABLE].state.parts) < set(
        after_increment[FACT_TABLE].state.parts
    )
    assert fact.find_stale_months(after_increment) == [202401, 202402]


def test_rebuild_month_is_idempotent(loaded):
    other_parts = [
        part for part in loaded[FACT_TABLE].state.parts if part.partition != 202401
    ]
    for _ in range(2):
        assert fact.rebuild_month(loaded, 2024, 1) == RowCounts(inserted=2)
        assert collect_fact_ids(loaded) == ["late", "new", "t1", "t2"]
    assert fact.rebuild_month(loaded, 2019, 1).status == "NO_CHANGE"
    assert set(other_parts) < set(loaded[FACT_TABLE].state.parts)


def test_refresh_rebuilds_only_months_with_late_arriving_sales(loaded):
    (january_path,) = loaded[FACT_TABLE].paths(partitions=[202401])
    assert (
        fact.refresh_late_months(loaded).note
        == f"Months built: 202401, 202402. Now obsolete: {january_path}"
    )
    assert loaded[FACT_TABLE].obsolete_paths() == [january_path]
    assert collect_fact_ids(loaded) == ["gap", "late", "new", "t1", "t2"]
    assert fact.refresh_late_months(loaded).status == "NO_CHANGE"


def test_retention_window_drops_old_months_from_fact_table_only(loaded):
    (january_path,) = loaded[FACT_TABLE].paths(partitions=[202401])
    counts = fact.roll_window(loaded, current_month=202404, window_months=2)
    assert counts == RowCounts(deleted=1) and counts.note.endswith(january_path)
    assert loaded[FACT_TABLE].obsolete_paths() == [january_path]
    assert (
        fact.roll_window(loaded, current_month=202404, window_months=2).status
        == "NO_CHANGE"
    )
    assert (
        collect_fact_ids(loaded) == ["new", "t2"]
        and loaded["nf_transactions"].read().count() == 5
    )
    assert fact.get_retention_start_month(loaded) == 202402


def test_effective_dated_fact_reflects_late_arriving_employee_changes(spark, warehouse):
    rules = LoadRules(refresh_late_months=True, sellers_as_of=True)
    pay_by_day = {"01-01": 10, "15-01": 10, "01-02": 20, "01-03": 10, "20-03": 10}
    sales = [
        {"transaction_date": f"{day}-2024 00:00", "employee_salary": str(pay)}
        for day, pay in pay_by_day.items()
    ]

    def collect_salaries_and_ids() -> list[tuple]:
        sales_df = WarehouseStarSchema(warehouse).sales(
            "transaction_dt", "employee_salary", "employee_surr_id"
        )
        return list(zip(*sorted(sales_df.collect())))[1:]

    run_load(warehouse, make_landing(spark, sales), run_time=FIRST_RUN, rules=rules)
    salaries, old_ids = collect_salaries_and_ids()
    assert salaries == (10, 10, 20, 10, 10) and len(set(old_ids)) == 3

    # The first observation invalidates the version starting March 1; the second opens a new one on March 10.
    late_changes = [(datetime(2024, 3, 1), 20), (datetime(2024, 3, 10), 10)]
    employee = {
        "employee_src_id": "employee_name1-2000-02-01",
        "employee_position": "employee_position1",
    }
    feed = [
        employee | {"transaction_dt": time, "employee_salary": Decimal(pay)}
        for time, pay in late_changes
    ]
    counts = run_load(
        warehouse,
        make_landing(spark, sales, feed=feed),
        run_time=SECOND_RUN,
        rules=rules,
    ).counts
    salaries, new_ids = collect_salaries_and_ids()
    assert (
        salaries == (10, 10, 20, 20, 10)
        and new_ids[:4] == (*old_ids[:3], old_ids[2])
        and new_ids[4] not in old_ids
    )
    assert counts[FACT_TABLE].note.startswith("Months built: 202403.")

    rerun = run_load(warehouse, make_landing(spark, sales, feed=feed), rules=rules)
    assert {counts.status for counts in rerun.counts.values()} == {"NO_CHANGE"}


def test_effective_dating_can_be_enabled_after_initial_load(spark, loaded):
    def collect_salaries() -> dict[str, int]:
        return dict(
            WarehouseStarSchema(loaded)
            .sales("transaction_id", "employee_salary")
            .collect()
        )

    fact.rebuild_month_partitions(
        loaded, [202401, 202403, 202405], SECOND_RUN, LoadRules()
    )
    assert collect_salaries() == {"t1": 20, "late": 20, "t2": 20, "new": 20}
    run_load(
        loaded,
        make_landing(spark),
        ["dim_employees_scd"],
        rules=LoadRules(sellers_as_of=True),
    )
    fact.rebuild_month_partitions(
        loaded, [202401, 202403, 202405], SECOND_RUN, LoadRules(sellers_as_of=True)
    )
    assert collect_salaries() == {"t1": 10, "late": 10, "t2": 10, "new": 20}


def test_incremental_load_skips_processed_landing_data_and_unaffected_partitions(
    spark, warehouse
):
    def load_batch(rows: list[dict], rules: LoadRules = LoadRules()) -> list[int]:
        warehouse[OFFLINE.raw_table].append(make_raw_dfs(spark, rows)[OFFLINE])
        update_clean_table(warehouse, OFFLINE)
        targets = ["mapping_transactions", "nf_employees_scd", "mapping_customers"]
        counts = run_load(
            warehouse, Landing.stored(warehouse), targets, rules=rules
        ).counts
        return [counts[name].inserted for name in targets]

    assert load_batch(BULK) == [2, 1, 1]
    assert load_batch(
        [*INCREMENTAL_ROWS, {"transaction_id": "t2", "gender": "kept out"}]
    ) == [3, 1, 1]
    assert load_batch([], LoadRules(admit_new_keys=True)) == [0, 0, 1]

    # Deliberately corrupt these files so that any attempt to read them fails.
    monthly_tables = (warehouse["mapping_transactions"], warehouse["mapping_employees"])
    unaffected_paths = [
        table.paths(partitions=[202402, 202405]) for table in monthly_tables
    ]
    for directory in sum(unaffected_paths, warehouse[OFFLINE.clean_table].paths()):
        for file in Path(directory).glob("*.parquet"):
            file.write_bytes(b"corrupted")
    june_sale = {
        "transaction_id": "june",
        "transaction_date": "01-06-2024 09:00",
        "employee_salary": "30",
    }
    assert load_batch([*BULK, june_sale]) == [1, 1, 0]


def test_change_older_than_latest_observation_creates_no_version(spark, warehouse):
    for day, salary in (("01-01", "10"), ("01-05", "10"), ("01-03", "20")):
        sale = {"transaction_date": f"{day}-2024 00:00", "employee_salary": salary}
        run_load(warehouse, make_landing(spark, [sale]), ["nf_employees_scd"])
    assert [
        row.employee_salary for row in warehouse["nf_employees_scd"].members().collect()
    ] == [10]


def test_reports_group_by_configured_fiscal_year(loaded):
    def collect_calendar_rows() -> list:
        return sorted(
            loaded["dim_dates"].read().drop("fiscal_year", "fiscal_quarter").collect()
        )

    def count_lines_by_period() -> list[tuple]:
        totals_df = aggregate_sales_by(
            WarehouseStarSchema(loaded), "fiscal_year", "fiscal_quarter", "season"
        )
        return sorted(row[:4] for row in totals_df.collect())

    before = collect_calendar_rows()
    assert count_lines_by_period() == [
        (2023, 4, "spring", 1),
        (2023, 4, "winter", 1),
        (2024, 1, "spring", 1),
    ]
    set_fiscal_year(loaded, 3)
    assert (
        count_lines_by_period() == [(2023, 4, "winter", 1), (2024, 1, "spring", 2)]
        and collect_calendar_rows() == before
    )
    load_dates(loaded, date(2025, 3, 1), date(2025, 3, 1), SECOND_RUN)
    assert (
        loaded["dim_dates"].read().filter("date_surr_id = 20250301").first().fiscal_year
        == 2025
    )


def test_incremental_read_returns_only_changed_members(after_bulk, after_increment):
    for table, changed_count in (
        ("nf_customers", 1),
        ("nf_products", 1),
        ("nf_employees_scd", 2),
    ):
        assert (
            after_increment[table]
            .read(after_version=after_bulk[table].state.version)
            .count()
            == changed_count
        )


def test_dimension_catches_up_after_multiple_upstream_merges(spark, warehouse):
    run_load(warehouse, make_landing(spark, [{}]), ["dim_products"])
    run_load(
        warehouse,
        make_landing(spark, [{"product_id": "p2", "product_stock": "9"}]),
        ["nf_products"],
    )
    run_load(
        warehouse,
        make_landing(spark, [{"product_id": "p3", "product_name": "other"}]),
        ["dim_products"],
    )
    stock_df = (
        warehouse["dim_products"].members().select("product_name", "product_stock")
    )
    assert dict(stock_df.collect()) == {"product_name1": 9, "other": 3}


def test_city_key_collision_keeps_first_name_in_sort_order(spark, warehouse):
    locations = [
        {"customer_city": "a-b", "customer_state": "c"},
        {"customer_city": "a", "customer_state": "b-c"},
    ]
    run_load(warehouse, make_landing(spark, online=locations), ["nf_cities"])
    cities_df = (
        warehouse["nf_cities"].members().join(warehouse["nf_states"].read(), "state_id")
    )
    assert cities_df.select("city_src_id", "city_name", "state_name").collect() == [
        ("a-b-c", "a", "b-c")
    ]


def test_initialization_creates_unknown_members_and_load_preserves_them(
    spark, warehouse
):
    initialize_warehouse(warehouse, FIRST_RUN)
    employee = warehouse["dim_employees_scd"].read().first()
    day = warehouse["dim_dates"].read().first()
    assert (employee.employee_surr_id, employee.is_active, employee.end_dt) == (
        -1,
        False,
        OPEN_END,
    )
    assert (day.date_surr_id, day.full_date, day.day_name) == (
        -1,
        date(1900, 1, 1),
        "Unknown",
    )

    run_load(
        warehouse, make_landing(spark, BULK), ["dim_products", "dim_employees_scd"]
    )
    for name in ("nf_product_categories", "dim_products", "dim_employees_scd"):
        assert (warehouse[name].read().count(), warehouse[name].members().count()) == (
            2,
            1,
        )


def test_unknown_members_contain_only_sentinel_values(warehouse):
    initialize_warehouse(warehouse, FIRST_RUN)
    sentinels = {
        "string": "n.a.",
        "date": date(1900, 1, 1),
        "timestamp": datetime(1900, 1, 1),
        "boolean": False,
    }
    common_overrides = {
        **dict.fromkeys(["insert_dt", "update_dt"], FIRST_RUN),
        **dict.fromkeys(["day_name", "month_name"], "Unknown"),
        **dict.fromkeys(
            ["day_of_month", "month_of_year", "quarter_of_year", "week_of_year"], 1
        ),
        "year_of_date": 1900,
        "end_dt": OPEN_END,
    }
    normalized_overrides = {
        **dict.fromkeys(["source_system", "source_table"], "MANUAL"),
        **dict.fromkeys(
            ["product_stock", "website_visits", "customer_support_calls"], 0
        ),
    }
    assert len(MEMBER_TABLES) == 21
    for spec in MEMBER_TABLES:
        overrides = common_overrides | (
            normalized_overrides if spec.name.startswith("nf_") else {}
        )
        expected = {
            name: overrides.get(name, sentinels.get(data_type, -1))
            for name, data_type in spec.columns.items()
        }
        assert [row.asDict() for row in warehouse.table(spec).read().collect()] == [
            expected
        ]


def test_load_dates_inserts_only_missing_dates(warehouse):
    assert (
        load_dates(warehouse, date(2024, 2, 27), date(2024, 3, 1), FIRST_RUN).inserted
        == 4
    )
    assert (
        load_dates(warehouse, date(2024, 2, 26), date(2024, 3, 2), SECOND_RUN).inserted
        == 2
    )


def test_adopted_transactions_are_not_reloaded(spark, after_bulk, warehouse):
    adopt(
        warehouse,
        "nf_transactions",
        after_bulk["nf_transactions"].read().drop("month_key"),
    )
    assert (
        run_load(warehouse, make_landing(spark, INCREMENTAL_ROWS), ["nf_transactions"])
        .counts["nf_transactions"]
        .inserted
        == 3
    )
    with pytest.raises(ValueError, match="already has rows"):
        adopt(warehouse, "nf_transactions", after_bulk["nf_transactions"].read())


def test_adopted_warehouse_preserves_ids_and_never_reuses_orphaned_keys(
    spark, after_bulk, warehouse
):
    legacy_dfs = {
        name: after_bulk[name].read()
        for name in STEPS
        if not name.startswith(("mapping", "dim_dates"))
    }
    legacy_dfs[FACT_TABLE] = legacy_dfs[FACT_TABLE].withColumn(
        "customer_surr_id", F.lit(10**9)
    )
    legacy_dfs["nf_transactions"] = legacy_dfs["nf_transactions"].withColumn(
        "customer_id", F.lit(10**8)
    )
    legacy_dfs["nf_products"] = legacy_dfs["nf_products"].withColumn(
        "product_stock", F.lit(99)
    )
    adopt_warehouse(warehouse, legacy_dfs, FIRST_RUN)
    month_paths = warehouse[FACT_TABLE].paths()
    assert fact.find_stale_months(warehouse) == []

    run_load(warehouse, make_landing(spark, INCREMENTAL_ROWS), run_time=SECOND_RUN)
    new_customer = warehouse["dim_customers"].read().filter("gender = 'x'").first()
    (product,) = warehouse["dim_products"].members().collect()
    assert (
        new_customer.customer_src_id > 10**8 and new_customer.customer_surr_id > 10**9
    )
    assert (product[:2], product.product_stock) == (
        after_bulk["dim_products"].members().first()[:2],
        9,
    )
    assert collect_fact_ids(warehouse) == ["new", "t1", "t2"] and set(
        month_paths
    ) < set(warehouse[FACT_TABLE].paths())

    rerun = run_load(warehouse, make_landing(spark, INCREMENTAL_ROWS))
    assert {counts.status for counts in rerun.counts.values()} == {"NO_CHANGE"}
    assert (
        AuditLog(warehouse)
        .steps()
        .filter(f"step_name = 'adopt_{FACT_TABLE}'")
        .first()
        .rows_inserted
        == 2
    )


def test_customer_and_employee_feed_merges_are_idempotent(spark, loaded):
    landing = make_landing(spark, [{"last_purchase_date": ""}, {"gender": "y"}])
    salary_change = {
        "employee_src_id": "employee_name1-2000-02-01",
        "employee_salary": Decimal(30),
        "transaction_dt": SECOND_RUN,
    }
    feed_df = make_table_df(spark, "employee_feed", [salary_change])
    assert upkeep.merge_customers(loaded, landing, SECOND_RUN) == RowCounts(
        inserted=1, updated=1
    )
    assert upkeep.merge_employee_feed(loaded, feed_df, SECOND_RUN) == RowCounts(
        inserted=1, closed=1
    )

    paths = loaded["nf_customers"].paths() + loaded["nf_employees_scd"].paths()
    assert upkeep.merge_customers(loaded, landing, SECOND_RUN) == RowCounts()
    assert upkeep.merge_employee_feed(loaded, feed_df, SECOND_RUN) == RowCounts()
    assert loaded["nf_customers"].paths() + loaded["nf_employees_scd"].paths() == paths
