"""Streams must not lose or duplicate rows, even after a crash between two writes of a micro-batch."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up import format_csv_line, make_table_df, make_raw_dfs, make_raw_row
from tillhouse.model.channels import OFFLINE
from tillhouse.plans.ingestion import IngestionConfig
from tillhouse.plans.mapping import get_feed_observations
from tillhouse.streaming import employees, intake, sales


@contextmanager
def inject_failure(monkeypatch, module, function: str):
    def crash(*_):
        raise RuntimeError("crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(module, function, crash)
        yield


def test_daily_sales_include_late_rows_and_drop_duplicates_after_crash(
    spark, warehouse, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox")

    def write_and_run(rows: list[dict]) -> None:
        make_raw_dfs(spark, rows)[OFFLINE].write.parquet(input_dir, "append")
        sales.start_daily_sales(warehouse, {OFFLINE: input_dir}).awaitTermination()

    write_and_run([{}, {"transaction_date": "01-01-2099 00:00"}])
    with inject_failure(monkeypatch, sales, "update_daily_sales"):
        write_and_run(
            [
                {"total_sales": "77"},
                {"transaction_id": "late", "total_sales": "1", "quantity": ""},
            ]
        )
    write_and_run([{}])

    totals = warehouse["daily_sales"].read().drop("source_system")
    assert sorted(totals.collect()) == [
        (date(2024, 3, 15), 2, 1, Decimal(11)),
        (date(2099, 1, 1), 1, 1, Decimal(10)),
    ]


def test_file_ingestion_loads_each_file_exactly_once_after_crash(
    warehouse, tmp_path, monkeypatch
):
    drop_dir = tmp_path / "drop"

    def write_and_run(folder: str, *row_numbers: int) -> None:
        (drop_dir / folder).mkdir(parents=True)
        records = [
            format_csv_line(OFFLINE, make_raw_row(OFFLINE, row_number))
            for row_number in row_numbers
        ]
        (drop_dir / folder / "same_off.csv").write_text(
            "\n".join([format_csv_line(OFFLINE), *records, "made-up,broken,record"])
        )
        intake.start_file_ingestion(
            warehouse, IngestionConfig(str(drop_dir))
        ).awaitTermination()

    with inject_failure(monkeypatch, intake, "append_first_sightings"):
        write_and_run("monday", 1, 2)
    write_and_run("tuesday", 2, 3)

    tables = (
        "offline_raw",
        "offline_malformed",
        "offline_clean",
        "mapping_transactions",
    )
    assert [warehouse[name].read().count() for name in tables] == [4, 2, 4, 3]
    assert sorted(
        row.source_row_num for row in warehouse["offline_raw"].read().collect()
    ) == [1, 1, 2, 2]


def test_late_observations_split_and_merge_scd2_versions_after_crash(
    spark, warehouse, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox")

    def write_and_run(*observations: tuple[str, int, int]) -> None:
        rows = [
            {
                "employee_src_id": key,
                "transaction_dt": datetime(2024, month, 1),
                "employee_salary": Decimal(salary),
            }
            for key, month, salary in observations
        ]
        make_table_df(spark, "employee_feed", rows).write.parquet(input_dir, "append")
        employees.start_employee_history(warehouse, input_dir).awaitTermination()

    write_and_run(
        ("split", 1, 10),
        ("split", 5, 10),
        ("merged", 1, 10),
        ("merged", 3, 5),
        ("merged", 5, 10),
        ("calm", 1, 1),
    )
    with inject_failure(monkeypatch, employees, "employee_history"):
        write_and_run(("split", 3, 20))
    write_and_run(("merged", 3, 10))

    history = warehouse["employee_history"].read().collect()
    assert sorted(
        (row.employee_src_id, row.start_dt.month, row.employee_salary, row.is_active)
        for row in history
    ) == [
        ("calm", 1, 1, True),
        ("merged", 1, 10, True),
        ("split", 1, 10, False),
        ("split", 3, 20, False),
        ("split", 5, 10, True),
    ]
    assert warehouse["employee_observations"].read().count() == 8


def test_micro_batch_does_not_rewrite_files_of_unchanged_employees(spark, warehouse):
    def run_batch(epoch: int, key: str) -> set[str]:
        event_time = datetime(2024, 1, 1 + epoch)
        row = {
            "employee_src_id": key,
            "transaction_dt": event_time,
            "employee_salary": Decimal(epoch),
        }
        employees.merge_observations(
            warehouse,
            get_feed_observations(make_table_df(spark, "employee_feed", [row])),
            epoch,
        )
        return set(warehouse["employee_history"].read().inputFiles())

    unchanged_files = run_batch(0, "calm")
    all_files = run_batch(1, "busy")
    assert (
        run_batch(2, "busy") & all_files == unchanged_files
        and warehouse["employee_history"].read().count() == 3
    )
