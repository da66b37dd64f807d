"""End-to-end tests for loading successive file deliveries into the star schema. All records are synthetic."""

from __future__ import annotations

import pytest

from tests.made_up import make_raw_row, write_extract
from tillhouse.model.channels import OFFLINE
from tillhouse.model.tables import FACT_TABLE
from tillhouse.plans import delivery
from tillhouse.plans.ingestion import IngestionConfig
from tillhouse.quality.losses import diagnose_unknown_references
from tillhouse.sources.journal import AuditLog


def test_resumes_failed_delivery_rejects_replay_and_loads_late_arriving_sales(
    warehouse, tmp_path, monkeypatch
):
    def run_delivery(name: str, *rows: dict) -> tuple[str, list[tuple]]:
        write_extract(tmp_path / "drop" / f"{name}_off.csv", OFFLINE, rows)
        result = delivery.process_delivery(
            warehouse, IngestionConfig(str(tmp_path / "drop"))
        )
        return (
            result.decision,
            result.files.filter("status = 'DONE'")
            .select("rows_loaded", "repeated_rows")
            .collect(),
        )

    def fail_load(*_, **__):
        raise RuntimeError("cluster lost")

    initial_rows = [
        make_raw_row(OFFLINE, 1),
        make_raw_row(
            OFFLINE, 2, transaction_date="01-05-2024 10:00", store_location=""
        ),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="cluster lost"
    ):
        patch.setattr(delivery, "run_load", fail_load)
        run_delivery("monday", *initial_rows)
    assert run_delivery("resent", *initial_rows, make_raw_row(OFFLINE, 3)) == (
        "NO_GO",
        [(3, 2)],
    )
    assert run_delivery("resent", *initial_rows) == ("GO", [])
    assert run_delivery("late", make_raw_row(OFFLINE, 4, gender="changed")) == (
        "GO",
        [(1, 0)],
    )

    assert sorted(
        row.transaction_src_id for row in warehouse[FACT_TABLE].read().collect()
    ) == ["t1", "t2", "t4"]
    decisions = (
        AuditLog(warehouse)
        .events()
        .filter("log_message LIKE 'Decision%'")
        .orderBy("log_id")
        .collect()
    )
    assert [row.log_message for row in decisions] == ["Decision: GO."] * 2 + [
        "Decision: NO_GO.",
        "Decision: GO.",
    ]
    diagnostics = diagnose_unknown_references(warehouse).select(
        "reference_name", "missing_parts", "reason"
    )
    assert sorted(diagnostics.collect()) == [
        ("customer", [], "suppressed"),
        ("store", ["store_location"], "incomplete"),
    ]
