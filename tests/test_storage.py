"""Tests for warehouse tables, temporary folders and the audit log."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.comparison import get_physical_plan
from tillhouse.model.changes import MERGE_ACTION_COLUMN, RowCounts
from tillhouse.model.tables import TableSpec
from tillhouse.reporting import audit
from tillhouse.sources.folders import (
    Folder,
    checkpoint_root,
    materialize,
    temporary_folder,
)
from tillhouse.sources.journal import AuditLog
from tillhouse.sources.warehouse import Table, Warehouse

UNPARTITIONED_SPEC = TableSpec("plain", {"id": "bigint"}, id_column="id")
PARTITIONED_SPEC = TableSpec(
    "monthly", {"id": "bigint", "month_key": "int"}, partition_column="month_key"
)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_reader_keeps_snapshot_and_new_session_sees_latest_version(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    assert table.read().dtypes == [("id", "bigint")] and not table.exists
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.append(spark.range(5, 7))
    assert ids(table.read(after_version=1)) == [5, 6]
    assert table.replace(spark.range(3, 4)) == RowCounts(inserted=1)

    reopened = Warehouse(spark, warehouse.root).table(UNPARTITIONED_SPEC)
    assert ids(snapshot_df) == [0, 1] and ids(reopened.read()) == [3]
    assert reopened.state.max_id == 6
    assert len(reopened.obsolete_paths()) == 2


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.append(spark.range(3))
    failing_expr = F.when(F.col("id") == 999, F.raise_error("disk full")).otherwise(
        F.col("id")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(1000, numPartitions=1).select(failing_expr.alias("id"))
        )
    assert ids(table.read()) == [0, 1, 2] and table.obsolete_paths() == []


def test_replace_partitions_preserves_other_partitions_and_supports_pruning(
    spark, warehouse
):
    table = warehouse.table(PARTITIONED_SPEC)
    table.append(spark.range(3).withColumn("month_key", F.col("id") + 202401))
    january_path = table.paths()[0]
    table.replace_partitions(
        spark.range(9, 10).withColumn("month_key", F.lit(202402)), [202402, 202403]
    )
    assert (
        sorted(table.read().collect()) == [(0, 202401), (9, 202402)]
        and january_path in table.paths()
    )
    plan = get_physical_plan(table.read().filter("month_key = 202401"))
    assert "PartitionFilters: [isnotnull(month_key" in plan


def test_merge_rewrites_only_files_with_changed_rows(spark, warehouse, monkeypatch):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.append(spark.range(9, numPartitions=3))
    files = set(table.read().inputFiles())

    def make_merge_df(**id_by_action: int):
        action_exprs = (
            F.when(F.col("id") == row_id, action)
            for action, row_id in id_by_action.items()
        )
        return table.located().withColumn(
            MERGE_ACTION_COLUMN, F.coalesce(*action_exprs, F.lit("unchanged"))
        )

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_write", None)
        assert table.merge(make_merge_df()) == RowCounts()

    inserts_df = spark.range(20, 21).withColumn(MERGE_ACTION_COLUMN, F.lit("inserted"))
    assert table.merge(
        make_merge_df().unionByName(inserts_df, allowMissingColumns=True)
    ) == RowCounts(inserted=1)
    assert files < set(table.read().inputFiles()) and table.obsolete_paths() == []

    version = table.state.version
    assert table.merge(make_merge_df(updated=0, deleted=1)) == RowCounts(
        updated=1, deleted=1
    )
    assert (
        ids(table.read(after_version=version)) == [0]
        and len(files & set(table.read().inputFiles())) == 2
    )
    assert table.merge(make_merge_df(updated=2, deleted=8)) == RowCounts(
        updated=1, deleted=1
    )
    assert (
        ids(table.read()) == [0, 2, 3, 4, 5, 6, 7, 20]
        and len(table.obsolete_paths()) == 3
    )


def test_compaction_preserves_incremental_reads_of_later_versions(spark, warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    for i, month in enumerate([202401, 202402, 202402, 202402, 202402]):
        table.append(spark.range(i, i + 1).withColumn("month_key", F.lit(month)))
    january_paths = table.paths(partitions=[202401])
    table.compact(up_to_version=4, max_parts=2)
    assert (
        len(table.paths(partitions=[202402])) == 2
        and table.paths(partitions=[202401]) == january_paths
    )
    assert ids(table.read()) == [0, 1, 2, 3, 4] and ids(
        table.read(after_version=4)
    ) == [4]


def test_stale_writer_fails_after_concurrent_commit(spark, warehouse):
    warehouse.table(UNPARTITIONED_SPEC).append(spark.range(1))
    stale_table = warehouse.table(UNPARTITIONED_SPEC).pinned()
    Warehouse(spark, warehouse.root).table(UNPARTITIONED_SPEC).append(spark.range(1, 2))
    assert ids(stale_table.read()) == [0]
    with pytest.raises(FileExistsError, match="another run"):
        stale_table.replace(stale_table.read())
    assert ids(warehouse.table(UNPARTITIONED_SPEC).read()) == [0, 1]


def test_step_cleans_up_only_its_own_intermediate_results(spark, warehouse):
    def get_input_paths(df) -> list[Path]:
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    existing_paths = get_input_paths(materialize(spark.range(2)))
    step_paths = []

    def run_step() -> RowCounts:
        step_paths.extend(get_input_paths(materialize(spark.range(2))))
        return RowCounts()

    AuditLog(warehouse).run("job", "table", run_step)
    assert all(path.exists() for path in existing_paths)
    assert step_paths and not any(path.exists() for path in step_paths)


def test_withdraw_removes_rows_by_label(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.append(spark.range(1), label="first")
    table.append(spark.range(1, 2), label="second")
    table.withdraw(["first"])
    assert ids(table.read()) == [1] and table.state.labels == {"second"}


def test_results_persist_across_sessions_even_if_empty(spark, warehouse):
    warehouse.keep("findings", spark.range(3))
    warehouse.keep("findings", spark.range(0).toDF("other"))
    reopened = Warehouse(spark, warehouse.root)
    assert (
        reopened.kept("findings").columns == ["other"]
        and reopened.kept("findings").isEmpty()
    )
    with pytest.raises(KeyError):
        reopened.kept("nothing")


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for number in range(1, 12):
        assert folder.last_number(str) == number - 1
        folder.publish_text(str(number), "é")
    with pytest.raises(FileExistsError):
        folder.publish_text("3", "other")
    assert folder.read_text("3") == "é"


def test_temporary_folder_is_created_under_checkpoint_root_and_cleaned_up(spark):
    with temporary_folder(spark, "test") as temp_folder:
        assert ids(temp_folder.materialize(spark.range(2))) == [0, 1]
        assert temp_folder.path.startswith(checkpoint_root(spark)) and temp_folder.has()
    assert not temp_folder.has()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        checkpoint_root(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_audit_log_records_counts_failures_and_recovery(warehouse):
    audit_log = AuditLog(warehouse)
    assert audit_log.batches().isEmpty()

    def fail() -> RowCounts:
        raise ValueError("two\nlines")

    with pytest.raises(ValueError), audit_log.batch("nightly") as batch:
        batch.step(10, "first", "a", lambda: RowCounts(inserted=3_000_000_000))
        batch.step(20, "second", "b", fail)
    audit_log.run("nightly", "b", RowCounts)

    batches_df = audit_log.batches().select(
        "batch_id", "status", "total_rows_loaded", "error_message"
    )
    assert sorted(batches_df.collect()) == [
        (1, "FAILED", 3_000_000_000, "two\nlines"),
        (2, "SUCCESS", 0, None),
    ]
    events_df = audit_log.events().filter("table_name IS NOT NULL").orderBy("log_id")
    assert [row.status for row in events_df.collect()] == [
        "SUCCESS",
        "FAILED",
        "NO_CHANGE",
    ]
    (restart,) = audit.find_restart_points(
        audit_log.batches(), audit_log.steps()
    ).collect()
    assert (
        restart.finished_steps,
        restart.stopped_step_name,
        restart.recovered_batch_id,
    ) == (1, "second", 2)
    assert not list(Path(warehouse.root).rglob("_draft*"))
