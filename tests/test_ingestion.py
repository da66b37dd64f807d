"""Test ingestion of CSV files on disk into the landing tables. All records, including malformed ones, are synthetic."""

from __future__ import annotations

import os
import random
import sys
from pathlib import Path

import pytest

from tests.made_up import format_csv_line, make_table_df, make_raw_row, write_extract
from tillhouse.model.channels import CHANNELS, OFFLINE, ONLINE, Channel
from tillhouse.operators.frames import union_all
from tillhouse.plans import ingestion
from tillhouse.plans.ingestion import (
    FILE_REGISTRY_TABLE,
    IngestionConfig,
    ingest,
    load_raw,
)
from tillhouse.plans.landing import standardize
from tillhouse.sources import folders
from tillhouse.sources.extracts import (
    CHUNK_LINE_SEP,
    list_extracts,
    add_line_numbers,
    parse_records,
    read_lines,
    build_record_pattern,
    write_extracts,
)
from tillhouse.sources.folders import materialize
from tillhouse.sources.journal import AuditLog


def deliver(
    directory: Path, file_name: str, channel: Channel, row_numbers: range
) -> None:
    write_extract(
        directory / file_name,
        channel,
        [make_raw_row(channel, row_no) for row_no in row_numbers],
    )


def landed(warehouse, channel: Channel = OFFLINE) -> list[str]:
    return sorted(
        row.transaction_id for row in warehouse[channel.raw_table].read().collect()
    )


def collect_file_statuses(files_df) -> dict[str, str]:
    return {row.file_name: row.status for row in files_df.collect()}


@pytest.fixture
def drop(tmp_path: Path) -> Path:
    (tmp_path / "drop").mkdir()
    return tmp_path / "drop"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_values_and_row_numbers_across_file_splits(
    warehouse, drop, settings, line_end
):
    settings({"spark.sql.files.maxPartitionBytes": "5000"})
    rng = random.Random(1)
    rows = [
        {
            name: "".join(rng.choices('a"",\\ \t#é', k=rng.randrange(5)))
            for name in ONLINE.raw_names
        }
        for _ in range(300)
    ]
    text = line_end.join(
        [format_csv_line(ONLINE), *(format_csv_line(ONLINE, row) for row in rows)]
    )
    (drop / "odd [1] 100%+_on.csv").write_bytes(text.encode())
    load_raw(warehouse, IngestionConfig(str(drop)))

    stored_rows = warehouse["online_raw"].read().orderBy("source_row_num").collect()
    assert [row.source_row_num for row in stored_rows] == list(range(1, 301))
    assert [row[:45] for row in stored_rows] == [
        tuple(value or None for value in row.values()) for row in rows
    ]
    assert {row.source_file_name for row in stored_rows} == {"odd [1] 100%+_on.csv"}


def test_quarantines_malformed_records_and_loads_valid_records(warehouse, drop):
    valid_lines = [
        format_csv_line(OFFLINE, make_raw_row(OFFLINE, row_no)) for row_no in range(3)
    ]
    lines = [
        "any header",
        valid_lines[0],
        '"' + valid_lines[1],
        valid_lines[1] + ",extra",
        "",
        "  ",
        valid_lines[1][:50],
        'a"' + valid_lines[1],
        valid_lines[2],
    ]
    (drop / "a_off.csv").write_text("\n".join(lines))
    (drop / "b_off.csv.tmp").write_text("\n".join(valid_lines))
    load_raw(warehouse, IngestionConfig(str(drop)))

    assert landed(warehouse) == ["t0", "t2"]
    malformed_rows = warehouse["offline_malformed"].read().collect()
    assert {row.line_no: row.line_text for row in malformed_rows} == {
        line_no: lines[line_no - 1] for line_no in (3, 4, 7, 8)
    }
    step = AuditLog(warehouse).steps().filter("step_name = 'load_raw_offline'").first()
    assert (step.rows_inserted, step.rows_rejected) == (2, 4)


def test_load_raw_appends_unless_replace_is_set(warehouse, drop):
    deliver(drop, "a_off.csv", OFFLINE, range(1))
    for replace, expected in ((False, 1), (False, 2), (True, 1)):
        load_raw(warehouse, IngestionConfig(str(drop), replace=replace), [OFFLINE])
        assert len(landed(warehouse)) == expected


def test_archived_lines_round_trip_through_chunks(spark, drop):
    line_numbers = random.Random(2).sample(range(1, 200), 120)
    paths = ["/in/~a é*%_off.csv", "/très long" * 40 + "_on.csv"]
    lines = [
        {"file_path": path, "line_no": line_no, "line_text": f"line\n{line_no}\r"}
        for path in paths
        for line_no in line_numbers
    ]
    write_extracts(
        make_table_df(spark, "extract_lines", lines), str(drop), piece_lines=16
    )

    extracts_df = list_extracts(spark, str(drop))
    lines_df = union_all(
        add_line_numbers(read_lines(extracts_df, str(drop), channel, CHUNK_LINE_SEP))
        for channel in CHANNELS
    )
    restored_rows = (
        lines_df.filter("line_text <> ''")
        .select("file_path", "line_no", "line_text")
        .collect()
    )
    assert len(list(drop.rglob("part-*"))) == 13 * len(paths)
    assert sorted(restored_rows) == sorted(tuple(line.values()) for line in lines)


def test_preserves_control_characters_and_long_fields(spark):
    values = [
        "a\0b",
        "\0",
        "\ufeffa",
        "a\uffffb",
        '"\uffff",\n',
        "a\nb",
        "a\r",
        "\\",
        "\\N",
        "null",
        " ",
    ]
    values += ['"' * 5000, "é" * 100_000]
    rows = [dict.fromkeys(OFFLINE.raw_names, value) for value in values]
    lines = [
        ("x_off.csv", "offline", line_no, format_csv_line(OFFLINE, row))
        for line_no, row in enumerate(rows, 2)
    ]
    lines_df = spark.createDataFrame(
        lines, "file_path string, source_name string, line_no int, line_text string"
    )
    validated_df = lines_df.withColumn(
        "well_formed", lines_df.line_text.rlike(build_record_pattern(OFFLINE))
    )
    assert [
        set(row[:44]) for row in parse_records(validated_df, OFFLINE).collect()
    ] == [{value} for value in values]


def test_killed_run_is_rolled_back_even_if_source_file_is_missing(
    warehouse, drop, monkeypatch
):
    deliver(drop, "a_off.csv", OFFLINE, range(2))
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(ingestion, "_record_counts", lambda *_: sys.exit("killed"))
        ingest(warehouse, IngestionConfig(str(drop)))
    (drop / "empty").mkdir()
    ingest(warehouse, IngestionConfig(str(drop / "empty")))
    assert warehouse["offline_raw"].is_empty and warehouse["offline_clean"].is_empty


def test_each_file_is_ingested_once(warehouse, drop):
    deliver(drop, "monday/a_off.csv", OFFLINE, range(2))
    deliver(drop, "tuesday/a_off.csv", OFFLINE, range(5, 9))
    first_report = (
        ingest(warehouse, IngestionConfig(str(drop))).orderBy("file_path").collect()
    )
    assert [(row.status, row.rows_loaded, row.total_sales) for row in first_report] == [
        ("DONE", 2, 20),
        ("SKIPPED", 0, 0),
    ]

    assert set(
        collect_file_statuses(
            ingest(warehouse, IngestionConfig(str(drop), replace=True))
        ).values()
    ) == {"SKIPPED"}
    deliver(drop, "tuesday/b_on.csv", ONLINE, range(3))
    assert collect_file_statuses(ingest(warehouse, IngestionConfig(str(drop)))) == {
        "a_off.csv": "SKIPPED",
        "b_on.csv": "DONE",
    }
    assert (
        landed(warehouse) == ["t0", "t1"]
        and warehouse["online_clean"].read().count() == 3
    )

    registry_df = (
        warehouse[FILE_REGISTRY_TABLE]
        .read()
        .select("file_name", "batch_id", "rows_loaded")
    )
    assert sorted(registry_df.collect()) == [("a_off.csv", 1, 2), ("b_on.csv", 3, 3)]
    batches_df = (
        AuditLog(warehouse)
        .batches()
        .select("batch_id", "file_count", "total_rows_read", "total_rows_loaded")
    )
    assert sorted(batches_df.collect()) == [(1, 1, 2, 2), (2, 0, 0, 0), (3, 1, 3, 3)]


def test_reload_reingests_registered_files(warehouse, drop):
    deliver(drop, "a_off.csv", OFFLINE, range(2))
    ingest(warehouse, IngestionConfig(str(drop)))
    deliver(drop, "a_off.csv", OFFLINE, range(7, 8))
    ingest(warehouse, IngestionConfig(str(drop), replace=True), reload=True)
    assert (
        landed(warehouse) == ["t7"]
        and warehouse[FILE_REGISTRY_TABLE].read().first().rows_loaded == 1
    )


@pytest.mark.parametrize(
    ("stop", "status"), [(RuntimeError, "FAILED"), (SystemExit, "IN_PROGRESS")]
)
def test_restart_after_failure_or_kill_does_not_duplicate_rows(
    warehouse, drop, monkeypatch, stop, status
):
    def fail_after_raw_write(*_):
        raise stop("stopped")

    deliver(drop, "a_off.csv", OFFLINE, range(2))
    with monkeypatch.context() as patch, pytest.raises(stop):
        patch.setattr(ingestion, "standardize", fail_after_raw_write)
        ingest(warehouse, IngestionConfig(str(drop)))
    assert collect_file_statuses(warehouse[FILE_REGISTRY_TABLE].read()) == {
        "a_off.csv": status
    }

    ingest(warehouse, IngestionConfig(str(drop)))
    assert collect_file_statuses(warehouse[FILE_REGISTRY_TABLE].read()) == {
        "a_off.csv": "DONE"
    } and landed(warehouse) == ["t0", "t1"]


@pytest.mark.parametrize("stop", [RuntimeError, SystemExit])
def test_failed_or_killed_replace_preserves_existing_rows(
    warehouse, drop, monkeypatch, stop
):
    def fail_before_commit(*_):
        raise stop("stopped")

    deliver(drop, "first/a_off.csv", OFFLINE, range(2))
    deliver(drop, "first/a_on.csv", ONLINE, range(1))
    ingest(warehouse, IngestionConfig(str(drop / "first")))
    deliver(drop, "second/b_off.csv", OFFLINE, range(5, 8))
    with monkeypatch.context() as patch, pytest.raises(stop):
        patch.setattr(ingestion, "_record_counts", fail_before_commit)
        ingest(warehouse, IngestionConfig(str(drop / "second"), replace=True))
    if stop is SystemExit:
        ingest(warehouse, IngestionConfig(str(drop / "first")))
    assert (landed(warehouse), landed(warehouse, ONLINE)) == (["t0", "t1"], ["t0"])
    assert [warehouse[channel.clean_table].read().count() for channel in CHANNELS] == [
        2,
        1,
    ]


def test_reports_empty_and_hidden_extracts(warehouse, drop):
    for name in ("a b_off.csv", "_b_off.csv", ".aside/c_off.csv", "_old/a b_off.csv"):
        deliver(drop, name, OFFLINE, range(1))
    (drop / "nothing 100%_on.csv").touch()
    report = {
        row.file_path: row.status
        for row in ingest(warehouse, IngestionConfig(str(drop))).collect()
    }
    assert report == {
        f"file:{drop}/a b_off.csv": "DONE",
        f"file:{drop}/nothing 100%_on.csv": "DONE",
        f"file:{drop}/_b_off.csv": "FAILED",
        f"file:{drop}/.aside/c_off.csv": "FAILED",
        f"file:{drop}/_old/a b_off.csv": "SKIPPED",
    }
    assert (
        warehouse[FILE_REGISTRY_TABLE]
        .read()
        .filter("error_message LIKE '%another name%'")
        .count()
        == 2
    )
    with pytest.raises(ValueError, match="another name"):
        load_raw(warehouse, IngestionConfig(str(drop)))


def test_ingests_new_file_incrementally_and_removes_checkpoints(
    warehouse, drop, tmp_path, monkeypatch
):
    checkpoint_dir = tmp_path / "checkpoints"
    monkeypatch.setattr(folders, "checkpoint_root", lambda _: str(checkpoint_dir))
    deliver(drop, "a_off.csv", OFFLINE, range(2))
    ingest(warehouse, IngestionConfig(str(drop)))
    initial_paths = warehouse["offline_clean"].paths()
    deliver(drop, "b_off.csv", OFFLINE, range(2, 3))
    ingest(warehouse, IngestionConfig(str(drop)))

    rebuilt_df = standardize(warehouse["offline_raw"].read(), OFFLINE)
    assert set(initial_paths) < set(warehouse["offline_clean"].paths()) and not list(
        checkpoint_dir.iterdir()
    )
    assert (
        sorted(warehouse["offline_clean"].read().collect())
        == sorted(rebuilt_df.collect())
        and rebuilt_df.count() == 3
    )


def test_read_lines_does_not_open_older_or_other_channel_files(spark, drop):
    for name, channel in (
        ("old_off.csv", OFFLINE),
        ("new_off.csv", OFFLINE),
        ("new_on.csv", ONLINE),
    ):
        deliver(drop, name, channel, range(2))
    os.utime(drop / "old_off.csv", (1, 1))
    lines_df = read_lines(
        materialize(list_extracts(spark, str(drop)).filter("file_name LIKE 'new%'")),
        str(drop),
        OFFLINE,
    )
    (drop / "old_off.csv").unlink()
    (drop / "new_on.csv").unlink()
    assert len(lines_df.collect()) == 3
