"""Audit logging for ETL batches, steps and events.

Records are appended as JSON, independently of table writes, so a failure stays in the log after its
data has been discarded. On read, the records are exposed as the standard audit tables.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.changes import RowCounts
from tillhouse.model.tables import ID, INT, TABLES, TableSpec
from tillhouse.operators.dedup import deduplicate_by_max
from tillhouse.sources.folders import Folder, intermediate_cleanup_scope
from tillhouse.sources.warehouse import Warehouse

STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Step and event ids are offset by the batch id times this number.
_IDS_PER_BATCH = 1_000_000


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


class Batch:
    """An in-progress job run. Its steps may run in parallel threads."""

    def __init__(self, folder: Folder, batch_id: int, job_name: str):
        self.batch_id = batch_id
        self.job_name = job_name
        self.file_count = 0
        self.rows_read = 0
        self.rows_loaded: int | None = None
        self.counts: dict[str, RowCounts] = {}
        self._folder = folder
        self._ids = itertools.count(batch_id * _IDS_PER_BATCH + 1)

    def step(
        self, order: int, name: str, target: str, step_fn: Callable[[], RowCounts]
    ) -> RowCounts:
        """Run one step, logging its start and then its row counts or its error."""
        step_run = {
            "step_run_id": next(self._ids),
            "step_name": name,
            "step_order": order,
            "target_object": target,
            "start_ts": utc_now(),
        }
        self.record(etl_step_run=step_run | {"status": STARTED})
        try:
            with intermediate_cleanup_scope():
                counts = step_fn()
        except Exception as error:
            self.record(
                etl_step_run=step_run
                | {"status": FAILED, "end_ts": utc_now(), "error_message": str(error)},
                etl_log=self.event(name, target, FAILED, "Step failed.", error=error),
            )
            raise
        outcome = {
            "status": SUCCESS,
            "end_ts": utc_now(),
            "rows_inserted": counts.inserted,
            "rows_updated": counts.updated + counts.closed,
            "rows_deleted": counts.deleted,
            "rows_rejected": counts.rejected,
        }
        event = self.event(
            name, target, counts.status, counts.note or "Step finished.", counts
        )
        self.record(etl_step_run=step_run | outcome, etl_log=event)
        self.counts[target] = counts
        return counts

    def event(
        self,
        procedure_name: str,
        table_name: str | None,
        status: str,
        message: str,
        counts: RowCounts = RowCounts(),
        error: Exception | None = None,
    ) -> dict[str, object]:
        """Build a row for the event log."""
        return {
            "log_id": next(self._ids),
            "log_ts": utc_now(),
            "procedure_name": procedure_name,
            "table_name": table_name,
            "status": status,
            "log_type": "ERROR" if error else "INFO",
            "log_message": message,
            "error_detail": str(error) if error else None,
            "rows_affected": counts.affected,
            "inserted_rows": counts.inserted,
            "updated_rows": counts.updated,
            "deleted_rows": counts.deleted,
            "closed_rows": counts.closed,
        }

    def record(self, **rows_by_table: dict[str, object]) -> None:
        """Append one row to each named audit table, all in one file."""
        entry = {
            table: row | {"batch_id": self.batch_id}
            for table, row in rows_by_table.items()
        }
        self._folder.publish_text(
            f"{next(self._ids)}.json", json.dumps(entry, default=datetime.isoformat)
        )


class AuditLog:
    """The audit trail of one warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._folder = Folder(warehouse.spark, f"{warehouse.root}/journal")

    @contextmanager
    def batch(
        self,
        job_name: str,
        trigger_type: str = "MANUAL",
        source_system: str | None = None,
    ) -> Iterator[Batch]:
        """Open a batch and log it as SUCCESS on exit, or as FAILED with the error if the block raises."""
        spark = self._folder.spark
        batch_id = self._folder.last_number(str) + 1
        batch = Batch(
            Folder(spark, f"{self._folder.path}/{batch_id}"), batch_id, job_name
        )
        batch_run = {
            "job_name": job_name,
            "trigger_type": trigger_type,
            "source_system": source_system,
            "initiated_by": spark.sparkContext.sparkUser(),
            "start_ts": utc_now(),
        }
        batch.record(
            etl_batch_run=batch_run | {"status": STARTED},
            etl_log=batch.event(job_name, None, STARTED, "Batch opened."),
        )

        def close_batch(status: str, error: Exception | None = None) -> None:
            total_counts = sum(batch.counts.values(), RowCounts())
            outcome = {
                "status": status,
                "end_ts": utc_now(),
                "file_count": batch.file_count,
                "total_rows_read": batch.rows_read,
                "total_rows_loaded": (
                    total_counts.inserted
                    if batch.rows_loaded is None
                    else batch.rows_loaded
                ),
                "error_message": str(error) if error else None,
            }
            batch.record(
                etl_batch_run=batch_run | outcome,
                etl_log=batch.event(
                    job_name, None, status, "Batch closed.", total_counts, error
                ),
            )

        try:
            yield batch
        except Exception as error:
            close_batch(FAILED, error)
            raise
        close_batch(SUCCESS)

    def run(
        self, job_name: str, target: str, step_fn: Callable[[], RowCounts]
    ) -> RowCounts:
        """Run a single-step job in its own batch."""
        with self.batch(job_name) as batch:
            return batch.step(10, job_name, target, step_fn)

    def batches(self) -> DataFrame:
        """Return the latest state of every batch, with the ``etl_batch_run`` schema."""
        return deduplicate_by_max(
            self._read(TABLES["etl_batch_run"]), ["batch_id"], ["end_ts"]
        )

    def steps(self, batch_id: int | None = None) -> DataFrame:
        """Return the latest state of every step, optionally for one batch, with the ``etl_step_run`` schema."""
        return deduplicate_by_max(
            self._read(TABLES["etl_step_run"], batch_id), ["step_run_id"], ["end_ts"]
        )

    def events(self) -> DataFrame:
        """Return all events, with the ``etl_log`` schema widened to 64-bit counters."""
        columns = {
            name: ID if data_type == INT else data_type
            for name, data_type in TABLES["etl_log"].columns.items()
        }
        return self._read(TableSpec("etl_log", columns))

    def register_views(self) -> None:
        """Register the audit tables as temporary views for ``spark.sql``."""
        self.batches().createOrReplaceTempView("etl_batch_run")
        self.steps().createOrReplaceTempView("etl_step_run")
        self.events().createOrReplaceTempView("etl_log")

    def _read(self, spec: TableSpec, batch_id: int | None = None) -> DataFrame:
        self._folder.make()
        reader = self._folder.spark.read.schema(f"{spec.name} struct<{spec.ddl}>")
        entries_df = reader.json(
            f"{self._folder.path}/{batch_id or ''}", recursiveFileLookup=True
        )
        return entries_df.filter(F.col(spec.name).isNotNull()).select(f"{spec.name}.*")
