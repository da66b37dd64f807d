"""Versioned Parquet tables with atomic commits.

Spark writes every change to a new folder, and a small JSON manifest then lists the folders that make
up the table. Readers therefore see either the old or the new snapshot, a failed write leaves the
table unchanged, and a DataFrame stays bound to the snapshot it was read from.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.changes import (
    MERGE_ACTION_COLUMN,
    CLOSED,
    DELETED,
    INSERTED,
    UNCHANGED,
    UPDATED,
    RowCounts,
)
from tillhouse.model.markers import UNKNOWN_MEMBER_ID
from tillhouse.model.tables import TABLES, TableSpec
from tillhouse.operators.frames import union_all
from tillhouse.operators.layout import TASK_COLUMN
from tillhouse.session import configure
from tillhouse.sources.folders import (
    NO_SUCCESS_FILE,
    Folder,
    WorkFolder,
    temporary_folder,
    create_work_folder,
)

Versions = Mapping[str, int]

ADOPTED = "adopted"
# A partition is compacted once it spans more folders than this.
MAX_PARTS = 48
# Snappy compresses signatures and keys poorly. Member tables still use it, as their size drives broadcast decisions.
_ZSTD_OPTIONS = {"compression": "zstd"}

_MERGE_CHANGED_COLUMN = "merge_changed"
_FILE, _ROW = "stored_file", "stored_row"


@dataclass(frozen=True)
class Part:
    """A folder of Parquet files, or a single file retained by a merge, with the table version that added it."""

    path: str
    version: int
    partition: int | None = None
    label: str | None = None


@dataclass(frozen=True)
class TableSnapshot:
    """One committed version of a table.

    ``consumed`` holds the upstream table versions already processed. It is committed atomically with
    the data, so a rerun step reads exactly the unprocessed rows. Job metadata in ``notes`` is committed
    the same way. The table has been append-only since version ``rewritten``.
    """

    version: int = 0
    columns: Mapping[str, str] = field(default_factory=dict)
    parts: Sequence[Part] = ()
    max_id: int = 0
    has_unknown: bool = False
    consumed: Versions = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)
    rewritten: int = 0

    @property
    def partitions(self) -> list[int]:
        return sorted({part.partition for part in self.parts})

    @property
    def labels(self) -> set[str]:
        return {part.label for part in self.parts if part.label}


@dataclass(frozen=True)
class _StagedWrite:
    """Files that are fully written but not yet committed to their table."""

    base: TableSnapshot
    folder: WorkFolder
    parts: Sequence[Part]
    counts: RowCounts
    max_id: int
    has_unknown: bool


class Table:
    """A warehouse table that supports concurrent readers and one writer at a time.

    Rows are cast to the declared schema on write. If they have a ``merge_action`` column, the returned
    counts are based on it; otherwise every row counts as inserted. Rows already distributed by
    ``repartition_balanced`` are written without another shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._versions = Folder(spark, f"{path}/versions")
        self._state = TableSnapshot()
        self._is_pinned = False
        # Committed folders are immutable, so their file listings can be cached.
        self._scan = lru_cache(maxsize=2)(self._plan_scan)

    @property
    def state(self) -> TableSnapshot:
        """The latest committed snapshot, unless the table is pinned."""
        snapshot = self._state
        latest_version = (
            0
            if self._is_pinned
            else self._versions.last_number(_version_file, snapshot.version)
        )
        if latest_version > snapshot.version:
            snapshot = self._state = self._version(latest_version)
        return snapshot

    @property
    def exists(self) -> bool:
        return self.state.version > 0

    @property
    def is_empty(self) -> bool:
        return not self.state.parts

    @property
    def is_adopted(self) -> bool:
        """Whether the table was seeded from a prior warehouse, whose keys and ids may not be unique."""
        return ADOPTED in self.state.notes

    def pinned(
        self, notes: Mapping[str, object] | None = None, max_id: int = 0
    ) -> Table:
        """Return the table pinned to its current snapshot, for read-modify-write operations.

        It doesn't see later commits by other writers, and fails rather than overwrite them. Its next
        write also commits ``notes`` and reserves the ids up to ``max_id``.
        """
        pinned_table, snapshot = copy(self), self.state
        pinned_table._state = replace(
            snapshot,
            notes={**snapshot.notes, **(notes or {})},
            max_id=max(snapshot.max_id, max_id),
        )
        pinned_table._is_pinned = True
        return pinned_table

    def paths(
        self, after_version: int = 0, partitions: Collection[int] | None = None
    ) -> list[str]:
        parts = (
            part
            for part in self.state.parts
            if partitions is None or part.partition in partitions
        )
        return [
            f"{self.path}/{part.path}" for part in parts if part.version > after_version
        ]

    def obsolete_paths(self) -> list[str]:
        """List paths orphaned by old versions and failed writes. They can be deleted once no job is using the table."""
        live_paths = set(self.paths())
        live_ancestors = {
            path.rsplit("/", levels)[0] for path in live_paths for levels in (1, 2)
        }

        def find_obsolete(folder: str, prefix: str = "") -> list[str]:
            entries = {
                f"{folder}/{name}"
                for name in Folder(self.spark, folder).names()
                if name.startswith(prefix)
            }
            nested_paths = (
                path
                for entry in entries & live_ancestors
                for path in find_obsolete(entry)
            )
            return sorted([*(entries - live_paths - live_ancestors), *nested_paths])

        return find_obsolete(self.path, "write=")

    def read(
        self, after_version: int = 0, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally only those written after a version or in the given partitions."""
        return self._scan(tuple(self.paths(after_version, partitions)))

    def located(self) -> DataFrame:
        """Read the current rows with their file path and row index, as required by :meth:`merge`."""
        return self._located(self.paths())

    def stored_columns(self) -> Mapping[str, str]:
        """Return the physical schema of the latest files, which may differ from the declared schema."""
        return (
            self.state.columns
            if self.is_empty
            else dict(self._files(self.spark.read, self.paths()[-1:]).dtypes)
        )

    def members(self, after_version: int = 0) -> DataFrame:
        """Like :meth:`read`, but exclude the unknown member."""
        df = self.read(after_version)
        return (
            df.filter(F.col(self.spec.id_column) != UNKNOWN_MEMBER_ID)
            if self.spec.unknown_member
            else df
        )

    def unseen_in(self, upstream: Table) -> tuple[DataFrame, dict[str, int]]:
        """Return the upstream rows this table hasn't processed, and the ``consumed`` versions to commit with them."""
        name = upstream.spec.name
        upstream = upstream.pinned()
        return upstream.read(self.state.consumed.get(name, 0)), {
            name: upstream.state.version
        }

    def append(
        self,
        rows: DataFrame,
        *,
        label: str | None = None,
        consumed: Versions | None = None,
    ) -> RowCounts:
        """Append rows. A ``label`` allows the write to be identified or rolled back later."""
        staged = self._write(rows, label)
        return self._commit(staged, staged.base.parts, consumed)

    def replace(
        self,
        rows: DataFrame,
        *,
        label: str | None = None,
        consumed: Versions | None = None,
    ) -> RowCounts:
        """Overwrite the entire table with these rows."""
        return self._commit(self._write(rows, label), (), consumed)

    def merge(self, rows: DataFrame, *, consumed: Versions | None = None) -> RowCounts:
        """Commit the output of a merge operator whose target rows came from :meth:`located`.

        The changes are materialized first, and only files containing changed rows are rewritten. Their unchanged
        rows go to a folder that keeps the old version, so incremental readers past that version get only the changes.
        """
        base = self.state
        if not base.parts:
            return self.append(rows, consumed=consumed)
        observation = Observation()
        is_deleted = F.col(MERGE_ACTION_COLUMN) == DELETED
        changes_df = rows.filter(
            (F.col(MERGE_ACTION_COLUMN) != UNCHANGED) | F.col(_FILE).isNull()
        )
        changes_df = changes_df.select(
            *self.spec.columns, MERGE_ACTION_COLUMN, _FILE, _ROW
        ).observe(
            observation,
            F.count("*").alias("rows"),
            F.count_if(is_deleted).alias(DELETED),
            F.collect_set(_FILE),
        )
        with temporary_folder(self.spark, "changes") as temp_folder:
            changes_df = temp_folder.materialize(changes_df)
            change_count, deleted_count, affected_files = observation.get.values()
            if not change_count:
                self._publish(base, consumed)
                return RowCounts()
            affected_files, rows = set(affected_files), changes_df.filter(~is_deleted)
            if affected_files:
                unchanged_df = self._located(
                    [f"{self.path}/{file}" for file in affected_files]
                ).join(changes_df, [_FILE, _ROW], "anti")
                rows = union_all(
                    [
                        rows.withColumn(_MERGE_CHANGED_COLUMN, F.lit(True)),
                        unchanged_df.withColumn(_MERGE_CHANGED_COLUMN, F.lit(False)),
                    ]
                )
            counts = self._commit(
                self._write(rows, base=base),
                self._parts_without(base, affected_files),
                consumed,
            )
        return replace(counts, deleted=deleted_count)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[int] = (),
        *,
        consumed: Versions | None = None,
    ) -> RowCounts:
        """Overwrite only the partitions present in ``rows`` or listed in ``partitions``."""
        staged = self._write(rows)
        replaced_partitions = {*partitions, *(part.partition for part in staged.parts)}
        return self._commit(
            staged,
            [
                part
                for part in staged.base.parts
                if part.partition not in replaced_partitions
            ],
            consumed,
        )

    def drop_partitions(self, partitions: Collection[int]) -> None:
        snapshot = self.state
        self._publish(
            snapshot,
            parts=[part for part in snapshot.parts if part.partition not in partitions],
        )

    def compact(self, up_to_version: int, max_parts: int = MAX_PARTS) -> None:
        """Compact partitions fragmented by many appends, up to a version that every reader has consumed."""
        base = self.state
        parts_by_partition = defaultdict(list)
        for part in base.parts:
            if part.version <= up_to_version:
                parts_by_partition[part.partition].append(part)
        if parts_to_compact := {
            part
            for parts in parts_by_partition.values()
            if len(parts) > max_parts
            for part in parts
        }:
            staged = self._write(
                self._scan(
                    tuple(f"{self.path}/{part.path}" for part in parts_to_compact)
                ),
                base=base,
            )
            staged = replace(
                staged,
                parts=[replace(part, version=up_to_version) for part in staged.parts],
            )
            self._commit(
                staged,
                [part for part in base.parts if part not in parts_to_compact],
                None,
            )

    def withdraw(self, labels: Collection[str], since_version: int = 0) -> None:
        """Roll back the writes with these labels, restoring any rows they replaced since ``since_version``."""
        snapshot = self.state
        restored_parts = self._version(since_version).parts if since_version else []
        retained_parts = [
            part
            for part in snapshot.parts
            if part.version > since_version and part.label not in labels
        ]
        if [*restored_parts, *retained_parts] != list(snapshot.parts):
            self._publish(
                snapshot,
                parts=[*restored_parts, *retained_parts],
                rewritten=snapshot.version + 1,
            )

    def note(self, notes: Mapping[str, object]) -> None:
        """Commit ``notes`` as a metadata-only change."""
        self._publish(self.pinned(notes).state)

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists:
            self._publish(TableSnapshot())

    def _version(self, version: int) -> TableSnapshot:
        manifest = json.loads(self._versions.read_text(_version_file(version)))
        return TableSnapshot(
            **manifest | {"parts": [Part(**part) for part in manifest["parts"]]}
        )

    def _located(self, paths: Sequence[str]) -> DataFrame:
        relative_path = F.concat(
            F.lit("write="), F.substring_index("_metadata.file_path", "/write=", -1)
        )
        location_cols = (
            {_FILE: relative_path, _ROW: F.col("_metadata.row_index")} if paths else {}
        )
        return self._scan(tuple(paths)).withColumns(location_cols)

    def _parts_without(
        self, base: TableSnapshot, excluded_files: set[str]
    ) -> list[Part]:
        affected_folders, expanded_parts = {
            file.rpartition("/")[0] for file in excluded_files
        }, []
        for part in base.parts:
            if part.path in affected_folders:
                file_names = Folder(self.spark, f"{self.path}/{part.path}").names()
                expanded_parts += (
                    replace(part, path=f"{part.path}/{name}") for name in file_names
                )
            else:
                expanded_parts.append(part)
        return [part for part in expanded_parts if part.path not in excluded_files]

    def _plan_scan(self, paths: tuple[str, ...]) -> DataFrame:
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in self.spec.columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        return self._files(self.spark.read.schema(self.spec.ddl), paths)

    def _files(self, reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
        if not self.spec.partition_column:
            return reader.parquet(*paths)
        return reader.option("basePath", self.path).parquet(*paths).drop("write")

    def _write(
        self,
        rows: DataFrame,
        label: str | None = None,
        base: TableSnapshot | None = None,
    ) -> _StagedWrite:
        base = base or self.state
        folder = WorkFolder(self.spark, self.path, f"write=v{base.version + 1}-")
        try:
            metrics = self._save(rows, folder.path)
        except Exception:
            folder.discard()
            raise
        if not metrics["rows"]:
            folder.discard()
        parts = (
            self._parts_in(folder, base, label, _MERGE_CHANGED_COLUMN in rows.columns)
            if metrics["rows"]
            else []
        )
        counts = RowCounts(
            metrics.get(INSERTED, metrics["rows"]),
            metrics.get(UPDATED, 0),
            metrics.get(CLOSED, 0),
        )
        return _StagedWrite(
            base,
            folder,
            parts,
            counts,
            metrics.get("max_id") or 0,
            bool(metrics.get("unknown")),
        )

    def _save(self, rows: DataFrame, path: str) -> dict[str, int]:
        """Write the files, collecting metrics during the write to avoid a second scan."""
        spec = self.spec
        if spec.partition_column and TASK_COLUMN not in rows.columns:
            # Rebalance to write few files per partition and to split oversized partitions.
            rows = rows.hint("rebalance", spec.partition_column)
        metric_exprs = ["count(*) AS rows"]
        if spec.id_column:
            metric_exprs += [
                f"max({spec.id_column}) AS max_id",
                f"count_if({spec.id_column} = {UNKNOWN_MEMBER_ID}) AS unknown",
            ]
        if MERGE_ACTION_COLUMN in rows.columns:
            metric_exprs += [
                f"count_if({MERGE_ACTION_COLUMN} = '{action}') AS {action}"
                for action in (INSERTED, UPDATED, CLOSED)
            ]
        observation = Observation()
        cast_exprs = (
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in spec.columns.items()
        )
        merge_flag_cols = (
            [_MERGE_CHANGED_COLUMN] if _MERGE_CHANGED_COLUMN in rows.columns else []
        )
        observed_df = rows.observe(observation, *map(F.expr, metric_exprs)).selectExpr(
            *cast_exprs, *merge_flag_cols
        )
        if spec.sort_column:
            observed_df = observed_df.sortWithinPartitions(
                spec.partition_column, spec.sort_column
            )
        options = NO_SUCCESS_FILE | ({} if spec.id_column else _ZSTD_OPTIONS)
        observed_df.write.options(**options).parquet(
            path, partitionBy=merge_flag_cols or spec.partition_column
        )
        return dict(observation.get)

    def _parts_in(
        self,
        folder: WorkFolder,
        base: TableSnapshot,
        label: str | None,
        is_merge_rewrite: bool,
    ) -> list[Part]:
        version = base.version + 1
        if is_merge_rewrite:
            version_by_folder = {
                f"{_MERGE_CHANGED_COLUMN}=false": max(
                    part.version for part in base.parts
                ),
                f"{_MERGE_CHANGED_COLUMN}=true": version,
            }
            return [
                Part(f"{folder.name}/{name}", version_by_folder[name])
                for name in folder.names()
            ]
        if not self.spec.partition_column:
            return [Part(folder.name, version, label=label)]
        return [
            Part(f"{folder.name}/{name}", version, int(name.partition("=")[2]), label)
            for name in folder.names()
        ]

    def _commit(
        self,
        staged: _StagedWrite,
        retained_parts: Sequence[Part],
        consumed: Versions | None,
    ) -> RowCounts:
        base = staged.base
        self._publish(
            base,
            consumed,
            parts=[*retained_parts, *staged.parts],
            max_id=max(base.max_id, staged.max_id),
            has_unknown=staged.has_unknown
            or (base.has_unknown and bool(retained_parts)),
        )
        return staged.counts

    def _publish(
        self, base: TableSnapshot, consumed: Versions | None = None, **updates: object
    ) -> None:
        """Commit the next snapshot. Fails if another writer has committed since ``base`` was read."""
        consumed = {**base.consumed, **(consumed or {})}
        if not set(base.parts) <= set(updates.get("parts", base.parts)):
            updates["rewritten"] = base.version + 1
        snapshot = replace(
            base,
            version=base.version + 1,
            columns=self.spec.columns,
            consumed=consumed,
            **updates,
        )
        self._versions.publish_text(
            _version_file(snapshot.version), json.dumps(asdict(snapshot))
        )
        self._state = snapshot


def _version_file(version: int) -> str:
    return f"{version:010d}.json"


class Warehouse:
    """The tables under one root folder. All state is persisted to storage, so any session can open it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse under the checkpoint root."""
        return cls(spark, create_work_folder(spark, "warehouse").path)

    def __getitem__(self, name: str) -> Table:
        return self.table(TABLES[name])

    def table(self, spec: TableSpec) -> Table:
        """Return the table for a spec, which doesn't have to be part of the core model."""
        if spec.name not in self._tables:
            self._tables[spec.name] = Table(
                self.spark, f"{self.root}/{spec.name}", spec
            )
        return self._tables[spec.name]

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Save a result, such as evidence or a model, overwriting any previous version, and read it back."""
        self._result_table(name, dict(rows.dtypes)).replace(rows)
        return self.kept(name)

    def kept(self, name: str) -> DataFrame:
        """Read a result saved by :meth:`keep` in this or an earlier session."""
        columns = self._result_table(name, {}).state.columns
        if not columns:
            raise KeyError(f"Nothing is kept as {name}")
        return self._result_table(name, columns).read()

    def register_views(self) -> None:
        """Register the current snapshot of every existing table as a temporary view with the table's name."""
        for name in set(Folder(self.spark, self.root).names()) & set(TABLES):
            self[name].read().createOrReplaceTempView(name)

    def _result_table(self, name: str, columns: Mapping[str, str]) -> Table:
        return Table(
            self.spark, f"{self.root}/results/{name}", TableSpec(name, columns)
        )
