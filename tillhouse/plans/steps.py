"""Shared abstractions for defining and running warehouse load steps."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import timestamp_literal
from tillhouse.model.changes import RowCounts
from tillhouse.model.markers import UNKNOWN_MEMBER_ID
from tillhouse.operators.dedup import deduplicate_by_max
from tillhouse.operators.merge import (
    MergeTarget,
    prepare_scd0_inserts,
    merge_scd1,
    merge_scd2,
)
from tillhouse.operators.numbering import IdAssigner, with_surrogate_ids
from tillhouse.plans.landing import Landing
from tillhouse.plans.setup import with_unknown_member
from tillhouse.sources.warehouse import Table, Warehouse

# The source_system value to record for each source layer.
_LAYER_SYSTEMS = {"mapping": "stg", "nf": "nf"}


@dataclass(frozen=True)
class LoadRules:
    """Optional rules for a load.

    ``admit_new_keys`` allows a new business key into the mapping layer even if its natural id is already loaded.
    ``refresh_late_months`` rebuilds loaded fact months that have received late-arriving sales.
    ``sellers_as_of`` keeps one employee version per observed change instead of per load, and links each
    fact row to the seller's version at the time of the sale instead of the active version.
    """

    admit_new_keys: bool = False
    refresh_late_months: bool = False
    sellers_as_of: bool = False


@dataclass(frozen=True)
class Step:
    """A step that loads one table from its ``sources``, or from the landing layer if it has none.

    ``lookups`` must also be loaded first, but new rows in them don't trigger the step. ``rereads_for``
    names a rule that extracts more from the input; enabling it reprocesses input consumed while it was off.
    """

    target: str
    action: Callable[[StepRun], RowCounts]
    sources: Sequence[str] = ()
    lookups: Sequence[str] = ()
    numbering: IdAssigner = with_surrogate_ids
    rereads_for: str | None = None

    @property
    def inputs(self) -> tuple[str, ...]:
        return (*self.sources, *self.lookups)


def step(
    target: str, *sources: str, **options: object
) -> Callable[[Callable[[StepRun], RowCounts]], Step]:
    """Return a decorator that wraps a function as the action of a ``Step``."""
    return lambda action: Step(target, action, sources, **options)


def build_merge_target(
    table: Table, keys: Sequence[str], id_assigner: IdAssigner = with_surrogate_ids
) -> MergeTarget:
    """Build a ``MergeTarget`` from the table's current state."""
    existing_df = None if table.is_empty else table.located()
    return MergeTarget(
        existing_df, keys, table.spec.id_column, table.state.max_id, id_assigner
    )


class StepRun:
    """Context for one run of a step, with methods to read its inputs and write its target table."""

    def __init__(
        self,
        step: Step,
        warehouse: Warehouse,
        landing: Landing,
        run_time: datetime,
        rules: LoadRules,
    ):
        self.step = step
        self.warehouse = warehouse
        self.run_time = run_time
        self.rules = rules
        self.target = warehouse[step.target].pinned()
        self._sources = {name: warehouse[name].pinned() for name in step.sources}

        rule_suffix = (
            f"/{step.rereads_for}"
            if step.rereads_for and getattr(rules, step.rereads_for)
            else ""
        )
        consumed = self.target.state.consumed
        versions = {
            name: source.state.version for name, source in self._sources.items()
        } or landing.versions
        self._seen = {
            name.removesuffix(rule_suffix): version
            for name, version in consumed.items()
            if name.endswith(rule_suffix)
        }
        self._current = {
            name + suffix: version
            for name, version in versions.items()
            for suffix in ("", rule_suffix)
        }
        self.landing = landing.after(self._seen)

    def execute(self) -> RowCounts:
        """Run the step, skipping it if all of its source tables are fully processed."""
        is_up_to_date = self._sources and all(
            name in self._seen and not source.paths(self._seen[name])
            for name, source in self._sources.items()
        )
        return RowCounts() if is_up_to_date else self.step.action(self)

    def members(self, table_name: str) -> DataFrame:
        """Read an input table, excluding its unknown member."""
        return self.warehouse[table_name].members()

    def unseen(self, table_name: str) -> DataFrame:
        """Read the rows written to a source table since this step last completed."""
        return self._sources[table_name].members(self._seen.get(table_name, 0))

    def append(self, df: DataFrame) -> RowCounts:
        """Append rows without assigning surrogate ids."""
        return self.target.append(
            df.withColumn("insert_dt", timestamp_literal(self.run_time)),
            consumed=self._current,
        )

    def add_members(self, batch_df: DataFrame, *keys: str) -> RowCounts:
        """Insert the members that don't exist yet (SCD Type 0)."""
        target = self._merge_target(keys)
        inserts_df = prepare_scd0_inserts(
            target, self._prepared(batch_df, keys), self.run_time
        )
        return self.target.append(
            with_unknown_member(self.target, inserts_df, self.run_time),
            consumed=self._current,
        )

    def overwrite_members(
        self, batch_df: DataFrame, *keys: str, precedence: Sequence[str] = ()
    ) -> RowCounts:
        """Upsert members, updating those that differ in any column of the batch (SCD Type 1).

        If the batch includes surrogate ids, new members use them. Existing members always keep their ids.
        """
        target = self._merge_target(keys)
        if target.rows is not None:
            target = replace(
                target,
                rows=target.rows.filter(F.col(target.id_column) != UNKNOWN_MEMBER_ID),
            )
        if target.id_column in batch_df.columns:
            target = replace(target, numbering=lambda df, *_: df)
        attribute_columns = self.target.spec.columns.keys() - {*keys, target.id_column}
        tracked = [name for name in batch_df.columns if name in attribute_columns]
        return self._merge(
            merge_scd1(
                target,
                self._prepared(batch_df, keys),
                tracked,
                self.run_time,
                precedence,
            )
        )

    def version_members(
        self, batch_df: DataFrame, *keys: str, tracked: Sequence[str]
    ) -> RowCounts:
        """Create a version for each new member or change to the tracked columns (SCD Type 2)."""
        target = self._merge_target(keys)
        return self._merge(
            merge_scd2(target, self._prepared(batch_df, keys), tracked, self.run_time)
        )

    def _merge_target(self, keys: Sequence[str]) -> MergeTarget:
        # Ids in adopted tables may be negative, so new ids are never derived from them.
        has_adopted_source = any(source.is_adopted for source in self._sources.values())
        return build_merge_target(
            self.target,
            keys,
            with_surrogate_ids if has_adopted_source else self.step.numbering,
        )

    def _merge(self, merged_df: DataFrame) -> RowCounts:
        return self.target.merge(
            with_unknown_member(self.target, merged_df, self.run_time),
            consumed=self._current,
        )

    def _prepared(self, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add lineage columns, deduplicating first if the source is adopted and may have duplicate keys."""
        source_table = self.step.sources[0]
        if self._sources[source_table].is_adopted:
            batch_df = deduplicate_by_max(batch_df, keys, [])
        source_system = _LAYER_SYSTEMS[source_table.partition("_")[0]]
        return batch_df.withColumns(
            {"source_system": F.lit(source_system), "source_table": F.lit(source_table)}
        )
