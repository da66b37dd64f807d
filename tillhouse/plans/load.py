"""Warehouse load orchestration: 31 audited steps from the landing layer to the fact table."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark import inheritable_thread_target

from tillhouse.model.changes import RowCounts
from tillhouse.plans import dimensions, fact, mapping, normalized
from tillhouse.plans.landing import Landing
from tillhouse.plans.steps import LoadRules, Step, StepRun
from tillhouse.sources.journal import AuditLog, utc_now
from tillhouse.sources.warehouse import Warehouse

# Topologically ordered: every step comes after the steps whose tables it reads.
STEPS = {
    step.target: step
    for layer in (mapping, normalized, dimensions, fact)
    for step in layer.STEPS
}
STEP_ORDER = {target: 10 * position for position, target in enumerate(STEPS, start=1)}


@dataclass(frozen=True)
class LoadResult:
    batch_id: int
    counts: dict[str, RowCounts]


def resolve_steps(targets: Sequence[str]) -> list[Step]:
    """Return the steps for the target tables and their upstream dependencies, in dependency order."""
    unknown_targets = sorted(set(targets) - set(STEPS))
    if unknown_targets:
        raise ValueError(
            f"Unknown target {', '.join(unknown_targets)}; choose from {', '.join(STEPS)}"
        )
    required_tables = set(targets)
    for step in reversed(STEPS.values()):
        if step.target in required_tables:
            required_tables.update(step.inputs)
    return [step for step in STEPS.values() if step.target in required_tables]


def run_load(
    warehouse: Warehouse,
    landing: Landing,
    targets: Sequence[str] = tuple(STEPS),
    *,
    run_time: datetime | None = None,
    source_label: str | None = None,
    trigger_type: str = "MANUAL",
    rules: LoadRules = LoadRules(),
) -> LoadResult:
    """Load landed rows into the target tables (all by default) and their upstream dependencies.

    The same call handles initial loads, incremental loads and recovery after a failure: each table is
    updated in one atomic commit, and each step is idempotent. Steps start as soon as their inputs are
    complete, so independent steps run concurrently on the cluster. If a step fails, its downstream
    steps do not run.
    """
    steps = resolve_steps(targets)
    run_time = run_time or utc_now()
    job_name = (
        "master_full_load"
        if len(steps) == len(STEPS)
        else f"load_{'_and_'.join(targets)}"
    )
    futures: dict[str, Future[RowCounts]] = {}
    unprocessed = landing.after(warehouse[steps[0].target].state.consumed)

    with AuditLog(warehouse).batch(job_name, trigger_type, source_label) as batch:

        def run_step(step: Step) -> RowCounts:
            for dependency in step.inputs:
                futures[dependency].result()
            step_run = StepRun(step, warehouse, landing, run_time, rules)
            return batch.step(
                STEP_ORDER[step.target],
                f"load_{step.target}",
                step.target,
                step_run.execute,
            )

        with ThreadPoolExecutor(max_workers=len(steps)) as pool:
            for step in steps:
                futures[step.target] = pool.submit(
                    inheritable_thread_target(warehouse.spark)(run_step), step
                )
            batch.rows_read = unprocessed.select("source_name").count()
        return LoadResult(
            batch.batch_id,
            {target: future.result() for target, future in futures.items()},
        )
