"""Run many data quality cases over a warehouse with a few column-pruned scans per table.

A case consists of probes. All ``AggregateProbe`` instances on the same table share one scan.
``KeyProbe`` instances emit keys, and those with the same key type or domain share one aggregation, which
finds duplicates and orphaned keys without a join and therefore without skewed tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import or_zero
from tillhouse.functions.packing import pack_key, unpack_key
from tillhouse.operators.frames import (
    aggregate_to_rows,
    explode_records,
    create_literal_df,
    named,
    union_all,
)
from tillhouse.quality.grading import (
    GO,
    NO_GO,
    WARN_THRESHOLD,
    derive_check_status,
    is_blocking,
    is_within_tolerance,
)

_METRIC_TYPE = "decimal(28,2)"
UNIQUE = "unique"
CHILD = "child"
PARENT = "parent"
MATCHED = "matched"


@dataclass(frozen=True)
class AggregateProbe:
    """Aggregate expressions for one table's contribution to a case's deviation, checked total and example."""

    table: str
    deviation: Column
    checked: Column | int = 0
    example: Column | None = None


@dataclass(frozen=True)
class KeyProbe:
    """A table's keys, which must be UNIQUE or, for CHILD, exist among the case's PARENT keys. Nulls are skipped.

    A MATCHED row subtracts its ``amount`` (1 if unset) from the deviation if its key is among the case's PARENT keys.
    """

    table: str
    key: Column
    role: str
    amount: Column | None = None


@dataclass(frozen=True)
class QualityCase:
    """A check for one kind of violation in a table. It passes if the deviation is at most ``allowed``.

    A ``strict`` case fails on any greater deviation, regardless of the warning threshold. Cases on the same kind
    of key declare a common ``domain``, so that a table's key is shuffled once for all of them.
    """

    table: str
    finding: str
    level: str
    dimension: str
    severity: str
    probes: Sequence[AggregateProbe | KeyProbe]
    allowed: int = 0
    strict: bool = False
    domain: str | None = None


def run_cases(
    tables: Mapping[str, DataFrame],
    cases: Sequence[QualityCase],
    warn_threshold: Decimal = WARN_THRESHOLD,
) -> DataFrame:
    """Return one row per case with its status. ``decision`` is NO_GO on all rows if any critical case fails."""
    aggregates_by_table = defaultdict(list)
    probes_by_type = defaultdict(dict)
    probes_by_domain = defaultdict(dict)
    for case_no, case in enumerate(cases):
        key_probes = [probe for probe in case.probes if isinstance(probe, KeyProbe)]
        if any(case.domain or probe.role == MATCHED for probe in key_probes):
            probes_by_domain[case.domain][case_no] = key_probes
        elif key_probes:
            probes_by_type[_key_type(tables, key_probes)][case_no] = key_probes
        for probe in case.probes:
            if isinstance(probe, AggregateProbe):
                aggregates_by_table[probe.table].append(
                    {
                        "case_no": case_no,
                        "deviation": probe.deviation.cast(_METRIC_TYPE),
                        "checked": F.lit(probe.checked).cast(_METRIC_TYPE),
                        "example": F.lit(probe.example).cast("string"),
                    }
                )
    findings = [
        aggregate_to_rows(tables[name], records)
        for name, records in aggregates_by_table.items()
    ]
    findings += [
        _evaluate_key_probes(tables, probes, key_type)
        for key_type, probes in probes_by_type.items()
    ]
    findings += [
        _evaluate_domain_probes(tables, probes) for probes in probes_by_domain.values()
    ]
    metrics_df = (
        union_all(findings)
        .groupBy("case_no")
        .agg(
            F.abs(F.sum("deviation")).alias("observed"),
            F.sum("checked").alias("checked"),
            F.min("example").alias("example_key"),
        )
    )
    return _with_case_status(metrics_df, cases, warn_threshold)


def _key_type(tables: Mapping[str, DataFrame], probes: Sequence[KeyProbe]) -> str:
    """Return the type used to compare keys: bigint if every key is a bigint, otherwise string."""
    all_bigint = all(
        tables[probe.table].select(probe.key).dtypes[0][1] == "bigint"
        for probe in probes
    )
    return "bigint" if all_bigint else "string"


def _extract_probe_keys(
    tables: Mapping[str, DataFrame],
    records_by_table: Mapping[str, Sequence[Mapping[str, object]]],
) -> DataFrame:
    keys = union_all(
        tables[name].select(explode_records(records))
        for name, records in records_by_table.items()
    )
    return keys.filter(F.col("key").isNotNull())


def _is_key_violation(role_totals: Mapping[str, Column]) -> Column:
    return (role_totals[UNIQUE] > 1) | (
        (role_totals[CHILD] > 0) & (role_totals[PARENT] == 0)
    )


def _violation_aggregates(
    case_no: int, key: Column, role_totals: Mapping[str, Column]
) -> dict[str, object]:
    """Build a case's aggregate expressions from the per-key totals for each role."""
    row_count = role_totals[UNIQUE] + role_totals[CHILD]
    is_violation = _is_key_violation(role_totals)
    matched_amount = F.when(role_totals[PARENT] > 0, role_totals[MATCHED]).otherwise(0)
    return {
        "case_no": case_no,
        "deviation": F.sum(
            F.when(is_violation, row_count).otherwise(0) - matched_amount
        ).cast(_METRIC_TYPE),
        "checked": F.sum(row_count).cast(_METRIC_TYPE),
        "example": F.min(F.when(is_violation, key)),
    }


def _evaluate_key_probes(
    tables: Mapping[str, DataFrame],
    probes_by_case: Mapping[int, Sequence[KeyProbe]],
    key_type: str,
) -> DataFrame:
    """Evaluate the key probes of unrelated cases by grouping on case and key."""
    records_by_table = defaultdict(list)
    for case_no, probes in probes_by_case.items():
        for probe in probes:
            records_by_table[probe.table].append(
                {
                    "case_no": case_no,
                    "key": probe.key.cast(key_type),
                    "role": probe.role,
                }
            )
    role_counts = {
        role: F.count_if(F.col("role") == role) for role in (UNIQUE, CHILD, PARENT)
    }
    key_counts = (
        _extract_probe_keys(tables, records_by_table)
        .groupBy("case_no", "key")
        .agg(*named(role_counts))
    )
    # min() over strings requires a sort-based aggregation, so collapse the valid keys into one row per case first.
    invalid_key = F.when(
        _is_key_violation({role: F.col(role) for role in role_counts}), F.col("key")
    ).alias("key")
    summary = key_counts.groupBy("case_no", invalid_key).agg(
        F.sum(F.col(UNIQUE) + F.col(CHILD)).alias("rows")
    )
    return summary.select(
        "case_no",
        F.when(F.col("key").isNotNull(), F.col("rows"))
        .otherwise(0)
        .cast(_METRIC_TYPE)
        .alias("deviation"),
        F.col("rows").cast(_METRIC_TYPE).alias("checked"),
        F.col("key").cast("string").alias("example"),
    )


def _evaluate_domain_probes(
    tables: Mapping[str, DataFrame], probes_by_case: Mapping[int, Sequence[KeyProbe]]
) -> DataFrame:
    """Return one row per case from a shared aggregation by key. Probes sharing a Column object emit it only once."""
    source_ids = {}
    records_by_table = defaultdict(list)
    aggregates = {}
    totals_by_case = {
        case_no: dict.fromkeys((UNIQUE, CHILD, PARENT, MATCHED), F.lit(0))
        for case_no in probes_by_case
    }
    for case_no, probes in probes_by_case.items():
        for probe in probes:
            source_id = source_ids.setdefault(
                (probe.table, id(probe.key), id(probe.amount)), len(source_ids)
            )
            column_name = f"source_{source_id}"
            is_source = F.col("source") == source_id
            if column_name not in aggregates:
                amount = F.lit(probe.amount).cast(_METRIC_TYPE)
                records_by_table[probe.table].append(
                    {
                        "source": source_id,
                        "key": probe.key.cast("string"),
                        "amount": amount,
                    }
                )
                total = or_zero(F.sum(F.when(is_source, F.col("amount"))))
                aggregates[column_name] = (
                    F.count_if(is_source)
                    if probe.amount is None
                    else total.cast(_METRIC_TYPE)
                )
            totals_by_case[case_no][probe.role] += F.col(column_name)
    keys = _extract_probe_keys(tables, records_by_table).withColumn(
        "key", pack_key("key")
    )
    key_totals = keys.groupBy("key").agg(*named(aggregates))
    return aggregate_to_rows(
        key_totals,
        [
            _violation_aggregates(case_no, unpack_key("key"), role_totals)
            for case_no, role_totals in totals_by_case.items()
        ],
    )


def _with_case_status(
    metrics_df: DataFrame, cases: Sequence[QualityCase], warn_threshold: Decimal
) -> DataFrame:
    cases_df = create_literal_df(
        metrics_df.sparkSession,
        [
            {
                "case_no": case_no,
                "table_name": case.table,
                "finding": case.finding,
                "test_level": case.level,
                "dimension": case.dimension,
                "severity": case.severity,
                "allowed": case.allowed,
                "is_strict": case.strict,
            }
            for case_no, case in enumerate(cases)
        ],
        "case_no int, table_name string, finding string, test_level string, dimension string, severity string, "
        "allowed int, is_strict boolean",
    )
    # A key case on empty tables has no metrics and counts as 0; a deviation that couldn't be measured stays null.
    observed = (
        F.when(F.col("checked").isNull(), 0)
        .otherwise(F.col("observed"))
        .cast(_METRIC_TYPE)
    )
    is_tolerable = ~F.col("is_strict") & is_within_tolerance(
        F.col("observed"), F.col("checked"), warn_threshold
    )
    results = (
        cases_df.join(metrics_df, "case_no", "left")
        .drop("case_no")
        .withColumns(
            {"observed": observed, "checked": or_zero("checked").cast(_METRIC_TYPE)}
        )
        .withColumn(
            "status",
            derive_check_status(F.col("observed") <= F.col("allowed"), is_tolerable),
        )
        .drop("is_strict")
    )
    decision = F.when(F.bool_or(is_blocking()), NO_GO).otherwise(GO)
    # collect_list is safe here: there is one row per case, regardless of table size.
    summary = results.agg(
        F.collect_list(F.struct("*")).alias("cases"), decision.alias("decision")
    )
    return summary.select(F.inline("cases"), "decision")
