"""Data quality test cases for the warehouse, from smoke to acceptance level, and the job that runs them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_key
from tillhouse.functions.cleaning import is_blank, is_known
from tillhouse.functions.keys import composite_key, is_sale, row_signature
from tillhouse.functions.measures import violates_amount_formula, sum_amount
from tillhouse.model.channels import CHANNELS, MEASURES, Channel
from tillhouse.model.markers import UNKNOWN_MEMBER_ID
from tillhouse.model.tables import FACT_TABLE, MEMBER_TABLES, TABLES
from tillhouse.plans.dimensions import DIMENSION_BY_ENTITY
from tillhouse.plans.fact import get_retention_start_month
from tillhouse.plans.ingestion import DONE, FILE_REGISTRY_TABLE
from tillhouse.plans.load import STEPS
from tillhouse.plans.normalized import (
    PARENT_BY_ENTITY,
    SALE_PARENTS,
    NF_TABLE_BY_ENTITY,
    channel_has_entity,
)
from tillhouse.quality import columns
from tillhouse.quality.columns import any_negative
from tillhouse.quality.grading import CRITICAL, HIGH, MEDIUM
from tillhouse.quality.structure import table_drift
from tillhouse.quality.suite import (
    CHILD,
    MATCHED,
    PARENT,
    UNIQUE,
    QualityCase,
    KeyProbe,
    AggregateProbe,
    run_cases,
)
from tillhouse.sources.journal import AuditLog
from tillhouse.sources.warehouse import Warehouse

SMOKE = "smoke"
UNIT = "unit"
SYSTEM = "system"
INTEGRATION = "integration"
ACCEPTANCE = "acceptance"

_SCHEMA_DRIFT_TABLE = "table_drift"
_CLEAN_TABLES = [channel.clean_table for channel in CHANNELS]
# High-cardinality keys (nearly one per sale) that are shared by several cases.
_KEY_DOMAINS = {("row_sig",): "row_sig", ("transaction_id",): "transaction_id"}


def _example_column(table: str) -> str:
    column_names = list(TABLES[table].columns)
    return next(
        name
        for name in ("row_sig", "transaction_id", column_names[0])
        if name in column_names
    )


def _expect_no_violations(
    table: str,
    description: str,
    violation: Column,
    dimension: str,
    severity: str,
    level: str = UNIT,
) -> QualityCase:
    example = F.min(F.when(violation, F.col(_example_column(table))))
    probe = AggregateProbe(table, F.count_if(violation), F.count("*"), example)
    return QualityCase(table, description, level, dimension, severity, [probe])


def _expect_not_blank(table: str, column: str, severity: str = HIGH) -> QualityCase:
    return _expect_no_violations(
        table,
        f"blank {column}",
        is_blank(F.col(column).cast("string")),
        "completeness",
        severity,
    )


def _expect_non_negative(table: str, *column_names: str) -> QualityCase:
    return _expect_no_violations(
        table,
        f"negative {' or '.join(column_names)}",
        any_negative(*column_names),
        "validity",
        MEDIUM,
    )


def _expect_unique(table: str, *key_columns: str, severity: str = HIGH) -> QualityCase:
    probe = KeyProbe(table, composite_key(*key_columns), UNIQUE)
    return QualityCase(
        table,
        f"repeated {' and '.join(key_columns)}",
        UNIT,
        "uniqueness",
        severity,
        [probe],
        domain=_KEY_DOMAINS.get(key_columns),
    )


def _expect_foreign_key(
    table: str,
    column: str,
    parent_table: str,
    parent_column: str,
    level: str,
    severity: str = HIGH,
) -> QualityCase:
    probes = [
        KeyProbe(table, F.col(column), CHILD),
        KeyProbe(parent_table, F.col(parent_column), PARENT),
    ]
    description = f"{column} missing from {parent_table}"
    return QualityCase(
        table,
        description,
        level,
        "integrity",
        severity,
        probes,
        domain=_KEY_DOMAINS.get((column,)),
    )


def _expect_totals_match(
    table: str,
    upstream_tables: Sequence[str],
    metric_name: str,
    metric: Column,
    level: str,
    severity: str = HIGH,
) -> QualityCase:
    probes = [
        AggregateProbe(table, -metric),
        *(AggregateProbe(name, metric, metric) for name in upstream_tables),
    ]
    return QualityCase(
        table,
        f"{metric_name} differ from {' and '.join(upstream_tables)}",
        level,
        "consistency",
        severity,
        probes,
    )


@cache
def _landed_signature(channel: Channel) -> Column:
    return F.when(is_sale(), row_signature(channel))


def _landing_key_probes(role: str) -> list[KeyProbe]:
    return [
        KeyProbe(channel.clean_table, _landed_signature(channel), role)
        for channel in CHANNELS
    ]


def _expect_matches_landing(
    table: str, metric_name: str, level: str, amount: Column | None = None
) -> QualityCase:
    """Reconcile a count or sum over only the sales present in landing, which may hold just the latest delivery."""
    case = _expect_totals_match(
        table,
        _CLEAN_TABLES,
        metric_name,
        F.count("*") if amount is None else sum_amount(amount),
        level,
    )
    target_probe = KeyProbe(table, F.col("row_sig"), MATCHED, amount)
    return replace(
        case,
        probes=[target_probe, *_landing_key_probes(PARENT), *case.probes[1:]],
        domain="row_sig",
    )


def _expect_fresh(
    table: str, column: str, as_of: date, severity: str = MEDIUM
) -> QualityCase:
    """Expect the latest date to be at most one day before ``as_of``, ignoring future dates."""
    age_days = F.datediff(F.lit(str(as_of)), column)
    probe = AggregateProbe(
        table, F.min(F.when(age_days >= 0, age_days)), example=F.max(column)
    )
    return QualityCase(
        table,
        f"days since the latest {column}",
        ACCEPTANCE,
        "timeliness",
        severity,
        [probe],
        allowed=1,
    )


def _expect_all_channels(table: str, source_systems: Sequence[str]) -> QualityCase:
    missing_count = sum(
        (F.count_if(F.col("source_system") == name) == 0).cast("int")
        for name in source_systems
    )
    return QualityCase(
        table,
        "channels without rows",
        SYSTEM,
        "completeness",
        HIGH,
        [AggregateProbe(table, missing_count, len(source_systems))],
    )


def _smoke_cases(stored_tables: Sequence[str]) -> Iterator[QualityCase]:
    drift_count = (
        F.size("missing_columns") + F.size("extra_columns") + F.col("misplaced_columns")
    )
    for table in stored_tables:
        matches_table = F.col("table_name") == table
        example = F.max(
            F.when(
                matches_table, F.get(F.concat("missing_columns", "extra_columns"), 0)
            )
        )
        probe = AggregateProbe(
            _SCHEMA_DRIFT_TABLE,
            F.max(F.when(matches_table, drift_count)),
            example=example,
        )
        yield QualityCase(
            table,
            "columns that differ from the declaration",
            SMOKE,
            "structure",
            CRITICAL,
            [probe],
        )
    for spec in MEMBER_TABLES:
        probe = AggregateProbe(
            spec.name, F.count_if(F.col(spec.id_column) == UNKNOWN_MEMBER_ID) - 1
        )
        yield QualityCase(
            spec.name,
            "not exactly one unknown member",
            SMOKE,
            "structure",
            CRITICAL,
            [probe],
        )


def _landing_cases(as_of: date) -> Iterator[QualityCase]:
    for channel in CHANNELS:
        raw_table = channel.raw_table
        clean_table = channel.clean_table
        yield _expect_not_blank(raw_table, "transaction_id")
        yield _expect_no_violations(
            clean_table,
            "unknown transaction_id",
            ~is_known("transaction_id"),
            "completeness",
            HIGH,
        )
        yield _expect_non_negative(clean_table, "quantity")
        yield _expect_no_violations(
            clean_table,
            "future transaction_dt",
            columns.future_transaction(as_of),
            "validity",
            MEDIUM,
        )
        yield _expect_unique(clean_table, "transaction_id")
        yield _expect_totals_match(
            clean_table, [raw_table], "rows", F.count("*"), INTEGRATION
        )
        yield _expect_foreign_key(
            clean_table,
            "transaction_id",
            "mapping_transactions",
            "transaction_id",
            INTEGRATION,
        )
        is_done = (F.col("source_system") == channel.name) & (F.col("status") == DONE)
        file_probes = [
            KeyProbe(raw_table, F.col("source_file_name"), CHILD),
            KeyProbe(FILE_REGISTRY_TABLE, F.when(is_done, F.col("file_name")), PARENT),
        ]
        yield QualityCase(
            raw_table,
            "rows of files that aren't registered as done",
            INTEGRATION,
            "integrity",
            HIGH,
            file_probes,
        )
    yield _expect_all_channels(
        FILE_REGISTRY_TABLE, [channel.name for channel in CHANNELS]
    )


def _mapping_cases() -> Iterator[QualityCase]:
    lines_table = "mapping_transactions"
    required_columns = {
        "mapping_customers": ["customer_id_nk"],
        "mapping_stores": ["store_src_id"],
        "mapping_products": ["product_src_id"],
        "mapping_promotions": ["promotion_src_id"],
        "mapping_deliveries": ["delivery_src_id"],
        "mapping_engagements": ["engagement_id_nk"],
        "mapping_employees": ["employee_src_id"],
        lines_table: [
            "transaction_id",
            "transaction_dt",
            "customer_src_id",
            "product_src_id",
        ],
    }
    yield from (
        _expect_not_blank(table, column)
        for table, column_names in required_columns.items()
        for column in column_names
    )
    yield _expect_unique("mapping_customers", "customer_src_id")
    yield _expect_unique("mapping_products", "product_src_id")
    yield _expect_unique("mapping_deliveries", "delivery_src_id")
    yield _expect_unique("mapping_engagements", "engagement_id_nk", severity=MEDIUM)
    yield _expect_no_violations(
        "mapping_promotions",
        "end before start",
        columns.promotion_ends_before_start(),
        "validity",
        MEDIUM,
    )
    yield _expect_unique(lines_table, "row_sig", severity=CRITICAL)
    yield _expect_unique(lines_table, "transaction_id", severity=MEDIUM)
    yield _expect_no_violations(
        lines_table,
        "week outside 1 to 53",
        columns.week_out_of_range(),
        "validity",
        MEDIUM,
    )
    is_too_long = F.length("transaction_id") > columns.DEFAULT_LENGTH_LIMIT
    yield _expect_no_violations(
        lines_table, "overlong transaction_id", is_too_long, "accuracy", HIGH, SYSTEM
    )
    yield _expect_all_channels(
        lines_table, [channel.source_system for channel in CHANNELS]
    )
    signature_probes = [
        *_landing_key_probes(CHILD),
        KeyProbe(lines_table, F.col("row_sig"), PARENT),
    ]
    yield QualityCase(
        lines_table,
        "landed sales that are missing",
        SYSTEM,
        "completeness",
        CRITICAL,
        signature_probes,
        domain="row_sig",
    )
    # Landing may contain duplicates, so a row count mismatch alone is non-blocking.
    yield _expect_matches_landing(lines_table, "rows", SYSTEM)


def _member_cases(as_of: date) -> Iterator[QualityCase]:
    for layer in (NF_TABLE_BY_ENTITY, DIMENSION_BY_ENTITY):
        scd_table = layer["employee"]
        yield from (
            _expect_unique(table, f"{entity}_src_id")
            for entity, table in layer.items()
            if table != scd_table
        )
        active_probe = KeyProbe(
            scd_table, F.when(F.col("is_active"), F.col("employee_src_id")), UNIQUE
        )
        yield QualityCase(
            scd_table,
            "several active versions",
            UNIT,
            "uniqueness",
            HIGH,
            [active_probe],
        )
        yield _expect_no_violations(
            layer["promotion"],
            "end before start",
            columns.promotion_ends_before_start(),
            "validity",
            MEDIUM,
        )
        yield _expect_not_blank(layer["delivery"], "delivery_status", MEDIUM)
    for entity, parent in PARENT_BY_ENTITY.items():
        yield _expect_foreign_key(
            NF_TABLE_BY_ENTITY[entity],
            f"{parent}_id",
            NF_TABLE_BY_ENTITY[parent],
            f"{parent}_id",
            UNIT,
        )
    for entity, dimension in DIMENSION_BY_ENTITY.items():
        yield _expect_totals_match(
            dimension, [NF_TABLE_BY_ENTITY[entity]], "rows", F.count("*"), INTEGRATION
        )
    yield _expect_totals_match(
        "dim_employees_scd",
        ["nf_employees_scd"],
        "active versions",
        F.count_if("is_active"),
        INTEGRATION,
    )
    yield _expect_unique("dim_dates", "full_date")
    yield _expect_no_violations(
        "nf_customers",
        "future birth_of_dt",
        columns.future_birth(as_of),
        "validity",
        MEDIUM,
    )
    yield _expect_not_blank("nf_stores", "store_location_nk", MEDIUM)
    yield _expect_no_violations(
        "nf_employees_scd",
        "end before start",
        F.col("end_dt") < F.col("start_dt"),
        "validity",
        HIGH,
    )
    for table, column in (
        ("nf_products", "product_stock"),
        ("nf_engagements", "customer_support_calls"),
        ("nf_engagements", "website_visits"),
        ("nf_employees_scd", "employee_salary"),
        ("dim_engagements", "website_visits"),
    ):
        is_known_member = F.col(TABLES[table].id_column) != UNKNOWN_MEMBER_ID
        yield _expect_no_violations(
            table,
            f"negative {column}",
            is_known_member & any_negative(column),
            "validity",
            MEDIUM,
        )


def _transaction_cases(retention_start_month: int) -> Iterator[QualityCase]:
    lines_table = "nf_transactions"
    in_retention = F.col("month_key") >= retention_start_month
    yield _expect_unique(lines_table, "row_sig", severity=CRITICAL)
    yield _expect_non_negative(lines_table, "total_sales")
    yield _expect_non_negative(
        lines_table, "total_sales", "unit_price", "discount_applied"
    )
    for parent in SALE_PARENTS:
        yield _expect_foreign_key(
            lines_table,
            f"{parent}_id",
            NF_TABLE_BY_ENTITY[parent],
            f"{parent}_id",
            SYSTEM,
            CRITICAL,
        )
    yield _expect_totals_match(
        lines_table, ["mapping_transactions"], "rows", F.count("*"), SYSTEM, CRITICAL
    )
    source_probe = KeyProbe(
        lines_table, F.when(in_retention, F.col("transaction_id")), CHILD
    )
    id_probes = [
        source_probe,
        KeyProbe(FACT_TABLE, F.col("transaction_src_id"), PARENT),
    ]
    yield QualityCase(
        lines_table,
        f"transaction_id missing from {FACT_TABLE}",
        INTEGRATION,
        "integrity",
        HIGH,
        id_probes,
        domain="transaction_id",
    )

    yield _expect_unique(FACT_TABLE, "row_sig", severity=CRITICAL)
    # A transaction has one line per product, so duplicate ids within a day are expected and must be non-blocking.
    yield _expect_unique(
        FACT_TABLE, "transaction_date", "transaction_src_id", severity=MEDIUM
    )
    yield _expect_non_negative(FACT_TABLE, *MEASURES)
    yield _expect_no_violations(
        FACT_TABLE,
        "total that breaks the amount formula",
        violates_amount_formula(),
        "accuracy",
        HIGH,
    )
    yield from (
        _expect_not_blank(FACT_TABLE, name)
        for name in (
            "transaction_date_sk",
            "customer_surr_id",
            "store_surr_id",
            "product_surr_id",
        )
    )
    # A single orphaned or duplicate surrogate key makes reports drop or double-count sales.
    for dimension in (*DIMENSION_BY_ENTITY.values(), "dim_dates"):
        surrogate_key = TABLES[dimension].id_column
        foreign_key = (
            "transaction_date_sk" if dimension == "dim_dates" else surrogate_key
        )
        yield replace(
            _expect_foreign_key(
                FACT_TABLE, foreign_key, dimension, surrogate_key, INTEGRATION, CRITICAL
            ),
            strict=True,
        )
        yield replace(
            _expect_unique(dimension, surrogate_key, severity=CRITICAL), strict=True
        )
    yield _expect_totals_match(
        FACT_TABLE, [lines_table], "rows", F.count_if(in_retention), SYSTEM, CRITICAL
    )
    yield _expect_totals_match(
        FACT_TABLE,
        [lines_table],
        "sales",
        sum_amount(F.when(in_retention, F.col("total_sales"))),
        SYSTEM,
    )
    is_expected_in_fact = F.coalesce(
        month_key("transaction_dt") >= retention_start_month, F.lit(True)
    )
    yield _expect_matches_landing(
        FACT_TABLE,
        "sales",
        ACCEPTANCE,
        F.when(is_expected_in_fact, F.col("total_sales")),
    )
    for entity in DIMENSION_BY_ENTITY:
        is_unknown = channel_has_entity(entity) & (
            F.col(f"{entity}_surr_id") == UNKNOWN_MEMBER_ID
        )
        case = _expect_no_violations(
            FACT_TABLE,
            f"unknown {entity}",
            is_unknown,
            "completeness",
            MEDIUM,
            ACCEPTANCE,
        )
        yield replace(
            case,
            probes=[
                replace(case.probes[0], checked=F.count_if(channel_has_entity(entity)))
            ],
        )


def _freshness_cases(as_of: date) -> Iterator[QualityCase]:
    yield _expect_fresh(FACT_TABLE, "transaction_date", as_of, HIGH)
    yield _expect_fresh("nf_transactions", "transaction_dt", as_of)
    yield _expect_fresh("dim_dates", "full_date", as_of)
    yield _expect_fresh("etl_batch_run", "start_ts", as_of)
    yield _expect_fresh("etl_log", "log_ts", as_of)


def run_suite(
    warehouse: Warehouse,
    as_of: date,
    external_tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run all quality cases and save the results as ``quality_results``.

    ``external_tables`` supplies landing or audit tables that are stored outside the warehouse.
    """
    external_tables = external_tables or {}
    landing_tables = [
        *(channel.raw_table for channel in CHANNELS),
        *_CLEAN_TABLES,
        FILE_REGISTRY_TABLE,
    ]
    stored_tables = [
        name for name in (*landing_tables, *STEPS) if name not in external_tables
    ]
    audit_log = AuditLog(warehouse)
    tables = {
        **{name: warehouse[name].read() for name in stored_tables},
        "etl_batch_run": audit_log.batches(),
        "etl_log": audit_log.events(),
        _SCHEMA_DRIFT_TABLE: table_drift(warehouse, stored_tables),
        **external_tables,
    }
    cases = [
        *_smoke_cases(stored_tables),
        *_landing_cases(as_of),
        *_mapping_cases(),
        *_member_cases(as_of),
        *_transaction_cases(get_retention_start_month(warehouse)),
        *_freshness_cases(as_of),
    ]
    return warehouse.keep("quality_results", run_cases(tables, cases))
