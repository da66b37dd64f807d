"""Command-line interface: ``python -m tillhouse WAREHOUSE COMMAND ...``."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.model.changes import RowCounts
from tillhouse.model.channels import BULK, INCREMENTAL
from tillhouse.model.tables import FACT_TABLE, TABLES
from tillhouse.plans import fact
from tillhouse.plans.adoption import adopt_warehouse
from tillhouse.plans.delivery import process_delivery
from tillhouse.plans.dimensions import set_fiscal_year
from tillhouse.plans.ingestion import FILE_REGISTRY_TABLE, IngestionConfig, ingest
from tillhouse.plans.landing import Landing
from tillhouse.plans.load import STEPS, run_load
from tillhouse.plans.setup import initialize_warehouse
from tillhouse.plans.steps import LoadRules
from tillhouse.quality import cases, gate, losses, stored, structure
from tillhouse.quality.grading import NO_GO, PASS, is_blocking
from tillhouse.reporting import audit, sales
from tillhouse.reporting.star import WarehouseStarSchema
from tillhouse.session import create_session
from tillhouse.sources.extracts import read_headers
from tillhouse.sources.inputs import read_prior_warehouse
from tillhouse.sources.journal import AuditLog, utc_now
from tillhouse.sources.warehouse import Warehouse

Command = Callable[[Warehouse, Namespace], int | None]

_REPORTS: dict[str, Callable[[WarehouseStarSchema, date], DataFrame]] = {
    "daily": lambda star, _: sales.daily_sales(star),
    "monthly": lambda star, _: sales.aggregate_monthly_sales(star),
    "fiscal": lambda star, _: sales.aggregate_sales_by(
        star, "fiscal_year", "fiscal_quarter", "season"
    ),
    "recent": sales.get_recent_transactions,
    "customers": sales.build_customer_360,
}
_VIOLATION_CHECKS: dict[str, Callable[[Warehouse], stored.ValidationResult]] = {
    "keys": stored.check_star_keys,
    "sales": stored.reconcile_fact,
    "ids": stored.reconcile_ids,
}


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _print_row_counts(table: str, counts: RowCounts) -> None:
    summary = f"{counts.inserted} inserted, {counts.updated} updated, {counts.closed} closed, {counts.deleted} deleted"
    print(f"{table}: {summary}. {counts.note}".rstrip())


def _read_employee_feed(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    return (
        warehouse.spark.read.schema(TABLES["employee_feed"].ddl).parquet(args.feed)
        if args.feed
        else None
    )


def _setup(warehouse: Warehouse, args: Namespace) -> None:
    """Create the tables and their unknown members."""
    initialize_warehouse(warehouse, utc_now())


def _headers(warehouse: Warehouse, args: Namespace) -> None:
    """Compare the headers of a drop folder's extracts with the declared columns."""
    _write_or_show(
        structure.detect_header_drift(read_headers(warehouse.spark, args.drop_folder)),
        args,
    )


def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest new extracts from a drop folder into the landing tables."""
    _write_or_show(
        ingest(
            warehouse,
            IngestionConfig(args.drop_folder, args.load_type, args.replace),
            reload=args.reload,
        ),
        args,
    )


def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Load the landed rows into the warehouse; also resumes a failed load."""
    landing = Landing.stored(warehouse, _read_employee_feed(warehouse, args))
    if args.gate:
        gate.run_quality_gate(
            warehouse, landing.after(warehouse["mapping_transactions"].state.consumed)
        )
        landing = gate.exclude_rejected_batches(warehouse, landing)
    rules = LoadRules(args.admit_new_keys, args.refresh_late_months, args.sellers_as_of)
    for table, counts in run_load(
        warehouse, landing, args.target or tuple(STEPS), rules=rules
    ).counts.items():
        _print_row_counts(table, counts)
    if not args.target:
        losses.record_suppressed_keys(warehouse, landing)


def _deliver(warehouse: Warehouse, args: Namespace) -> int:
    """Overwrite the landing tables with new extracts, then validate and load them; exits with 1 if rejected."""
    rules = LoadRules(
        args.admit_new_keys, refresh_late_months=True, sellers_as_of=args.sellers_as_of
    )
    delivery = process_delivery(
        warehouse,
        IngestionConfig(args.drop_folder, args.load_type),
        _read_employee_feed(warehouse, args),
        rules,
    )
    _write_or_show(delivery.files, args)
    print(f"Decision: {delivery.decision}")
    return int(delivery.decision == NO_GO)


def _adopt(warehouse: Warehouse, args: Namespace) -> None:
    """Migrate the exported tables of a legacy warehouse, preserving all IDs."""
    adopt_warehouse(
        warehouse, read_prior_warehouse(warehouse.spark, args.export_folder)
    )


def _fiscal_year(warehouse: Warehouse, args: Namespace) -> None:
    """Set the first month of the fiscal year in the date dimension."""
    _print_row_counts("dim_dates", set_fiscal_year(warehouse, args.first_month))


def _rebuild_month(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild one monthly partition of the fact table."""
    _print_row_counts(
        FACT_TABLE,
        fact.rebuild_month(
            warehouse,
            args.year,
            args.month,
            rules=LoadRules(sellers_as_of=args.sellers_as_of),
        ),
    )


def _refresh_months(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the monthly fact partitions that are missing late-arriving sales."""
    _print_row_counts(
        FACT_TABLE,
        fact.refresh_late_months(
            warehouse, rules=LoadRules(sellers_as_of=args.sellers_as_of)
        ),
    )


def _roll_window(warehouse: Warehouse, args: Namespace) -> None:
    """Remove the monthly fact partitions older than the retention window."""
    _print_row_counts(
        FACT_TABLE, fact.roll_window(warehouse, args.current_month, args.months)
    )


def _check(warehouse: Warehouse, args: Namespace) -> int:
    """Run the quality suite and list the cases that don't pass; exits with 1 on a critical failure."""
    results = cases.run_suite(warehouse, args.as_of)
    _write_or_show(results.filter(results.status != PASS), args)
    return int(not results.filter(is_blocking()).isEmpty())


def _offenders(warehouse: Warehouse, args: Namespace) -> int:
    """Save and list star schema key violations, sales mismatches or IDs lost between layers; exits with 1 if any."""
    result = _VIOLATION_CHECKS[args.kind](warehouse)
    _write_or_show(result.rows, args)
    return int(result.decision == NO_GO)


def _explain_unknown(warehouse: Warehouse, args: Namespace) -> None:
    """Explain why foreign keys of sales resolved to the unknown member."""
    _write_or_show(losses.diagnose_unknown_references(warehouse), args)


def _report(warehouse: Warehouse, args: Namespace) -> None:
    """Run a sales report on the star schema."""
    _write_or_show(
        _REPORTS[args.name](WarehouseStarSchema(warehouse), args.as_of), args
    )


def _runs(warehouse: Warehouse, args: Namespace) -> None:
    """Summarize the batches in the audit log, latest first."""
    audit_log = AuditLog(warehouse)
    summary = audit.summarize_batches(
        audit_log.batches(),
        audit_log.steps(),
        warehouse[FILE_REGISTRY_TABLE].read(),
        audit_log.events(),
    )
    _write_or_show(summary.orderBy(summary.batch_id.desc()), args)


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a Spark SQL query over the warehouse and audit tables."""
    warehouse.register_views()
    AuditLog(warehouse).register_views()
    _write_or_show(warehouse.spark.sql(args.query), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="A layered retail warehouse on Spark."
    )
    parser.add_argument("warehouse", help="root folder of the warehouse")
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=utc_now().date(),
        help="today's date, yyyy-mm-dd",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )
    parser.add_argument(
        "--sellers-as-of",
        action="store_true",
        help="link facts to the seller's version at the sale",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("setup", _setup)
    add_command("headers", _headers).add_argument("drop_folder")

    subparser = add_command("ingest", _ingest)
    subparser.add_argument("drop_folder")
    subparser.add_argument("--load-type", choices=[BULK, INCREMENTAL], default=BULK)
    subparser.add_argument(
        "--replace",
        action="store_true",
        help="replace the raw tables instead of appending",
    )
    subparser.add_argument(
        "--reload",
        action="store_true",
        help="also take files that are registered as done",
    )

    subparser = add_command("load", _load)
    subparser.add_argument(
        "--target",
        action="append",
        choices=list(STEPS),
        metavar="TABLE",
        help="stop at this table",
    )
    subparser.add_argument("--feed", help="Parquet folder with employee changes")
    subparser.add_argument(
        "--gate",
        action="store_true",
        help="leave out batches that fail a critical check",
    )
    subparser.add_argument(
        "--admit-new-keys",
        action="store_true",
        help="let in new keys of known natural ids",
    )
    subparser.add_argument(
        "--refresh-late-months",
        action="store_true",
        help="rebuild months that get late sales",
    )

    subparser = add_command("deliver", _deliver)
    subparser.add_argument("drop_folder")
    subparser.add_argument(
        "--load-type", choices=[BULK, INCREMENTAL], default=INCREMENTAL
    )
    subparser.add_argument("--feed", help="Parquet folder with employee changes")
    subparser.add_argument(
        "--admit-new-keys",
        action="store_true",
        help="let in new keys of known natural ids",
    )

    add_command("adopt", _adopt).add_argument("export_folder")
    add_command("fiscal-year", _fiscal_year).add_argument("first_month", type=int)

    subparser = add_command("rebuild-month", _rebuild_month)
    subparser.add_argument("year", type=int)
    subparser.add_argument("month", type=int)

    add_command("refresh-months", _refresh_months)

    subparser = add_command("roll-window", _roll_window)
    subparser.add_argument("current_month", type=int, help="yyyymm")
    subparser.add_argument("months", type=int)

    add_command("check", _check)
    add_command("offenders", _offenders).add_argument(
        "kind", choices=list(_VIOLATION_CHECKS)
    )
    add_command("explain-unknown", _explain_unknown)
    add_command("report", _report).add_argument("name", choices=list(_REPORTS))
    add_command("runs", _runs)
    add_command("sql", _sql).add_argument("query")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    return args.run(Warehouse(create_session(), args.warehouse), args) or 0
