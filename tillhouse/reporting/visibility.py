"""Row-level security policies for application sessions.

The policies take a table of sessions and return the rows visible to each, which is useful for access
audits; :func:`read_with_row_level_security` applies them for a single session. Session settings must
match exactly, and a null or empty setting grants no access.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model.tables import AUDIT_SPECS, DIMENSIONAL_SPECS, TABLES
from tillhouse.operators.dedup import top_n_per_group
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.joins import join_many_to_many, skew_safe_join
from tillhouse.sources.journal import AuditLog
from tillhouse.sources.warehouse import Warehouse

EMPLOYEE_ROLE = "role_employee_app"
CUSTOMER_ROLE = "role_customer_app"

# Tables that the other roles can read without row filtering.
READABLE_TABLES_BY_ROLE = {
    "role_etl_runner": set(TABLES),
    "role_dq_analyst": set(TABLES),
    "role_bi_reader": {spec.name for spec in DIMENSIONAL_SPECS},
    "role_auditor": {spec.name for spec in AUDIT_SPECS},
}
_AUDIT_TABLE_READERS = {
    "etl_batch_run": AuditLog.batches,
    "etl_step_run": AuditLog.steps,
    "etl_log": AuditLog.events,
}
_EMPLOYEE_TABLES = ("nf_employees_scd", "dim_employees_scd")
# Table -> (source table, join key). A customer can read the rows that match visible rows of the source table.
_CUSTOMER_JOIN_PATHS = {
    "nf_transactions": ("nf_customers", "customer_id"),
    "nf_addresses": ("nf_customers", "address_id"),
    "nf_cities": ("nf_addresses", "city_id"),
    "nf_states": ("nf_cities", "state_id"),
}


@dataclass(frozen=True)
class AppSession:
    """Role and access settings of an application session. Allowed positions are comma-separated."""

    role_name: str
    current_employee_src_id: str | None = None
    current_customer_id_nk: str | None = None
    allowed_employee_positions: str | None = None
    session_id: int = 0


def _null_if_empty(name: str) -> Column:
    return F.when(F.col(name) != "", F.col(name))


def filter_visible_employees(
    sessions: DataFrame, versions: DataFrame, position_versions: DataFrame | None = None
) -> DataFrame:
    """Return each employee session's own versions and those in its allowed positions, without duplicates.

    The two grants are mutually exclusive equi-joins, which avoids both an OR join and a distinct.
    ``position_versions`` optionally restricts the versions visible through position grants.
    """
    positions = F.coalesce(
        F.array_distinct(F.split(_null_if_empty("allowed_employee_positions"), ",")),
        F.array(),
    )
    grants = sessions.filter(F.col("role_name") == EMPLOYEE_ROLE).select(
        "session_id",
        _null_if_empty("current_employee_src_id").alias("employee_src_id"),
        positions.alias("positions"),
    )
    position_grants = grants.select(
        "session_id", F.explode("positions").alias("employee_position")
    )
    own_versions = join_many_to_many(versions, grants, ["employee_src_id"]).filter(
        ~F.array_contains("positions", F.col("employee_position")).eqNullSafe(True)
    )
    eligible_versions = versions if position_versions is None else position_versions
    visible_versions = union_all(
        [
            join_many_to_many(
                eligible_versions, position_grants, ["employee_position"]
            ),
            own_versions,
        ]
    )
    return visible_versions.select("session_id", *versions.columns)


def filter_visible_customers(sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the customer rows that match each customer session's natural key."""
    customer_sessions = sessions.filter(F.col("role_name") == CUSTOMER_ROLE).select(
        "session_id", _null_if_empty("current_customer_id_nk").alias("customer_id_nk")
    )
    return join_many_to_many(customers, customer_sessions, ["customer_id_nk"]).select(
        "session_id", *customers.columns
    )


def filter_visible_transactions(
    sessions: DataFrame, customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the transactions of the customers visible to each session."""
    visible_customers = filter_visible_customers(
        sessions, customers.select("customer_id", "customer_id_nk")
    ).drop("customer_id_nk")
    return join_many_to_many(transactions, visible_customers, ["customer_id"]).select(
        "session_id", *transactions.columns
    )


def get_latest_sales_per_session(
    visible_sales: DataFrame, limit: int = 20
) -> DataFrame:
    """Return each session's latest visible sales as an access audit sample."""
    return top_n_per_group(
        visible_sales,
        ["session_id"],
        [F.desc("transaction_dt"), F.asc("row_sig")],
        limit,
    )


def get_first_employees_per_session(
    sessions: DataFrame, versions: DataFrame, limit: int = 20
) -> DataFrame:
    """Return each employee session's first visible versions in key order as an access audit sample.

    Only the first ``limit`` versions per employee or position can qualify, so only those are joined to the sessions.
    """
    sort_order = [F.asc("employee_src_id"), F.asc("start_dt"), F.asc("employee_id")]
    top_versions = (
        top_n_per_group(versions, [grant_column], sort_order, limit).drop("rank_no")
        for grant_column in ("employee_src_id", "employee_position")
    )
    return top_n_per_group(
        filter_visible_employees(sessions, *top_versions),
        ["session_id"],
        sort_order,
        limit,
    )


def get_first_customers_per_session(
    sessions: DataFrame, customers: DataFrame, limit: int = 20
) -> DataFrame:
    """Return each customer session's visible records with the lowest ids as an access audit sample.

    Records are ranked before the join.
    """
    return filter_visible_customers(
        sessions,
        top_n_per_group(customers, ["customer_id_nk"], [F.asc("customer_id")], limit),
    )


def read_with_row_level_security(
    warehouse: Warehouse, table: str, session: AppSession
) -> DataFrame:
    """Return the rows of a table that a session may read. Raises PermissionError if its role has no access."""
    df = warehouse[table].read()
    role = session.role_name
    sessions = create_literal_df(
        warehouse.spark, [asdict(session)], TABLES["app_sessions"].ddl
    )
    if role == EMPLOYEE_ROLE and table in _EMPLOYEE_TABLES:
        return filter_visible_employees(sessions, df).drop("session_id")
    if role == CUSTOMER_ROLE and table == "nf_customers":
        return filter_visible_customers(sessions, warehouse[table].members()).drop(
            "session_id"
        )
    if role == CUSTOMER_ROLE and table in _CUSTOMER_JOIN_PATHS:
        source_table, join_key = _CUSTOMER_JOIN_PATHS[table]
        visible_keys = (
            read_with_row_level_security(warehouse, source_table, session)
            .select(join_key)
            .distinct()
        )
        return skew_safe_join(df, visible_keys, [join_key], "left_semi").select(
            *df.columns
        )
    if table in READABLE_TABLES_BY_ROLE.get(role, ()):
        return (
            _AUDIT_TABLE_READERS[table](AuditLog(warehouse))
            if table in _AUDIT_TABLE_READERS
            else df
        )
    raise PermissionError(f"{role} may not read {table}")
