"""Schema definitions for every table that the warehouse reads or writes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from tillhouse.model.channels import CHANNELS
from tillhouse.model.markers import (
    OPEN_END_TIMESTAMP,
    UNKNOWN_DATE,
    UNKNOWN_MEMBER_ID,
    UNKNOWN_TEXT,
    UNKNOWN_TIMESTAMP,
)

TEXT = "string"
INT = "int"
ID = "bigint"
MONEY = "decimal(10,2)"
DATE = "date"
TIME = "timestamp"
FLAG = "boolean"
TOTAL = "decimal(20,2)"

FACT_TABLE = "fct_transactions"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    ``id_column`` names a member table's surrogate key. ``unknown_member`` holds the values of its
    row with id -1, which unmatched lookups fall back to so that joins never drop rows. Files within a
    partition are sorted by ``sort_column``, which lets filters on that column skip most data pages.
    """

    name: str
    columns: Mapping[str, str]
    id_column: str | None = None
    unknown_member: Mapping[str, object] = field(default_factory=dict)
    partition_column: str | None = None
    sort_column: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


def _columns_of_type(data_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), data_type)


_UNKNOWN_BY_TYPE = {
    TEXT: UNKNOWN_TEXT,
    INT: -1,
    ID: UNKNOWN_MEMBER_ID,
    MONEY: -1,
    DATE: UNKNOWN_DATE,
    TIME: UNKNOWN_TIMESTAMP,
    FLAG: False,
}


def _member_table_spec(
    name: str, columns: dict[str, str], **overrides: object
) -> TableSpec:
    """Build a member table spec keyed by its first column; ``overrides`` replaces unknown member defaults."""
    defaults = {
        column: _UNKNOWN_BY_TYPE[data_type] for column, data_type in columns.items()
    }
    return TableSpec(
        name,
        columns,
        id_column=next(iter(columns)),
        unknown_member=defaults | overrides,
    )


def _normalized_table_spec(
    name: str, columns: dict[str, str], **overrides: object
) -> TableSpec:
    return _member_table_spec(
        name, columns, source_system="MANUAL", source_table="MANUAL", **overrides
    )


def _lookup_table_spec(name: str, entity: str, **foreign_keys: str) -> TableSpec:
    columns = {f"{entity}_id": ID, f"{entity}_src_id": TEXT, f"{entity}_name": TEXT}
    return _normalized_table_spec(name, columns | foreign_keys | _INSERT_AUDIT_COLUMNS)


def _dimension_table_spec(
    name: str, entity: str, columns: dict[str, str], **overrides: object
) -> TableSpec:
    """Build a dimension spec. ``<entity>_src_id`` is the normalized-layer id and ``<entity>_key`` the business key."""
    key_columns = {
        f"{entity}_surr_id": ID,
        f"{entity}_src_id": ID,
        f"{entity}_key": TEXT,
    }
    return _member_table_spec(
        name, key_columns | columns | _UPDATE_AUDIT_COLUMNS, **overrides
    )


LINEAGE_COLUMNS = {
    "insert_dt": TIME,
    "batch_id": ID,
    "load_type": TEXT,
    "source_file_name": TEXT,
    "load_dts": TIME,
    "source_row_num": ID,
    "file_path": TEXT,
}
_INSERT_AUDIT_COLUMNS = {"source_system": TEXT, "source_table": TEXT, "insert_dt": TIME}
_UPDATE_AUDIT_COLUMNS = _INSERT_AUDIT_COLUMNS | {"update_dt": TIME}

_CUSTOMER_COLUMNS = (
    _columns_of_type(TEXT, "gender marital_status")
    | _columns_of_type(DATE, "birth_of_dt membership_dt")
    | {"last_purchase_dt": TIME}
)
_CUSTOMER_ADDRESS_COLUMNS = _columns_of_type(
    TEXT, "customer_zip_code customer_city customer_state"
)
_STORE_ADDRESS_COLUMNS = _columns_of_type(TEXT, "store_zip_code store_city store_state")
_PRODUCT_COLUMNS = (
    _columns_of_type(TEXT, "product_name product_brand product_material")
    | {"product_stock": INT}
    | _columns_of_type(TIME, "product_manufacture_dt product_expiry_dt")
)
_PROMOTION_COLUMNS = {"promotion_channel": TEXT} | _columns_of_type(
    TIME, "promotion_start_dt promotion_end_dt"
)
_DELIVERY_COLUMNS = _columns_of_type(TEXT, "delivery_type delivery_status")
_ENGAGEMENT_COLUMNS = _columns_of_type(
    INT, "website_visits customer_support_calls"
) | _columns_of_type(
    TEXT,
    "website_address order_channel customer_support_method issue_status app_usage social_media_engagement",
)
_EMPLOYEE_COLUMNS = {
    "employee_position": TEXT,
    "employee_salary": MONEY,
    "employee_hire_date": DATE,
}
_OBSERVATION_COLUMNS = (
    _columns_of_type(TEXT, "employee_src_id employee_name_nk")
    | _EMPLOYEE_COLUMNS
    | {"observed_ts": TIME}
    | _INSERT_AUDIT_COLUMNS
)
_SCD2_COLUMNS = {"start_dt": TIME, "end_dt": TIME, "is_active": FLAG}
_SALE_COLUMNS = (
    {"quantity": INT}
    | _columns_of_type(MONEY, "unit_price discount_applied total_sales")
    | {"payment_method": TEXT}
)
_SALE_LINE_COLUMNS = (
    {"row_sig": TEXT, "transaction_id": TEXT, "transaction_dt": TIME}
    | _SALE_COLUMNS
    | {"day_of_week": TEXT, "week_of_year": INT, "month_of_year": INT}
)
_EXTRACT_LINE_COLUMNS = {"file_path": TEXT, "line_no": ID, "line_text": TEXT}

# Columns, other than natural ids, used to build a sale's business keys.
SALE_KEY_PARTS = (
    _columns_of_type(TEXT, "gender marital_status")
    | _columns_of_type(DATE, "birth_of_dt membership_dt")
    | _CUSTOMER_ADDRESS_COLUMNS
    | _columns_of_type(
        TEXT,
        "product_name product_category product_brand product_material promotion_type",
    )
    | _columns_of_type(
        TEXT,
        "delivery_type shipping_partner store_location store_city store_state employee_name",
    )
    | {"employee_hire_date": DATE}
)

LANDING_SPECS = (
    *(
        TableSpec(
            channel.raw_table, dict.fromkeys(channel.raw_names, TEXT) | LINEAGE_COLUMNS
        )
        for channel in CHANNELS
    ),
    *(
        TableSpec(
            channel.clean_table,
            {column.name: column.data_type for column in channel.columns}
            | LINEAGE_COLUMNS,
        )
        for channel in CHANNELS
    ),
    *(
        TableSpec(
            channel.malformed_table,
            _EXTRACT_LINE_COLUMNS | {"batch_id": ID, "insert_dt": TIME},
        )
        for channel in CHANNELS
    ),
)

MAPPING_SPECS = (
    TableSpec(
        "mapping_customers",
        _columns_of_type(TEXT, "customer_id_nk customer_src_id")
        | _CUSTOMER_COLUMNS
        | _CUSTOMER_ADDRESS_COLUMNS
        | _INSERT_AUDIT_COLUMNS,
    ),
    TableSpec(
        "mapping_stores",
        _columns_of_type(TEXT, "store_location_nk store_src_id store_name")
        | _STORE_ADDRESS_COLUMNS
        | _INSERT_AUDIT_COLUMNS,
    ),
    TableSpec(
        "mapping_products",
        _columns_of_type(TEXT, "product_id_nk product_src_id product_category")
        | _PRODUCT_COLUMNS
        | _INSERT_AUDIT_COLUMNS,
    ),
    TableSpec(
        "mapping_promotions",
        _columns_of_type(TEXT, "promotion_id_nk promotion_src_id promotion_type")
        | _PROMOTION_COLUMNS
        | _INSERT_AUDIT_COLUMNS,
    ),
    TableSpec(
        "mapping_deliveries",
        _columns_of_type(TEXT, "delivery_id_nk delivery_src_id shipping_partner")
        | _DELIVERY_COLUMNS
        | _INSERT_AUDIT_COLUMNS,
    ),
    TableSpec(
        "mapping_engagements",
        {"engagement_id_nk": TEXT} | _ENGAGEMENT_COLUMNS | _INSERT_AUDIT_COLUMNS,
    ),
    TableSpec(
        "mapping_employees",
        _OBSERVATION_COLUMNS | {"is_dated": FLAG, "month_key": INT},
        partition_column="month_key",
    ),
    TableSpec(
        "mapping_transactions",
        _SALE_LINE_COLUMNS
        | _columns_of_type(
            TEXT,
            "customer_id_nk product_id_nk promotion_id_nk delivery_id_nk engagement_id_nk",
        )
        | _columns_of_type(
            TEXT, "customer_src_id product_src_id promotion_src_id delivery_src_id"
        )
        | _columns_of_type(TEXT, "store_src_id city_src_id employee_src_id")
        | SALE_KEY_PARTS
        | {"batch_id": ID, "file_path": TEXT}
        | _INSERT_AUDIT_COLUMNS
        | {"month_key": INT},
        partition_column="month_key",
    ),
)

NORMALIZED_SPECS = (
    _lookup_table_spec("nf_states", "state"),
    _lookup_table_spec("nf_cities", "city", state_id=ID),
    _normalized_table_spec(
        "nf_addresses",
        {"address_id": ID, "address_src_id": TEXT, "zip_code": TEXT, "city_id": ID}
        | _INSERT_AUDIT_COLUMNS,
    ),
    _lookup_table_spec("nf_product_categories", "product_category"),
    _lookup_table_spec("nf_promotion_types", "promotion_type"),
    _lookup_table_spec("nf_shipping_partners", "shipping_partner"),
    _normalized_table_spec(
        "nf_customers",
        {"customer_id": ID}
        | _columns_of_type(TEXT, "customer_src_id customer_id_nk")
        | _CUSTOMER_COLUMNS
        | {"address_id": ID}
        | _UPDATE_AUDIT_COLUMNS,
    ),
    _normalized_table_spec(
        "nf_stores",
        {"store_id": ID}
        | _columns_of_type(TEXT, "store_src_id store_name store_location_nk")
        | {"address_id": ID}
        | _UPDATE_AUDIT_COLUMNS,
    ),
    _normalized_table_spec(
        "nf_products",
        {
            "product_id": ID,
            "product_src_id": TEXT,
            "product_id_nk": TEXT,
            "product_category_id": ID,
        }
        | _PRODUCT_COLUMNS
        | _UPDATE_AUDIT_COLUMNS,
        product_stock=0,
    ),
    _normalized_table_spec(
        "nf_promotions",
        {
            "promotion_id": ID,
            "promotion_src_id": TEXT,
            "promotion_id_nk": TEXT,
            "promotion_type_id": ID,
        }
        | _PROMOTION_COLUMNS
        | _INSERT_AUDIT_COLUMNS,
    ),
    _normalized_table_spec(
        "nf_deliveries",
        {
            "delivery_id": ID,
            "delivery_src_id": TEXT,
            "delivery_id_nk": TEXT,
            "shipping_partner_id": ID,
        }
        | _DELIVERY_COLUMNS
        | _INSERT_AUDIT_COLUMNS,
    ),
    _normalized_table_spec(
        "nf_engagements",
        {"engagement_id": ID}
        | _columns_of_type(TEXT, "engagement_src_id engagement_id_nk")
        | _ENGAGEMENT_COLUMNS
        | _INSERT_AUDIT_COLUMNS,
        website_visits=0,
        customer_support_calls=0,
    ),
    _normalized_table_spec(
        "nf_employees_scd",
        {"employee_id": ID}
        | _columns_of_type(TEXT, "employee_src_id employee_name_nk")
        | _EMPLOYEE_COLUMNS
        | _SCD2_COLUMNS
        | _UPDATE_AUDIT_COLUMNS,
        end_dt=OPEN_END_TIMESTAMP,
    ),
    TableSpec(
        "nf_transactions",
        _SALE_LINE_COLUMNS
        | _columns_of_type(
            ID,
            "customer_id product_id promotion_id delivery_id engagement_id store_id employee_id city_id",
        )
        | _INSERT_AUDIT_COLUMNS
        | {"month_key": INT},
        partition_column="month_key",
        sort_column="transaction_dt",
    ),
)

DIMENSIONAL_SPECS = (
    _dimension_table_spec(
        "dim_customers", "customer", _CUSTOMER_COLUMNS | _CUSTOMER_ADDRESS_COLUMNS
    ),
    _dimension_table_spec(
        "dim_stores",
        "store",
        _columns_of_type(TEXT, "store_name store_location") | _STORE_ADDRESS_COLUMNS,
    ),
    _dimension_table_spec(
        "dim_products", "product", {"product_category": TEXT} | _PRODUCT_COLUMNS
    ),
    _dimension_table_spec(
        "dim_promotions", "promotion", {"promotion_type": TEXT} | _PROMOTION_COLUMNS
    ),
    _dimension_table_spec(
        "dim_deliveries", "delivery", _DELIVERY_COLUMNS | {"shipping_partner": TEXT}
    ),
    _dimension_table_spec("dim_engagements", "engagement", _ENGAGEMENT_COLUMNS),
    _member_table_spec(
        "dim_employees_scd",
        {"employee_surr_id": ID}
        | _columns_of_type(TEXT, "employee_src_id employee_name")
        | _EMPLOYEE_COLUMNS
        | _SCD2_COLUMNS
        | _UPDATE_AUDIT_COLUMNS,
        end_dt=OPEN_END_TIMESTAMP,
    ),
    _member_table_spec(
        "dim_dates",
        {"date_surr_id": ID, "full_date": DATE}
        | _columns_of_type(
            INT, "day_of_month month_of_year year_of_date quarter_of_year week_of_year"
        )
        | _columns_of_type(TEXT, "day_name month_name")
        | _columns_of_type(
            FLAG,
            "is_weekend is_month_start is_month_end is_quarter_start is_quarter_end",
        )
        | _columns_of_type(FLAG, "is_year_start is_year_end")
        | {"fiscal_year": INT, "fiscal_quarter": INT, "season": TEXT}
        | {"insert_dt": TIME},
        day_of_month=1,
        month_of_year=1,
        year_of_date=1900,
        quarter_of_year=1,
        week_of_year=1,
        day_name="Unknown",
        month_name="Unknown",
    ),
    TableSpec(
        FACT_TABLE,
        {"row_sig": TEXT, "transaction_src_id": TEXT, "transaction_dt": TIME}
        | {"transaction_date": DATE, "transaction_date_sk": ID}
        | _SALE_COLUMNS
        | _columns_of_type(
            ID, "customer_surr_id product_surr_id promotion_surr_id delivery_surr_id"
        )
        | _columns_of_type(ID, "engagement_surr_id store_surr_id employee_surr_id")
        | _UPDATE_AUDIT_COLUMNS
        | {"month_key": INT},
        partition_column="month_key",
        sort_column="transaction_dt",
    ),
)

_RUN_STATUS_COLUMNS = {
    "status": TEXT,
    "start_ts": TIME,
    "end_ts": TIME,
    "error_message": TEXT,
}

AUDIT_SPECS = (
    TableSpec(
        "etl_batch_run",
        {"batch_id": ID}
        | _columns_of_type(TEXT, "job_name trigger_type source_system initiated_by")
        | _RUN_STATUS_COLUMNS
        | {"file_count": INT, "total_rows_read": ID, "total_rows_loaded": ID},
    ),
    TableSpec(
        "etl_step_run",
        {
            "step_run_id": ID,
            "batch_id": ID,
            "step_name": TEXT,
            "step_order": INT,
            "target_object": TEXT,
        }
        | _RUN_STATUS_COLUMNS
        | _columns_of_type(ID, "rows_inserted rows_updated rows_deleted rows_rejected"),
    ),
    TableSpec(
        "etl_file_registry",
        {"file_id": ID}
        | _columns_of_type(TEXT, "source_system file_name file_path")
        | {
            "file_period": DATE,
            "file_hash": TEXT,
            "status": TEXT,
            "arrival_ts": TIME,
            "processed_ts": TIME,
        }
        | _columns_of_type(ID, "batch_id rows_read rows_loaded")
        | {"error_message": TEXT, "update_dt": TIME},
        id_column="file_id",
    ),
    TableSpec(
        "etl_log",
        {"log_id": ID, "log_ts": TIME}
        | _columns_of_type(
            TEXT,
            "log_schema_name procedure_name table_name status log_type log_message error_detail",
        )
        | _columns_of_type(
            INT, "rows_affected inserted_rows updated_rows deleted_rows closed_rows"
        )
        | {"batch_id": ID},
    ),
)

INPUT_SPECS = (
    TableSpec("extract_lines", _EXTRACT_LINE_COLUMNS),
    TableSpec(
        "employee_feed",
        _columns_of_type(TEXT, "employee_src_id employee_name")
        | _EMPLOYEE_COLUMNS
        | {"transaction_dt": TIME},
    ),
    TableSpec(
        "app_sessions",
        {"session_id": ID}
        | _columns_of_type(
            TEXT,
            "role_name current_employee_src_id current_customer_id_nk allowed_employee_positions",
        ),
    ),
)

DERIVED_SPECS = (
    TableSpec("suppressed_keys", _columns_of_type(TEXT, "entity business_key")),
    TableSpec("latest_observations", _OBSERVATION_COLUMNS),
    TableSpec("employee_observations", _OBSERVATION_COLUMNS),
    TableSpec(
        "employee_history",
        {"employee_src_id": TEXT}
        | _SCD2_COLUMNS
        | {"version_no": INT, "employee_position": TEXT, "employee_salary": MONEY},
    ),
    TableSpec(
        "counted_sales",
        {
            "row_sig": TEXT,
            "transaction_dt": TIME,
            "source_system": TEXT,
            "quantity": INT,
            "total_sales": MONEY,
        }
        | {"month_key": INT},
        partition_column="month_key",
    ),
    TableSpec(
        "daily_sales",
        {
            "transaction_date": DATE,
            "source_system": TEXT,
            "line_count": ID,
            "quantity": ID,
            "total_sales": TOTAL,
        },
    ),
)

TABLES = {
    spec.name: spec
    for spec in (
        *LANDING_SPECS,
        *MAPPING_SPECS,
        *NORMALIZED_SPECS,
        *DIMENSIONAL_SPECS,
        *AUDIT_SPECS,
        *INPUT_SPECS,
        *DERIVED_SPECS,
    )
}
MEMBER_TABLES = tuple(spec for spec in TABLES.values() if spec.unknown_member)
