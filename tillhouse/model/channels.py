"""Extract schemas and column parsing rules for the two sales channels."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

BULK = "BULK"
INCREMENTAL = "INCREMENTAL"


class ParseRule(Enum):
    """Rules for parsing raw extract text into typed values."""

    LOWER_CASE = "lower case"
    KEEP_CASE = "keep case"
    LABEL = "label"
    DATE = "date"
    TIME = "time"
    COUNT = "count"
    SIGNED_COUNT = "signed count"
    AMOUNT = "amount"


_DATA_TYPES = {
    ParseRule.DATE: "date",
    ParseRule.TIME: "timestamp",
    ParseRule.COUNT: "int",
    ParseRule.SIGNED_COUNT: "int",
    ParseRule.AMOUNT: "decimal(10,2)",
}


@dataclass(frozen=True)
class SourceColumn:
    raw_name: str
    name: str
    reading: ParseRule

    @property
    def data_type(self) -> str:
        return _DATA_TYPES.get(self.reading, "string")


@dataclass(frozen=True)
class Channel:
    name: str
    source_system: str
    source_table: str
    file_suffix: str
    columns: tuple[SourceColumn, ...]

    @property
    def raw_names(self) -> list[str]:
        return [column.raw_name for column in self.columns]

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def clean_table(self) -> str:
        return f"{self.name}_clean"

    @property
    def malformed_table(self) -> str:
        return f"{self.name}_malformed"

    def has(self, *names: str) -> bool:
        """Return whether the channel's clean schema contains all of the given columns."""
        return set(names) <= {column.name for column in self.columns}


# Extract fields, in file order.
_COMMON_FIELDS = """
    customer_id gender marital_status transaction_id transaction_date product_id product_category
    quantity unit_price discount_applied day_of_week week_of_year month_of_year product_name
    product_brand product_stock product_material promotion_id promotion_type promotion_start_date
    promotion_end_date customer_zip_code customer_city customer_state
""".split()
_OFFLINE_FIELDS = """
    store_zip_code store_city store_state date_of_birth payment_method delivery_id delivery_type
    delivery_status shipping_partner employee_salary membership_date store_location
    last_purchase_date total_sales product_manufacture_date product_expiry_date promotion_channel
    employee_name employee_position employee_hire_date
""".split()
_ONLINE_FIELDS = """
    customer_support_calls date_of_birth payment_method delivery_id delivery_type delivery_status
    shipping_partner membership_date website_address order_channel customer_support_method
    issue_status product_manufacture_date product_expiry_date total_sales promotion_channel
    last_purchase_date app_usage website_visits social_media_engagement engagement_id
""".split()

# Fields not listed here default to ParseRule.LABEL.
_FIELDS_BY_PARSE_RULE = {
    ParseRule.LOWER_CASE: "customer_id transaction_id product_id promotion_id delivery_id engagement_id gender",
    ParseRule.KEEP_CASE: "customer_zip_code store_zip_code",
    ParseRule.DATE: "date_of_birth membership_date employee_hire_date",
    ParseRule.TIME: "transaction_date last_purchase_date product_manufacture_date product_expiry_date "
    "promotion_start_date promotion_end_date",
    ParseRule.COUNT: "week_of_year month_of_year product_stock website_visits customer_support_calls",
    ParseRule.SIGNED_COUNT: "quantity",
    ParseRule.AMOUNT: "unit_price discount_applied total_sales employee_salary",
}
_COLUMN_NAME_OVERRIDES = {
    "date_of_birth": "birth_of_dt",
    "employee_hire_date": "employee_hire_date",
}


def _build_source_columns(
    fields: list[str], keep_case: tuple[str, ...] = ()
) -> tuple[SourceColumn, ...]:
    parse_rules = {
        field: rule
        for rule, names in _FIELDS_BY_PARSE_RULE.items()
        for field in names.split()
    }
    parse_rules.update(dict.fromkeys(keep_case, ParseRule.KEEP_CASE))
    return tuple(
        SourceColumn(
            raw_name=field,
            name=_COLUMN_NAME_OVERRIDES.get(field, field.replace("_date", "_dt")),
            reading=parse_rules.get(field, ParseRule.LABEL),
        )
        for field in fields
    )


OFFLINE = Channel(
    name="offline",
    source_system="sl_offline_retail",
    source_table="src_offline_retail",
    file_suffix="_off.csv",
    columns=_build_source_columns(
        _COMMON_FIELDS + _OFFLINE_FIELDS,
        keep_case=("product_id", "promotion_id", "delivery_id"),
    ),
)
ONLINE = Channel(
    name="online",
    source_system="sl_online_retail",
    source_table="src_online_retail",
    file_suffix="_on.csv",
    columns=_build_source_columns(_COMMON_FIELDS + _ONLINE_FIELDS),
)
CHANNELS = (OFFLINE, ONLINE)

FEED_SOURCE_TABLE = "src_offline_retail_employee_inc"
MEASURES = ("quantity", "unit_price", "discount_applied", "total_sales")
