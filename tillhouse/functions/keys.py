"""Business keys and the row signature used to deduplicate sale lines.

Source channels reuse and reissue their IDs, so each entity is identified by a composite key of its
descriptive attributes. All expressions in this module expect cleaned columns.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import is_known
from tillhouse.model.channels import Channel
from tillhouse.model.markers import UNKNOWN_DATE, UNKNOWN_TEXT, UNKNOWN_TIMESTAMP

# Business key columns for each entity, in key order.
KEY_PARTS = {
    "customer": (
        "gender",
        "marital_status",
        "birth_of_dt",
        "membership_dt",
        "customer_zip_code",
        "customer_city",
        "customer_state",
    ),
    "product": (
        "product_name",
        "product_category",
        "product_brand",
        "product_material",
    ),
    "promotion": ("promotion_type", "promotion_id"),
    "delivery": ("delivery_type", "shipping_partner"),
    "engagement": ("engagement_id",),
    "store": ("store_location", "store_city", "store_state"),
}
UNKNOWN_EMPLOYEE_KEY = f"{UNKNOWN_TEXT}-{UNKNOWN_DATE}"


def _cast_to_string(name: str, default: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(default))


@cache
def composite_key(*names: str) -> Column:
    """Concatenate the given columns with '-', replacing nulls with 'n.a.'."""
    return F.concat_ws("-", *(_cast_to_string(name, UNKNOWN_TEXT) for name in names))


def business_key(entity: str) -> Column:
    return composite_key(*KEY_PARTS[entity])


def unknown_entity_key(entity: str) -> str:
    """Return the business key of an entity whose key columns are all unknown."""
    return "-".join([UNKNOWN_TEXT] * len(KEY_PARTS[entity]))


def employee_key() -> Column:
    return F.concat_ws(
        "-", "employee_name", _cast_to_string("employee_hire_date", UNKNOWN_DATE)
    )


def city_key(entity: str) -> Column:
    """Build the city key for a 'customer' or a 'store'."""
    return composite_key(f"{entity}_city", f"{entity}_state")


def has_location(entity: str) -> Column:
    """Check whether a 'customer' or a 'store' has the city and state required by the address hierarchy."""
    return is_known(f"{entity}_city", f"{entity}_state")


def address_key(entity: str) -> Column:
    return composite_key(f"{entity}_city", f"{entity}_state", f"{entity}_zip_code")


def sale_foreign_keys(
    has_column: Callable[[str], bool] = lambda name: True,
) -> dict[str, Column]:
    """Build a sale's composite foreign keys, using ``has_column`` to check which columns are available."""

    def key_or_unknown(name: str, key: Column) -> Column:
        return (
            F.when(is_known(name), key).otherwise(UNKNOWN_TEXT)
            if has_column(name)
            else F.lit(UNKNOWN_TEXT)
        )

    customer_city = city_key("customer")
    return {
        **{
            f"{entity}_src_id": business_key(entity)
            for entity in ("customer", "product", "promotion", "delivery")
        },
        "store_src_id": key_or_unknown("store_location", business_key("store")),
        "employee_src_id": key_or_unknown("employee_name", employee_key()),
        "city_src_id": (
            F.when(has_location("store"), city_key("store")).otherwise(customer_city)
            if has_column("store_city")
            else customer_city
        ),
    }


def is_sale() -> Column:
    """Check whether a row has the transaction ID and timestamp required to count as a sale."""
    return is_known("transaction_id") & F.col("transaction_dt").isNotNull()


def row_signature(channel: Channel) -> Column:
    """Hash a sale line's identifying columns. Measures are excluded, so a resend with other amounts is a duplicate."""
    return F.md5(
        F.concat_ws(
            "|",
            F.lit(channel.source_system),
            F.lit(channel.source_table),
            "transaction_id",
            _cast_to_string("transaction_dt", UNKNOWN_TIMESTAMP),
            "customer_id",
            "product_id",
            "promotion_id",
            "delivery_id",
            "engagement_id" if channel.has("engagement_id") else "employee_name",
            _cast_to_string("promotion_start_dt", UNKNOWN_TIMESTAMP),
            _cast_to_string("promotion_end_dt", UNKNOWN_TIMESTAMP),
        )
    )
