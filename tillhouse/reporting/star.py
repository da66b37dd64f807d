"""Star schema interface for reports: sale lines with their dimension attributes.

``WarehouseStarSchema`` reads a loaded warehouse. ``LandedStarSchema`` derives the result of a single
load directly from landed rows, so that a delivery can be previewed before it is loaded.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import keys
from tillhouse.functions.calendar import timestamp_literal, month_key
from tillhouse.functions.cleaning import is_known, coalesce_unknown
from tillhouse.functions.measures import or_zero
from tillhouse.model.channels import MEASURES
from tillhouse.model.markers import UNKNOWN_TEXT
from tillhouse.model.tables import FACT_TABLE, TABLES
from tillhouse.operators.dedup import deduplicate_by_max
from tillhouse.operators.frames import explode_records
from tillhouse.operators.joins import (
    JoinSpec,
    join_all,
    skew_safe_join,
    materialize_if_large,
)
from tillhouse.plans.dimensions import DIMENSION_BY_ENTITY, with_address_hierarchy
from tillhouse.plans.landing import Landing, deduplicate_by_arrival
from tillhouse.plans.normalized import CUSTOMER_PRECEDENCE
from tillhouse.sources.warehouse import Warehouse

_PROFILE_COLUMNS = (
    "customer_src_id",
    "customer_id_nk",
    "last_purchase_dt",
    "address_src_id",
    "city_src_id",
    "state_name",
)


def _is_on_or_after(start_date: date) -> Column:
    return F.col("transaction_dt") >= timestamp_literal(start_date)


def _get_recent_sales_window(sales: DataFrame, days: int) -> tuple[date | None, int]:
    """Return the earliest of the latest ``days`` dates with sales, and the number of dates found."""
    latest_dates = (
        sales.select(F.to_date("transaction_dt").alias("day"))
        .distinct()
        .orderBy(F.desc("day"))
        .limit(days)
    )
    return latest_dates.agg(F.min("day"), F.count("*")).first()


class StarSchema(Protocol):
    def sales(self, *columns: str, since: date | None = None) -> DataFrame:
        """Return one row per sale line, limited to sales on or after ``since`` if given.

        Every implementation provides ``row_sig``, ``source_system``, ``transaction_id``, ``transaction_dt``,
        the measures, ``product_category`` and the business keys ``customer_key``, ``product_key`` and
        ``store_key``. Attributes of an unknown member are 'n.a.'.
        """

    def first_of_latest_days(self, days: int) -> date | None:
        """Return the earliest of the latest ``days`` dates with sales, or the first sale date if there are fewer."""

    def customer_profiles(self) -> DataFrame:
        """Return one row per customer, with natural key, last purchase date and address, city and state keys."""


@dataclass(frozen=True)
class WarehouseStarSchema:
    """Star schema backed by warehouse fact and dimension tables. :meth:`sales` accepts any of their columns."""

    warehouse: Warehouse

    def sales(self, *columns: str, since: date | None = None) -> DataFrame:
        aliases = {
            "transaction_id": F.col("transaction_src_id"),
            "date_surr_id": F.col("transaction_date_sk"),
        }
        fact = self.warehouse[FACT_TABLE].read().withColumns(aliases)
        if since:
            fact = fact.filter(
                (F.col("month_key") >= month_key(timestamp_literal(since)))
                & _is_on_or_after(since)
            )
        attributes = set(columns) - set(fact.columns)
        lookups = []
        for spec in (
            TABLES[name] for name in ("dim_dates", *DIMENSION_BY_ENTITY.values())
        ):
            if dimension_columns := [
                name for name in spec.columns if name in attributes
            ]:
                dimension = (
                    self.warehouse.table(spec)
                    .read()
                    .select(spec.id_column, *dimension_columns)
                )
                lookups.append(JoinSpec(dimension, [spec.id_column]))
        required_columns = {*columns, *(lookup.on[0] for lookup in lookups)}
        return join_all(
            fact.select(*(name for name in fact.columns if name in required_columns)),
            lookups,
        ).select(*columns)

    def first_of_latest_days(self, days: int) -> date | None:
        fact = self.warehouse[FACT_TABLE].pinned()
        lookback_months = days // 28 + 2
        while True:
            start_date, days_found = _get_recent_sales_window(
                fact.read(partitions=fact.state.partitions[-lookback_months:]), days
            )
            if days_found == days or lookback_months >= len(fact.state.partitions):
                return start_date
            lookback_months *= 4

    def customer_profiles(self) -> DataFrame:
        customers = self.warehouse["nf_customers"].members()
        return (
            with_address_hierarchy(self.warehouse, customers)
            .select(*_PROFILE_COLUMNS)
            .fillna(UNKNOWN_TEXT)
        )


@dataclass(frozen=True)
class LandedStarSchema:
    """Star schema view over landed rows, equivalent to loading them into an empty warehouse in one run."""

    landing: Landing

    def sales(self, *columns: str, since: date | None = None) -> DataFrame:
        source_columns = {name: name.replace("_key", "_src_id") for name in columns}
        entity_by_column = {
            name: name.partition("_")[0]
            for name in columns
            if name.startswith(("customer_", "product_"))
        }
        entities = sorted(set(entity_by_column.values()))
        filtered_landing = (
            self.landing.transform(lambda df: df.filter(_is_on_or_after(since)))
            if since
            else self.landing
        )
        df = filtered_landing.sale_rows(
            *dict.fromkeys(
                [*source_columns.values(), *(f"{entity}_src_id" for entity in entities)]
            )
        )
        lookups = (
            self._keys_without_member(filtered_landing, entities) if entities else []
        )

        def resolve_column(name: str) -> Column:
            value = F.col(source_columns[name])
            if name in entity_by_column:
                return F.when(
                    F.col(f"has_no_{entity_by_column[name]}"), UNKNOWN_TEXT
                ).otherwise(value)
            return or_zero(value) if name in MEASURES else value

        sale_lines = join_all(deduplicate_by_arrival(df), lookups, keys_like=df)
        return sale_lines.select(
            *(resolve_column(name).alias(name) for name in columns)
        )

    def first_of_latest_days(self, days: int) -> date | None:
        return _get_recent_sales_window(
            self.landing.select("transaction_dt", where=keys.is_sale()), days
        )[0]

    def _keys_without_member(
        self, filtered_landing: Landing, entities: list[str]
    ) -> list[JoinSpec]:
        """Build one lookup per entity that flags business keys with no dimension member.

        A row with an id creates its own member, so only the few rows in ``filtered_landing`` without one
        can have orphan keys. One scan checks those keys against all landed rows, and the remaining
        orphans can usually be broadcast.
        """
        key_records, is_candidate = [], F.lit(False)
        for entity in entities:
            key = keys.business_key(entity)
            creates_member = is_known(f"{entity}_id")
            if entity == "product":
                creates_member &= key != keys.unknown_entity_key(entity)
            key_records.append(
                {"entity": entity, "key": key, "makes_member": creates_member}
            )
            is_candidate |= ~is_known(f"{entity}_id", keys.KEY_PARTS[entity][0])
        join_keys = ["entity", "key"]
        candidates = filtered_landing.select(
            explode_records(key_records), where=is_candidate
        ).filter("NOT makes_member")
        candidates = materialize_if_large(candidates.distinct())
        matched_keys = skew_safe_join(
            self.landing.select(explode_records(key_records)).filter("makes_member"),
            candidates,
            join_keys,
            "left_semi",
        )
        orphan_keys = materialize_if_large(
            candidates.join(matched_keys.distinct(), join_keys, "left_anti")
        )

        def build_lookup(entity: str) -> JoinSpec:
            entity_orphans = orphan_keys.filter(F.col("entity") == entity).select(
                "key", F.lit(True)
            )
            return JoinSpec(
                entity_orphans.toDF(f"{entity}_src_id", f"has_no_{entity}"),
                [f"{entity}_src_id"],
            )

        return [build_lookup(entity) for entity in entities]

    def customer_profiles(self) -> DataFrame:
        location_columns = {
            "address_src_id": keys.address_key("customer"),
            "city_src_id": keys.city_key("customer"),
            "state_name": F.col("customer_state"),
        }
        customer_rows = self.landing.select(
            "customer_src_id",
            *CUSTOMER_PRECEDENCE,
            *(
                coalesce_unknown(F.when(keys.has_location("customer"), value)).alias(
                    name
                )
                for name, value in location_columns.items()
            ),
            where=is_known("customer_id"),
        )
        return deduplicate_by_max(
            customer_rows, ["customer_src_id"], CUSTOMER_PRECEDENCE
        ).select(*_PROFILE_COLUMNS)
