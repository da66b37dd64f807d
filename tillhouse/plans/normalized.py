"""Normalized layer: one member per business key, linked to its parents by surrogate ids."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import keys
from tillhouse.functions.cleaning import is_known
from tillhouse.functions.measures import or_zero
from tillhouse.model.changes import RowCounts
from tillhouse.model.channels import FEED_SOURCE_TABLE, MEASURES, OFFLINE, ONLINE
from tillhouse.model.markers import UNKNOWN_MEMBER_ID
from tillhouse.model.tables import SALE_KEY_PARTS
from tillhouse.operators.dedup import (
    deduplicate_by_max,
    deduplicate_by_min,
    min_id_per_key,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.history import build_scd2_versions
from tillhouse.operators.joins import (
    JoinSpec,
    can_broadcast,
    join_all,
    skew_safe_join,
    materialize_if_large,
    exclude_existing,
    exclude_existing_wide,
)
from tillhouse.operators.layout import ROW_POSITION_COLUMNS, PositionedRows
from tillhouse.operators.numbering import with_surrogate_ids
from tillhouse.plans.steps import Step, StepRun, step
from tillhouse.sources.folders import materialize
from tillhouse.sources.warehouse import Table

NF_TABLE_BY_ENTITY = {
    "state": "nf_states",
    "city": "nf_cities",
    "address": "nf_addresses",
    "product_category": "nf_product_categories",
    "promotion_type": "nf_promotion_types",
    "shipping_partner": "nf_shipping_partners",
    "customer": "nf_customers",
    "store": "nf_stores",
    "product": "nf_products",
    "promotion": "nf_promotions",
    "delivery": "nf_deliveries",
    "engagement": "nf_engagements",
    "employee": "nf_employees_scd",
}
PARENT_BY_ENTITY = {
    "city": "state",
    "address": "city",
    "customer": "address",
    "store": "address",
    "product": "product_category",
    "promotion": "promotion_type",
    "delivery": "shipping_partner",
}

# Entities referenced by a sale line. Each lookup replaces a long business key with an id, so the tables
# most likely to be broadcast come first and the rows are narrow by the time they are shuffled.
SALE_PARENTS = (
    "delivery",
    "city",
    "store",
    "promotion",
    "employee",
    "product",
    "customer",
    "engagement",
)
_EXCLUSIVE_CHANNEL_BY_ENTITY = {
    "engagement": ONLINE,
    "store": OFFLINE,
    "employee": OFFLINE,
}

# Deduplication keeps the record that sorts highest by these columns for each key.
CUSTOMER_PRECEDENCE = ("last_purchase_dt", "customer_id_nk")
PRODUCT_PRECEDENCE = (
    "product_manufacture_dt",
    "product_expiry_dt",
    "product_stock",
    "product_id_nk",
)
PROMOTION_PRECEDENCE = (
    "promotion_start_dt",
    "promotion_end_dt",
    "promotion_type",
    "promotion_channel",
)
ENGAGEMENT_PRECEDENCE = (
    "website_visits",
    "customer_support_calls",
    "website_address",
    "order_channel",
    "customer_support_method",
    "issue_status",
    "app_usage",
    "social_media_engagement",
)
OBSERVATION_PRECEDENCE = (
    "observed_ts",
    "employee_salary",
    "source_table",
    "employee_position",
)

CUSTOMER_ATTRIBUTES = (
    *CUSTOMER_PRECEDENCE,
    "gender",
    "marital_status",
    "birth_of_dt",
    "membership_dt",
)
SCD2_TRACKED_COLUMNS = ("employee_position", "employee_salary")


def channel_has_entity(entity: str) -> Column:
    """Check whether a sale's channel has the entity. Offline lacks engagements; online lacks stores and employees."""
    return (
        F.col("source_system") == _EXCLUSIVE_CHANNEL_BY_ENTITY[entity].source_system
        if entity in _EXCLUSIVE_CHANNEL_BY_ENTITY
        else F.lit(True)
    )


def active_versions(history_df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the latest active version per key. Only adopted tables can have more than one."""
    active_df = history_df.filter("is_active").select(key, "start_dt", *columns)
    return deduplicate_by_max(active_df, [key], ["start_dt"]).drop("start_dt")


def build_id_lookup(table: Table, key: str) -> DataFrame:
    """Map each key to its smallest surrogate id. Only adopted tables can have more than one."""
    if table.is_adopted:
        return materialize_if_large(
            min_id_per_key(table.read(), key, table.spec.id_column)
        )
    return table.members().select(key, table.spec.id_column)


def with_parent_ids(
    run: StepRun, rows: DataFrame, *parents: str, keys_like: DataFrame | None = None
) -> DataFrame:
    """Replace each ``<parent>_src_id`` with ``<parent>_id``, using -1 for unmatched keys."""
    return _replace_keys_with_ids(
        join_all(
            rows, [_build_parent_lookup(run, parent) for parent in parents], keys_like
        ),
        parents,
    )


def _build_parent_lookup(run: StepRun, parent: str) -> JoinSpec:
    key = f"{parent}_src_id"
    table = run.warehouse[NF_TABLE_BY_ENTITY[parent]]
    lookup_df = (
        active_versions(table.members(), key, "employee_id")
        if parent == "employee"
        else build_id_lookup(table, key)
    )
    return JoinSpec(lookup_df.filter(is_known(key)), [key])


def _replace_keys_with_ids(rows: DataFrame, parents: Sequence[str]) -> DataFrame:
    id_columns = {
        f"{parent}_id": F.coalesce(f"{parent}_id", F.lit(UNKNOWN_MEMBER_ID))
        for parent in parents
    }
    return rows.withColumns(id_columns).drop(
        *(f"{parent}_src_id" for parent in parents)
    )


def address_key_or_null(owner: str) -> Column:
    """Return the address key for a 'customer' or 'store', or null if the city or state is unknown."""
    return F.when(keys.has_location(owner), keys.address_key(owner)).alias(
        "address_src_id"
    )


def _read_new_addresses(run: StepRun) -> DataFrame:
    return union_all(
        run.unseen(f"mapping_{owner}s").select(
            F.col(f"{owner}_state").alias("state_src_id"),
            F.col(f"{owner}_city").alias("city_name"),
            keys.city_key(owner).alias("city_src_id"),
            F.col(f"{owner}_zip_code").alias("zip_code"),
            address_key_or_null(owner),
        )
        for owner in ("customer", "store")
    )


def _insert_lookup_values(run: StepRun, entity: str, values_df: DataFrame) -> RowCounts:
    """Insert the distinct known values of a single-column DataFrame into a name-only lookup table."""
    key = f"{entity}_src_id"
    batch_df = values_df.toDF(key).filter(is_known(key)).distinct()
    return run.add_members(batch_df.withColumn(f"{entity}_name", F.col(key)), key)


def _make_lookup_step(entity: str, mapping_table: str) -> Step:
    @step(NF_TABLE_BY_ENTITY[entity], mapping_table)
    def load_lookup(run: StepRun) -> RowCounts:
        return _insert_lookup_values(
            run, entity, run.unseen(mapping_table).select(entity)
        )

    return load_lookup


@step("nf_states", "mapping_customers", "mapping_stores")
def states(run: StepRun) -> RowCounts:
    """Insert new states from customer and store addresses, skipping unknown values."""
    return _insert_lookup_values(
        run, "state", _read_new_addresses(run).select("state_src_id")
    )


@step("nf_cities", "mapping_customers", "mapping_stores", lookups=["nf_states"])
def cities(run: StepRun) -> RowCounts:
    """Insert new cities with a known state. On a key collision, keep the name that sorts first."""
    locations_df = (
        _read_new_addresses(run)
        .dropna(subset="address_src_id")
        .select("city_src_id", "city_name", "state_src_id")
    )
    batch_df = deduplicate_by_min(locations_df, ["city_src_id"], ["city_name"])
    return run.add_members(
        with_parent_ids(run, batch_df, "state", keys_like=locations_df), "city_src_id"
    )


@step("nf_addresses", "mapping_customers", "mapping_stores", lookups=["nf_cities"])
def addresses(run: StepRun) -> RowCounts:
    """Insert one address per city and zip code. The zip code may be unknown."""
    locations_df = (
        _read_new_addresses(run)
        .dropna(subset="address_src_id")
        .select("address_src_id", "zip_code", "city_src_id")
    )
    batch_df = deduplicate_by_min(locations_df, ["address_src_id"], ["zip_code"])
    return run.add_members(
        with_parent_ids(run, batch_df, "city", keys_like=locations_df), "address_src_id"
    )


def _get_upsert_candidates(
    run: StepRun, entity: str, precedence: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    """Return the upsert candidates and the columns on which they must outrank the existing row.

    An existing row already outranks all earlier records, so only new records need comparing. Adopted rows
    were never ranked and are always overwritten, so adopted tables use all records of each affected key.
    """
    mapping_table = f"mapping_{entity}s"
    key = f"{entity}_src_id"
    if not run.target.is_adopted:
        return run.unseen(mapping_table), precedence
    return (
        skew_safe_join(
            run.members(mapping_table),
            run.unseen(mapping_table).select(key).distinct(),
            [key],
            "left_semi",
        ),
        (),
    )


@step("nf_customers", "mapping_customers", lookups=["nf_addresses"])
def customers(run: StepRun) -> RowCounts:
    """Upsert customers (SCD Type 1), keeping the record with the latest purchase for each key."""
    source_df, precedence = _get_upsert_candidates(run, "customer", CUSTOMER_PRECEDENCE)
    candidates_df = source_df.select(
        "customer_src_id", *CUSTOMER_ATTRIBUTES, address_key_or_null("customer")
    )
    deduped_df = deduplicate_by_max(
        candidates_df, ["customer_src_id"], CUSTOMER_PRECEDENCE
    )
    batch_df = with_parent_ids(run, deduped_df, "address", keys_like=candidates_df)
    return run.overwrite_members(batch_df, "customer_src_id", precedence=precedence)


@step("nf_stores", "mapping_stores", lookups=["nf_addresses"])
def load_stores(run: StepRun) -> RowCounts:
    """Insert new stores, keeping the highest address key for each. Existing stores are never updated."""
    candidates_df = run.unseen("mapping_stores").select(
        "store_src_id", "store_name", "store_location_nk", address_key_or_null("store")
    )
    deduped_df = deduplicate_by_max(candidates_df, ["store_src_id"], ["address_src_id"])
    return run.add_members(
        with_parent_ids(run, deduped_df, "address", keys_like=candidates_df),
        "store_src_id",
    )


def _read_new_mapping_rows(run: StepRun, mapping_table: str) -> DataFrame:
    return run.unseen(mapping_table).drop("source_system", "source_table", "insert_dt")


@step("nf_products", "mapping_products", lookups=["nf_product_categories"])
def load_products(run: StepRun) -> RowCounts:
    """Upsert products (SCD Type 1), keeping the most recently manufactured lot for each key."""
    source_df, precedence = _get_upsert_candidates(run, "product", PRODUCT_PRECEDENCE)
    candidates_df = (
        source_df.drop("source_system", "source_table", "insert_dt")
        .filter(F.col("product_src_id") != keys.unknown_entity_key("product"))
        .withColumnRenamed("product_category", "product_category_src_id")
    )
    deduped_df = deduplicate_by_max(
        candidates_df, ["product_src_id"], PRODUCT_PRECEDENCE
    )
    batch_df = with_parent_ids(
        run, deduped_df, "product_category", keys_like=candidates_df
    )
    return run.overwrite_members(batch_df, "product_src_id", precedence=precedence)


@step("nf_promotions", "mapping_promotions", lookups=["nf_promotion_types"])
def load_promotions(run: StepRun) -> RowCounts:
    """Insert new promotions, keeping the latest period in the load where each key first appears."""
    deduped_df = deduplicate_by_max(
        _read_new_mapping_rows(run, "mapping_promotions"),
        ["promotion_src_id"],
        PROMOTION_PRECEDENCE,
    )
    deduped_df = deduped_df.withColumnRenamed("promotion_type", "promotion_type_src_id")
    return run.add_members(
        with_parent_ids(run, deduped_df, "promotion_type"), "promotion_src_id"
    )


@step("nf_deliveries", "mapping_deliveries", lookups=["nf_shipping_partners"])
def load_deliveries(run: StepRun) -> RowCounts:
    """Insert one row per delivery type and partner. The choice of status is arbitrary but deterministic."""
    candidates_df = _read_new_mapping_rows(run, "mapping_deliveries").filter(
        F.col("delivery_src_id") != keys.unknown_entity_key("delivery")
    )
    deduped_df = deduplicate_by_min(
        candidates_df,
        ["delivery_src_id"],
        ["delivery_status", "delivery_type", "shipping_partner"],
    ).withColumnRenamed("shipping_partner", "shipping_partner_src_id")
    return run.add_members(
        with_parent_ids(run, deduped_df, "shipping_partner"), "delivery_src_id"
    )


@step("nf_engagements", "mapping_engagements")
def load_engagements(run: StepRun) -> RowCounts:
    """Insert new engagements, keeping the record with the most website visits for each id."""
    deduped_df = deduplicate_by_max(
        _read_new_mapping_rows(run, "mapping_engagements"),
        ["engagement_id_nk"],
        ENGAGEMENT_PRECEDENCE,
    )
    return run.add_members(
        deduped_df.withColumn("engagement_src_id", F.col("engagement_id_nk")),
        "engagement_src_id",
    )


def latest_observations(observations_df: DataFrame) -> DataFrame:
    """Return the latest observation per employee, breaking ties by highest salary."""
    return deduplicate_by_max(
        observations_df, ["employee_src_id"], OBSERVATION_PRECEDENCE
    )


@step("nf_employees_scd", "mapping_employees", rereads_for="sellers_as_of")
def load_employees(run: StepRun) -> RowCounts:
    """Add at most one SCD Type 2 version per employee per load, based on the latest observation to date.

    The latest observations are kept in a separate table, so earlier ones are never reread.
    """
    if run.rules.sellers_as_of:
        return _replay_versions(run)
    latest_table = run.warehouse["latest_observations"].pinned()
    new_df, consumed = latest_table.unseen_in(run.warehouse["mapping_employees"])
    new_df = new_df.filter(
        F.col("employee_src_id") != keys.UNKNOWN_EMPLOYEE_KEY
    ).select(*latest_table.spec.columns)
    latest_table.replace(
        latest_observations(union_all([latest_table.read(), new_df])), consumed=consumed
    )
    return run.version_members(
        latest_table.read().drop("insert_dt"),
        "employee_src_id",
        tracked=SCD2_TRACKED_COLUMNS,
    )


def _replay_versions(run: StepRun) -> RowCounts:
    """Rebuild the history of employees with new observations, with one version per observed change.

    Observations are read from the earliest month with new data; existing versions cover earlier months.
    A version invalidated by late-arriving data is kept with a zero-length validity period to avoid orphaned facts.
    """
    key = ["employee_src_id"]
    version_key = ["employee_src_id", "start_dt"]
    passthrough_columns = ["employee_name_nk", "employee_hire_date"]
    mapping_table = run.warehouse["mapping_employees"]
    new_df = run.unseen("mapping_employees")
    affected_df = materialize(
        new_df.groupBy(key).agg(F.min("month_key").alias("month_key"))
    )
    start_month = affected_df.agg(F.min("month_key")).first()[0] or 0
    is_identified = is_known("employee_name_nk") | (
        F.col("source_table") == FEED_SOURCE_TABLE
    )
    observations_df = mapping_table.read().filter(
        (F.col("month_key") >= start_month) & F.col("is_dated") & is_identified
    )

    existing_df = skew_safe_join(run.target.members(), affected_df, key, "left_semi")
    baseline_df = existing_df.filter("start_dt < end_dt").withColumnRenamed(
        "start_dt", "observed_ts"
    )
    combined_df = union_all(
        [skew_safe_join(observations_df, affected_df, key, "left_semi"), baseline_df]
    )
    precedence = ["is_dated", *OBSERVATION_PRECEDENCE[1:]]
    deduped_df = deduplicate_by_max(
        combined_df.select(*key, "observed_ts", *precedence, *passthrough_columns),
        [*key, "observed_ts"],
        precedence,
    )
    versions_df = materialize(
        build_scd2_versions(
            deduped_df, key, SCD2_TRACKED_COLUMNS, passthrough_columns
        ).drop("version_no")
    )

    existing_ids_df = existing_df.groupBy(key).agg(
        F.max_by("employee_id", F.struct("start_dt", "employee_id")).alias(
            "employee_id"
        )
    )
    new_ids_df = with_surrogate_ids(
        exclude_existing(affected_df.select(key), existing_ids_df, key),
        key,
        "employee_id",
        run.target.state.max_id,
    )
    valid_df = skew_safe_join(
        versions_df, materialize_if_large(union_all([existing_ids_df, new_ids_df])), key
    )
    invalidated_df = exclude_existing(
        existing_df, versions_df, version_key
    ).withColumns({"end_dt": F.col("start_dt"), "is_active": F.lit(False)})
    return run.overwrite_members(
        deduplicate_by_max(
            valid_df.unionByName(invalidated_df.select(valid_df.columns)),
            version_key,
            [],
        ),
        *version_key,
    )


def _lookup_ids_by_position(
    lines: DataFrame, parent: str, lookup: JoinSpec
) -> DataFrame:
    """Look up the parent id for each row position. Lines whose channel lacks the entity skip the shuffle."""
    return join_all(
        lines.filter(channel_has_entity(parent)), [replace(lookup, how="inner")]
    ).select(*ROW_POSITION_COLUMNS, f"{parent}_id")


def _with_sale_parents(run: StepRun, mapped_df: DataFrame) -> DataFrame:
    """Return new sale lines with business keys replaced by surrogate ids. Only keys are shuffled for large lookups."""
    lookups = {parent: _build_parent_lookup(run, parent) for parent in SALE_PARENTS}

    def join_lookups(lines: DataFrame, parents: Sequence[str]) -> DataFrame:
        if run.target.is_adopted:
            lines = exclude_existing_wide(lines, run.target.read(), ["row_sig"])
        return _replace_keys_with_ids(
            join_all(lines, [lookups[parent] for parent in parents], mapped_df), parents
        )

    large_parents = [
        parent
        for parent, lookup in lookups.items()
        if not can_broadcast(lookup.members)
    ]
    if not large_parents or can_broadcast(mapped_df) or not mapped_df.inputFiles():
        return join_lookups(mapped_df, SALE_PARENTS)
    positioned = PositionedRows.of(mapped_df, "month_key")
    lines_df = join_lookups(
        positioned.rows,
        [parent for parent in SALE_PARENTS if parent not in large_parents],
    )
    id_dfs = (
        _lookup_ids_by_position(positioned.rows, parent, lookups[parent])
        for parent in large_parents
    )
    return _replace_keys_with_ids(
        positioned.gather(lines_df, id_dfs, "row_sig"), large_parents
    )


@step(
    "nf_transactions",
    "mapping_transactions",
    lookups=[NF_TABLE_BY_ENTITY[parent] for parent in SALE_PARENTS],
)
def transactions(run: StepRun) -> RowCounts:
    """Append new sale lines with surrogate ids. Mapping is deduplicated, so only adopted rows can collide with them."""
    mapped_df = run.unseen("mapping_transactions").withColumnRenamed(
        "engagement_id_nk", "engagement_src_id"
    )
    resolved_df = _with_sale_parents(
        run, mapped_df.drop(*SALE_KEY_PARTS, "batch_id", "file_path")
    )
    return run.append(
        resolved_df.withColumns({name: or_zero(name) for name in MEASURES})
    )


STEPS = (
    states,
    cities,
    addresses,
    _make_lookup_step("product_category", "mapping_products"),
    _make_lookup_step("promotion_type", "mapping_promotions"),
    _make_lookup_step("shipping_partner", "mapping_deliveries"),
    customers,
    load_stores,
    load_products,
    load_promotions,
    load_deliveries,
    load_engagements,
    load_employees,
    transactions,
)
