"""Data loss diagnostics: dropped rows, business keys excluded from mapping, and unresolved references."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import is_known, coalesce_unknown
from tillhouse.functions.keys import KEY_PARTS, has_location, is_sale
from tillhouse.functions.measures import or_zero
from tillhouse.model.channels import MEASURES, Channel
from tillhouse.model.markers import UNKNOWN_MEMBER_ID, UNKNOWN_TEXT
from tillhouse.operators.frames import explode_records, union_all
from tillhouse.operators.joins import (
    JoinSpec,
    join_all,
    skew_safe_join,
    materialize_if_large,
    prefilter_by_bitmap,
)
from tillhouse.operators.merge import any_column_differs
from tillhouse.plans import mapping
from tillhouse.plans.landing import ARRIVAL_ORDER, Landing, standardize
from tillhouse.plans.normalized import (
    SALE_PARENTS,
    NF_TABLE_BY_ENTITY,
    channel_has_entity,
)
from tillhouse.sources.warehouse import Warehouse

_SUPPRESSIBLE_ENTITIES = (
    mapping.CUSTOMER,
    mapping.PRODUCT,
    mapping.PROMOTION,
    mapping.DELIVERY,
    mapping.STORE,
)
_ENTITY_KEY_COLUMNS = ["entity", "business_key"]
_REFERENCE_PARTS = {
    **KEY_PARTS,
    "employee": ("employee_name", "employee_hire_date"),
    "city": ("customer_city", "customer_state"),
}


def dropped_rows(raw_by_channel: Mapping[Channel, DataFrame]) -> DataFrame:
    """Return every landed row that isn't the first occurrence of a sale line, with the reason and its ``raw_values``.

    A 'repeat' has the same measures as the retained row; a 'conflict' has different measures and needs review.
    """
    landing = Landing(
        {
            channel: standardize(
                df, channel, F.struct(*channel.raw_names).alias("raw_values")
            )
            for channel, df in raw_by_channel.items()
        }
    )
    duplicates = (
        landing.sale_rows(*MEASURES)
        .groupBy("row_sig")
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, *MEASURES)).alias("kept"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    landed_df = landing.select(
        "source_name",
        "row_sig",
        "transaction_id",
        "transaction_dt",
        *ARRIVAL_ORDER,
        *MEASURES,
        "raw_values",
    )
    is_duplicate = F.col("kept").isNotNull() & any_column_differs(ARRIVAL_ORDER, "kept")
    reason = (
        F.when(~is_known("transaction_id"), "no_transaction_id")
        .when(F.col("transaction_dt").isNull(), "no_transaction_time")
        .when(
            is_duplicate,
            F.when(any_column_differs(MEASURES, "kept"), "conflict").otherwise(
                "repeat"
            ),
        )
    )
    classified_df = skew_safe_join(
        landed_df, materialize_if_large(duplicates), ["row_sig"]
    ).select(
        "source_name",
        "batch_id",
        "source_row_num",
        reason.alias("reason"),
        "transaction_id",
        "total_sales",
        F.when(is_sale(), F.col("row_sig")).alias("row_sig"),
        F.when(is_sale(), F.col("kept.total_sales")).alias("kept_total_sales"),
        "file_path",
        "raw_values",
    )
    return classified_df.filter(F.col("reason").isNotNull())


def suppressed_keys(landing: Landing) -> DataFrame:
    """Return new business keys that the increment contains only under natural ids already used by the bulk load.

    The mapping layer excludes these rows, so their sales resolve to the unknown member.
    """
    entity_keys = union_all(
        entity.descriptions(
            landing, entity.id_column, entity.key_column, "source_name", "is_increment"
        )
        .toDF("natural_id", "business_key", "source_name", "is_increment")
        .withColumn("entity", F.lit(entity.name))
        for entity in _SUPPRESSIBLE_ENTITIES
    )
    id_columns = ["entity", "source_name", "natural_id"]
    bulk_df = entity_keys.filter(~F.col("is_increment"))
    increment_df = entity_keys.filter("is_increment")
    loaded_ids = (
        bulk_df.select(*id_columns).distinct().withColumn("is_blocked", F.lit(True))
    )
    incoming_keys = increment_df.groupBy(*id_columns, "business_key").agg(
        F.count("*").alias("rows")
    )
    fully_blocked_keys = (
        join_all(
            incoming_keys, [JoinSpec(loaded_ids, id_columns)], keys_like=increment_df
        )
        .groupBy(_ENTITY_KEY_COLUMNS)
        .agg(
            F.bool_and(F.col("is_blocked").isNotNull()).alias("is_blocked"),
            F.sum("rows").alias("blocked_rows"),
            F.count_distinct("natural_id").alias("natural_ids"),
            F.min("natural_id").alias("first_natural_id"),
        )
        .filter("is_blocked")
    )
    return fully_blocked_keys.drop("is_blocked").join(
        bulk_df.select(_ENTITY_KEY_COLUMNS).distinct(), _ENTITY_KEY_COLUMNS, "left_anti"
    )


def record_suppressed_keys(warehouse: Warehouse, landing: Landing) -> None:
    """After a load, store the landed keys excluded from mapping, so they remain available once landing is cleared."""
    table = warehouse["suppressed_keys"].pinned()
    unprocessed = landing.after(table.state.consumed)
    landed_keys = _union_entity_keys(
        {
            entity.name: entity.descriptions(unprocessed, entity.key_column)
            for entity in _SUPPRESSIBLE_ENTITIES
        }
    )
    existing_keys = union_all([_read_mapped_keys(warehouse), table.read()])
    table.append(
        landed_keys.distinct().join(
            existing_keys.distinct(), _ENTITY_KEY_COLUMNS, "left_anti"
        ),
        consumed=landing.versions,
    )


def diagnose_unknown_references(warehouse: Warehouse) -> DataFrame:
    """Return each stored sale reference that resolved to the unknown member, with its lookup key and the reason.

    The ``reason`` is 'late_member' for a late-arriving member, 'suppressed' if the mapping layer excludes its key,
    'incomplete' if the sale is missing key parts or the natural id, and otherwise 'no_member'. References that
    don't apply to a channel, such as the store of a web sale, are omitted.
    """
    unknown_refs = (
        F.when(
            (F.col(f"{name}_id") == UNKNOWN_MEMBER_ID) & channel_has_entity(name), name
        )
        for name in SALE_PARENTS
    )
    unknown_refs = (
        warehouse["nf_transactions"]
        .read()
        .select("row_sig", F.explode(F.array(*unknown_refs)).alias("entity"))
    )
    unknown_refs = unknown_refs.dropna(subset="entity")
    sale_lines = (
        warehouse["mapping_transactions"]
        .read()
        .withColumn("engagement_src_id", F.col("engagement_id_nk"))
    )
    references = [
        {
            "entity": name,
            "business_key": F.col(f"{name}_src_id"),
            "missing_parts": _missing_key_parts(name),
        }
        for name in SALE_PARENTS
    ]
    # Most references are resolved, so filter them out before the shuffle.
    lookup_keys = sale_lines.select(
        "row_sig", "source_system", "total_sales", explode_records(references)
    )
    lookup_keys = prefilter_by_bitmap(
        lookup_keys, unknown_refs, "entity", "row_sig"
    ).join(unknown_refs, ["row_sig", "entity"])
    lookup_keys = materialize_if_large(lookup_keys)

    members = {
        name: warehouse[NF_TABLE_BY_ENTITY[name]].members().select(f"{name}_src_id")
        for name in SALE_PARENTS
    }
    member_keys = (
        _union_entity_keys(members)
        .filter(is_known("business_key"))
        .distinct()
        .withColumn("is_late", F.lit(True))
    )
    suppressed_df = (
        warehouse["suppressed_keys"]
        .read()
        .join(_read_mapped_keys(warehouse).distinct(), _ENTITY_KEY_COLUMNS, "left_anti")
    )
    suppressed_df = materialize_if_large(suppressed_df)
    reason = (
        F.when(F.col("is_late"), "late_member")
        .when(F.col("is_kept_out"), "suppressed")
        .when(F.col("missing_parts") != "", "incomplete")
        .otherwise("no_member")
    )
    return join_all(
        lookup_keys,
        [
            JoinSpec(member_keys, _ENTITY_KEY_COLUMNS),
            JoinSpec(
                suppressed_df.withColumn("is_kept_out", F.lit(True)),
                _ENTITY_KEY_COLUMNS,
            ),
        ],
    ).select(
        "row_sig",
        F.col("entity").alias("reference_name"),
        "source_system",
        F.col("business_key").alias("wanted_key"),
        F.array_remove(F.split("missing_parts", " "), "").alias("missing_parts"),
        reason.alias("reason"),
        or_zero("total_sales").alias("total_sales"),
    )


def _union_entity_keys(keys_by_entity: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.toDF("business_key").withColumn("entity", F.lit(name))
        for name, df in keys_by_entity.items()
    )


def _read_mapped_keys(warehouse: Warehouse) -> DataFrame:
    return _union_entity_keys(
        {
            entity.name: warehouse[entity.table].read().select(entity.key_column)
            for entity in _SUPPRESSIBLE_ENTITIES
        }
    )


def _missing_key_parts(entity: str) -> Column:
    """Return the standardized names of the entity's lookup fields missing from a mapped sale line, space-separated."""
    column_by_part = {name: name for name in _REFERENCE_PARTS[entity]}
    if entity not in ("store", "employee", "city"):
        column_by_part[f"{entity}_id"] = f"{entity}_id_nk"
    is_required = ~has_location("store") if entity == "city" else F.lit(True)
    missing_parts = (
        F.when(
            is_required
            & (coalesce_unknown(F.col(column).cast("string")) == UNKNOWN_TEXT),
            name,
        )
        for name, column in sorted(column_by_part.items())
    )
    return F.concat_ws(" ", *missing_parts)
