"""Reconciliation and freshness checks across files, layers and channels."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_amount, or_zero
from tillhouse.model.changes import MERGE_ACTION_COLUMN, UNCHANGED, UPDATED
from tillhouse.model.channels import CHANNELS
from tillhouse.model.markers import UNKNOWN_MEMBER_ID
from tillhouse.model.tables import FACT_TABLE, TOTAL
from tillhouse.operators.dedup import deduplicate_by_max
from tillhouse.operators.frames import (
    explode_records,
    create_literal_df,
    union_all,
    fill_missing_labels,
)
from tillhouse.plans.dimensions import DIMENSION_BY_ENTITY
from tillhouse.plans.ingestion import FILE_REGISTRY_TABLE
from tillhouse.plans.landing import Landing
from tillhouse.quality.grading import (
    WARN_THRESHOLD,
    derive_check_status,
    is_within_tolerance,
    pass_if,
)
from tillhouse.sources.folders import materialize
from tillhouse.sources.journal import AuditLog
from tillhouse.sources.warehouse import Warehouse

_SOURCE_SYSTEMS = [channel.source_system for channel in CHANNELS]


def get_transaction_layers(
    warehouse: Warehouse, landing: Landing
) -> dict[str, DataFrame]:
    """Return each layer's transaction table, in load order. ``landing`` must hold the rows of all loads so far."""
    return {
        "landing": landing.select(
            "source_system", "transaction_id", "quantity", "total_sales"
        ),
        "mapping": warehouse["mapping_transactions"].read(),
        "nf": warehouse["nf_transactions"].read(),
        "fact": warehouse[FACT_TABLE]
        .read()
        .withColumnRenamed("transaction_src_id", "transaction_id"),
    }


def compute_layer_totals(
    layers: Mapping[str, DataFrame], warn_threshold: Decimal = WARN_THRESHOLD
) -> DataFrame:
    """Compute row count, quantity and sales per channel and layer, with the loss relative to the previous layer."""
    combined_df = union_all(
        df.select(
            "source_system", F.lit(layer).alias("layer"), "quantity", "total_sales"
        )
        for layer, df in layers.items()
    )
    totals = combined_df.groupBy("source_system", "layer").agg(
        F.count("*").alias("row_count"),
        F.sum("quantity").alias("quantity"),
        sum_amount("total_sales").alias("total_sales"),
    )
    grid_records = [
        {"source_system": system, "layer": layer, "place": position}
        for system in _SOURCE_SYSTEMS
        for position, layer in enumerate(layers)
    ]
    grid = create_literal_df(
        combined_df.sparkSession,
        grid_records,
        "source_system string, layer string, place int",
    )
    metric_by_delta = {
        "row_delta": "row_count",
        "quantity_delta": "quantity",
        "sales_delta": "total_sales",
    }
    layer_window = Window.partitionBy("source_system").orderBy("place")
    previous_values = {
        delta: F.coalesce(F.lag(metric).over(layer_window), metric)
        for delta, metric in metric_by_delta.items()
    }
    is_equal, is_tolerable = F.lit(True), F.lit(True)
    for delta in metric_by_delta:
        is_equal &= F.col(delta) == 0
        is_tolerable &= is_within_tolerance(
            F.col(delta), previous_values[delta], warn_threshold
        )
    return (
        grid.join(totals, ["source_system", "layer"], "left")
        .withColumns({metric: or_zero(metric) for metric in metric_by_delta.values()})
        .withColumns(
            {
                delta: previous_values[delta] - F.col(metric)
                for delta, metric in metric_by_delta.items()
            }
        )
        .withColumns(
            {
                "sales_delta": F.col("sales_delta").cast(TOTAL),
                "status": derive_check_status(is_equal, is_tolerable),
            }
        )
        .drop("place")
    )


def missing_ids(
    layers: Mapping[str, DataFrame], hops: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """For each hop, return the transaction ids present in the source layer but missing from the target layer.

    A single aggregation counts rows per id across all layers, and is shared by every hop.
    """
    combined_df = union_all(
        df.select("transaction_id", F.lit(layer).alias("layer"))
        for layer, df in layers.items()
    )
    counts = combined_df.groupBy("transaction_id").agg(
        *(F.count_if(F.col("layer") == layer).alias(layer) for layer in layers)
    )
    hop_records = [
        {
            "hop": hop,
            "transaction_id": F.col("transaction_id"),
            "missing_rows": F.when(F.col(target_layer) == 0, F.col(source_layer)),
        }
        for hop, (source_layer, target_layer) in hops.items()
    ]
    return counts.select(explode_records(hop_records)).filter("missing_rows > 0")


def find_ids_lost_by_incremental_load(landing: Landing) -> DataFrame:
    """Compute :func:`missing_ids` for a bulk load followed by an incremental load, using only the landed rows."""
    sale_lines = landing.sale_lines("transaction_id", "month_key")
    last_bulk_month = (
        landing.bulk().sale_rows("month_key").agg(or_zero(F.max("month_key"))).scalar()
    )
    layers = {
        **{channel.name: df for channel, df in landing.clean.items()},
        "lines": sale_lines,
        "fact": sale_lines.filter(
            ~F.col("is_increment") | (F.col("month_key") > last_bulk_month)
        ),
    }
    hops = {
        f"{channel.name}_to_mapping": (channel.name, "lines")
        for channel in landing.clean
    }
    return missing_ids(layers, hops | {"nf_to_fact": ("lines", "fact")})


def count_unknown_member_usage(fact_df: DataFrame) -> DataFrame:
    """Count the fact rows that reference the unknown member, per channel and dimension."""
    counts = fact_df.groupBy("source_system").agg(
        F.count("*").alias("fact_rows"),
        *(
            F.count_if(F.col(f"{entity}_surr_id") == UNKNOWN_MEMBER_ID).alias(entity)
            for entity in DIMENSION_BY_ENTITY
        ),
    )
    usage_records = [
        {
            "dimension_name": entity,
            "fact_rows": F.col("fact_rows"),
            "unknown_rows": F.col(entity),
        }
        for entity in DIMENSION_BY_ENTITY
    ]
    return (
        fill_missing_labels(
            counts, "source_system", _SOURCE_SYSTEMS, zeros=counts.columns[1:]
        )
        .select("source_system", explode_records(usage_records))
        .withColumn("unknown_share", F.try_divide("unknown_rows", "fact_rows"))
    )


def reconcile_files(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Record each file's landed row count in the registry and compare it with the count declared by the source."""
    key_columns = ["source_system", "file_name"]
    files = landing.select("source_name", "source_file_name").toDF(*key_columns)
    landed_counts = materialize(
        files.groupBy(*key_columns).agg(F.count("*").alias("landed_rows"))
    )
    registry = warehouse[FILE_REGISTRY_TABLE].pinned()
    is_changed = F.col("landed_rows").isNotNull() & ~F.col("landed_rows").eqNullSafe(
        F.col("rows_loaded")
    )
    registry_updates = (
        registry.located()
        .join(landed_counts, key_columns, "left")
        .withColumn(
            MERGE_ACTION_COLUMN, F.when(is_changed, UPDATED).otherwise(UNCHANGED)
        )
        .withColumn("rows_loaded", F.coalesce("landed_rows", "rows_loaded"))
    )
    AuditLog(warehouse).run(
        "reconcile_files", FILE_REGISTRY_TABLE, lambda: registry.merge(registry_updates)
    )

    latest_entries = deduplicate_by_max(
        registry.read().select(*key_columns, "file_id", "status", "rows_read"),
        key_columns,
        ["file_id"],
    )
    delta = F.when(F.col("rows_read") != 0, F.col("rows_read") - F.col("landed_rows"))
    return landed_counts.join(latest_entries, key_columns, "left").select(
        F.col("source_system").alias("source_name"),
        F.col("file_name").alias("source_file_name"),
        "landed_rows",
        F.col("status").alias("registry_status"),
        F.col("rows_read").alias("declared_rows"),
        delta.alias("row_delta"),
        F.when(F.col("file_id").isNull(), "UNREGISTERED")
        .when(delta.isNull(), "NO_COUNT")
        .otherwise(pass_if(delta == 0))
        .alias("status"),
    )


def compute_source_balance(landing: Landing, registry: DataFrame) -> DataFrame:
    """Count each channel's new sale lines and registered files per batch."""

    def count_by_channel(df: DataFrame, source_column: str, suffix: str) -> DataFrame:
        counts = (
            F.count_if(F.col(source_column) == channel.name).alias(
                f"{channel.name}_{suffix}"
            )
            for channel in CHANNELS
        )
        return df.groupBy("batch_id").agg(*counts)

    return (
        landing.select("batch_id")
        .distinct()
        .join(
            count_by_channel(landing.sale_lines("source_name"), "source_name", "lines"),
            "batch_id",
            "left",
        )
        .fillna(0)
        .withColumn(
            "offline_share",
            F.try_divide(
                "offline_lines", F.col("offline_lines") + F.col("online_lines")
            ),
        )
        .join(count_by_channel(registry, "source_system", "files"), "batch_id", "left")
        .fillna(0, ["offline_files", "online_files"])
    )


def measure_freshness(
    landing: Landing,
    batches: DataFrame,
    events: DataFrame,
    as_of: date,
    max_lag_days: int = 1,
) -> DataFrame:
    """Measure sales freshness per channel. Future-dated lines are counted separately so they can't mask stale data."""
    as_of_date = F.lit(str(as_of)).cast("date")
    transaction_date = F.to_date("transaction_dt")
    channel_stats = (
        landing.sale_rows("source_system", "transaction_dt")
        .groupBy("source_system")
        .agg(
            F.max("transaction_dt").alias("max_transaction_dt"),
            F.count_distinct(
                F.when(transaction_date > as_of_date, F.col("row_sig"))
            ).alias("future_lines"),
            F.max(F.when(transaction_date <= as_of_date, transaction_date)).alias(
                "latest_date"
            ),
        )
    )
    lag_days = F.datediff(as_of_date, "latest_date")
    return fill_missing_labels(
        channel_stats, "source_system", _SOURCE_SYSTEMS, zeros=["future_lines"]
    ).withColumns(
        {
            "freshness_lag_days": lag_days,
            "status": pass_if(lag_days <= max_lag_days),
            "last_batch_start": batches.agg(F.max("start_ts")).scalar(),
            "last_log_ts": events.agg(F.max("log_ts")).scalar(),
        }
    )
