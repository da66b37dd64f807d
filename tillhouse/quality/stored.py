"""Report every violation in a stored star schema: dangling or ambiguous foreign keys, and inconsistent sales.

Both sides of each comparison are unioned and counted per key in one aggregation. A hot key, such as a customer or
the unknown member with a third of all sales, therefore shuffles one row per task, and duplicate keys cause no fan-out.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import violates_amount_formula, sum_amount, or_zero
from tillhouse.model.channels import MEASURES
from tillhouse.model.tables import FACT_TABLE, MONEY
from tillhouse.operators.frames import explode_records, union_all
from tillhouse.plans.dimensions import DIMENSION_BY_ENTITY
from tillhouse.plans.fact import get_retention_start_month
from tillhouse.plans.landing import Landing
from tillhouse.quality.grading import GO, NO_GO
from tillhouse.quality.reconciliation import missing_ids
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ValidationResult:
    rows: DataFrame

    @property
    def decision(self) -> str:
        return GO if self.rows.isEmpty() else NO_GO


def find_invalid_foreign_keys(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each ``<name>_surr_id`` that doesn't appear exactly once in its dimension.

    ``sales_error`` is the amount by which a report joining to that dimension would overstate or understate sales.
    """
    fact_references = [
        {"dimension_name": name, "surr_id": F.col(f"{name}_surr_id"), "is_fact": True}
        for name in dimensions
    ]
    dimension_keys = (
        df.select(
            F.lit(name).alias("dimension_name"),
            F.col(f"{name}_surr_id").alias("surr_id"),
        )
        for name, df in dimensions.items()
    )
    key_counts = union_all(
        [
            fact_df.select("total_sales", explode_records(fact_references)),
            *dimension_keys,
        ]
    ).groupBy("dimension_name", "surr_id")
    key_counts = key_counts.agg(
        F.count_if(F.col("is_fact").isNull()).alias("dimension_rows"),
        F.count("is_fact").alias("fact_rows"),
        sum_amount("total_sales").alias("total_sales"),
    )
    return key_counts.filter("dimension_rows != 1").select(
        "dimension_name",
        "surr_id",
        F.when(F.col("dimension_rows") == 0, "dangling")
        .otherwise("repeated")
        .alias("finding"),
        "dimension_rows",
        "fact_rows",
        "total_sales",
        (F.col("total_sales") * (F.col("dimension_rows") - 1))
        .cast("decimal(24,2)")
        .alias("sales_error"),
    )


def damaged_sales(sale_lines: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Check the fact table against the normalized lines and amount formula; return one row per signature and finding."""
    normalized_df = sale_lines.select(
        "row_sig", "transaction_id", F.to_date("transaction_dt").alias("day"), *MEASURES
    )
    aligned_fact_df = fact_df.select(
        "row_sig", "transaction_src_id", "transaction_date", *MEASURES
    ).toDF(*normalized_df.columns)
    is_fact = F.col("is_fact")
    compared_columns = normalized_df.columns[1:]
    combined_df = union_all(
        [
            normalized_df.withColumn("is_fact", F.lit(False)),
            aligned_fact_df.withColumn("is_fact", F.lit(True)),
        ]
    )
    line_stats = combined_df.groupBy("row_sig").agg(
        F.coalesce(
            F.min(F.when(~is_fact, F.col("transaction_id"))), F.min("transaction_id")
        ).alias("transaction_id"),
        F.coalesce(F.min(F.when(~is_fact, F.col("day"))), F.min("day")).alias(
            "transaction_date"
        ),
        F.count_if(is_fact).alias("fact_rows"),
        or_zero(F.min(F.when(~is_fact, F.col("total_sales"))))
        .cast(MONEY)
        .alias("nf_sales"),
        sum_amount(F.when(is_fact, F.col("total_sales"))).alias("fact_sales"),
        F.bool_or(~is_fact).alias("is_normalized"),
        (
            F.min(F.struct(*compared_columns)) != F.max(F.struct(*compared_columns))
        ).alias("varies"),
        F.bool_or(is_fact & violates_amount_formula()).alias("is_miscalculated"),
    )
    finding_conditions = {
        "missing_in_fact": F.col("fact_rows") == 0,
        "missing_in_nf": ~F.col("is_normalized"),
        "repeated": F.col("fact_rows") > 1,
        "changed": F.col("is_normalized") & (F.col("fact_rows") > 0) & F.col("varies"),
        "formula": F.col("is_miscalculated"),
    }
    finding = F.explode(
        F.array_compact(
            F.array(
                *(
                    F.when(condition, name)
                    for name, condition in finding_conditions.items()
                )
            )
        )
    )
    detail_columns = [
        "transaction_id",
        "transaction_date",
        "fact_rows",
        "nf_sales",
        "fact_sales",
    ]
    return line_stats.select("row_sig", finding.alias("finding"), *detail_columns)


def check_star_keys(warehouse: Warehouse) -> ValidationResult:
    """Validate the fact table's seven surrogate keys and date key, and save the findings as ``star_key_findings``."""
    dimensions = {
        name: warehouse[table].read()
        for name, table in {**DIMENSION_BY_ENTITY, "date": "dim_dates"}.items()
    }
    fact_df = (
        warehouse[FACT_TABLE]
        .read()
        .withColumnRenamed("transaction_date_sk", "date_surr_id")
    )
    return ValidationResult(
        warehouse.keep(
            "star_key_findings", find_invalid_foreign_keys(fact_df, dimensions)
        )
    )


def reconcile_fact(warehouse: Warehouse) -> ValidationResult:
    """Compare fact rows with normalized lines in the retention window, and save the findings as ``damaged_sales``."""
    in_retention_window = F.col("month_key") >= get_retention_start_month(warehouse)
    sale_lines, fact_df = (
        warehouse[name].read().filter(in_retention_window)
        for name in ("nf_transactions", FACT_TABLE)
    )
    return ValidationResult(
        warehouse.keep("damaged_sales", damaged_sales(sale_lines, fact_df))
    )


def reconcile_ids(warehouse: Warehouse) -> ValidationResult:
    """Find transaction ids present in one stored layer but missing from the next, and save them as ``missing_ids``."""
    landed_by_channel = {
        channel.name: df for channel, df in Landing.stored(warehouse).clean.items()
    }
    layers = {
        **landed_by_channel,
        **{
            layer: warehouse[f"{layer}_transactions"].read()
            for layer in ("mapping", "nf")
        },
    }
    hops = {f"{name}_to_mapping": (name, "mapping") for name in landed_by_channel} | {
        "mapping_to_nf": ("mapping", "nf")
    }
    return ValidationResult(warehouse.keep("missing_ids", missing_ids(layers, hops)))
