"""Sketch-based profiling: every row is read once, and only fixed-size summaries are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.channels import Channel
from tillhouse.operators.frames import aggregate_to_rows, named
from tillhouse.operators.joins import frequent_values
from tillhouse.plans.landing import Landing

LOOKUP_IDS = (
    "customer_id",
    "transaction_id",
    "product_id",
    "promotion_id",
    "delivery_id",
)


def estimate_distinct_counts(landing: Landing, precision_bits: int = 14) -> DataFrame:
    """Estimate the distinct count of each cleaned source column with HyperLogLog; 14 bits give about 0.8% error."""

    def estimate_for_channel(channel: Channel, df: DataFrame) -> DataFrame:
        hashes = {
            column.name: F.when(F.isnotnull(column.name), F.xxhash64(column.name))
            for column in channel.columns
        }
        column_metrics = [
            {
                "source_name": channel.name,
                "column_name": column.raw_name,
                "total_rows": F.count("*"),
                "filled_rows": F.count(column.name),
                "approx_distinct": F.hll_sketch_estimate(
                    F.hll_sketch_agg(column.name, precision_bits)
                ),
            }
            for column in channel.columns
        ]
        return aggregate_to_rows(df.select(*named(hashes)), column_metrics)

    return landing.per_channel(estimate_for_channel)


def find_hot_keys(
    landing: Landing, columns: Sequence[str] = LOOKUP_IDS, min_fraction: float = 0.01
) -> DataFrame:
    """Find the values that occur in at least ``min_fraction`` of a channel's rows and would skew a lookup join.

    The sketch's error is well under a quarter of that threshold, so no hot key is missed and
    no value below half the threshold is reported.
    """
    num_candidates = math.ceil(2 / min_fraction)

    def estimate_frequent_values(channel: Channel, df: DataFrame) -> DataFrame:
        sketches = [
            {
                "source_name": channel.name,
                "column_name": name,
                "total_rows": F.count("*"),
                "frequent": frequent_values(
                    F.col(name), num_candidates, sketch_size=15 * num_candidates
                ),
            }
            for name in columns
        ]
        return aggregate_to_rows(df, sketches)

    candidates_df = landing.per_channel(estimate_frequent_values).select(
        "*", F.inline("frequent")
    )
    return candidates_df.filter(
        F.col("count") >= 0.75 * min_fraction * F.col("total_rows")
    ).select(
        "source_name",
        "column_name",
        F.col("item").alias("key_value"),
        "total_rows",
        F.col("count").alias("approx_rows"),
    )
