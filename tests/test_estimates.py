"""Test approximate results against exact values and models against held-out data."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import connect_duckdb
from tillhouse.model.channels import OFFLINE
from tillhouse.plans.landing import Landing
from tillhouse.profiling.sketches import LOOKUP_IDS, find_hot_keys
from tillhouse.queries import profiling, reporting
from tillhouse.queries.plain_sql import prepend_shared_ctes
from tillhouse.reporting import churn, forecast
from tillhouse.sources.warehouse import Warehouse


def query_cells(data_dir: str, query: str) -> list[tuple]:
    return (
        connect_duckdb(data_dir)
        .sql(prepend_shared_ctes(query, "raw_tables", "sales", "cells"))
        .fetchall()
    )


def compute_roc_auc(rows, score_col: str) -> float:
    positives, negatives = (
        np.array([row[score_col] for row in rows if row.churned == label])
        for label in (True, False)
    )
    return float(np.mean(np.sign(positives[:, None] - negatives[None, :])) + 1) / 2


def test_distinct_estimates_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    counts = query_cells(
        data_dir,
        "SELECT source_name, column_name, count(DISTINCT cell) FROM clean_cells GROUP BY ALL",
    )
    exact = {(source, column): count for source, column, count in counts}
    for row in profiling.approx_profile_cardinality(spark, data_dir).collect():
        assert row.approx_distinct == pytest.approx(
            exact[row.source_name, row.column_name], rel=0.05, abs=2
        )


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, mixed_data):
    query = f"""
        SELECT source_name, column_name, cell, count(*) / sum(count(*)) OVER (PARTITION BY source_name, column_name)
        FROM clean_cells WHERE column_name IN {LOOKUP_IDS} GROUP BY source_name, column_name, cell"""
    exact_freqs = {row[:3]: row[3] for row in query_cells(mixed_data, query)}
    approx_freqs = {
        row[:3]: row.approx_rows / row.total_rows
        for row in profiling.approx_hot_keys(spark, mixed_data).collect()
    }
    assert {key for key, freq in exact_freqs.items() if freq >= 0.01} <= set(
        approx_freqs
    )
    assert all(
        exact_freqs[key] >= 0.005 and abs(exact_freqs[key] - freq) <= 0.005
        for key, freq in approx_freqs.items()
    )


def test_hot_keys_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    value = (
        F.when(F.col("id") % 100 == 0, "frequent")
        .when(F.col("id") % 250 == 1, "rare")
        .otherwise(F.hex("id"))
    )
    landing = Landing(
        {OFFLINE: spark.range(400_000, numPartitions=4).select(value.alias("card"))}
    )
    (row,) = find_hot_keys(landing, ["card"]).collect()
    assert row.key_value == "frequent" and row.approx_rows == pytest.approx(
        4000, abs=1000
    )


def test_duration_quantile_rank_error_is_within_one_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    query = """
        SELECT step_name, list_sort(list(date_diff('microsecond', start_ts, end_ts) / 1e6))
        FROM etl_step_run WHERE status = 'SUCCESS' AND end_ts >= start_ts GROUP BY step_name"""
    durations_by_step = dict(connect_duckdb(data_dir).sql(query).fetchall())
    for row in reporting.approx_step_durations(spark, data_dir).collect():
        sorted_durations = durations_by_step[row.step_name]
        count = row.run_count
        for quantile, estimate in ((0.5, row.p50_seconds), (0.95, row.p95_seconds)):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count) + 1
            assert (
                sorted_durations[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_durations[min(max_rank, count) - 1]
            )


def test_forecast_matches_dense_least_squares_fit(spark):
    rng = random.Random(1)
    start_date = date(2024, 1, 3)
    sales = {
        day: rng.randrange(-50, 500) + 3 * day
        for day in range(-5, 60)
        if rng.random() < 0.7
    }
    daily_df = spark.createDataFrame(
        [
            ("shop", "toys", start_date + timedelta(day), Decimal(amount))
            for day, amount in sales.items()
        ],
        "source_system string, product_category string, day date, sales decimal(20,2)",
    )
    training_window = forecast.TrainingWindow(start_date, start_date + timedelta(44))
    result = (
        forecast.forecast(
            forecast.fit(daily_df, training_window), daily_df, training_window, days=10
        )
        .orderBy("forecast_date")
        .collect()
    )

    design_matrix = np.array(
        [[day, *(day % 7 == weekday for weekday in range(7))] for day in range(55)],
        dtype=float,
    )
    weights = np.linalg.lstsq(
        design_matrix[:45], [sales.get(day, 0) for day in range(45)]
    )[0]
    assert [row.forecast_sales for row in result] == pytest.approx(
        design_matrix[45:] @ weights
    )
    assert [row.actual_sales for row in result] == [
        sales.get(day, 0) for day in range(45, 55)
    ]


def test_churn_holdout_auc_is_at_least_recency_baseline(spark, data_root):
    rows = reporting.predict_customer_churn(spark, str(data_root / "sf0.1")).collect()
    assert all(0 <= row.churn_score <= 1 for row in rows)
    assert compute_roc_auc(rows, "churn_score") >= compute_roc_auc(rows, "recency_days")


def test_churn_model_ignores_future_sales_and_scores_match_after_reload(
    spark, data_root, warehouse
):
    cutoff = reporting.CHURN_CUTOFF
    horizon = reporting.CHURN_HORIZON_DAYS
    purchases_df = warehouse.keep(
        "purchases",
        churn.count_daily_purchases(
            Landing.from_folder(spark, str(data_root / "sf0.01"))
        ),
    )
    pre_cutoff_df = purchases_df.filter(F.col("day") < F.lit(str(cutoff))).repartition(
        5
    )
    warehouse.keep("model", churn.train(purchases_df, cutoff, horizon))

    def collect_scores(history_df, model_df) -> dict[str, float]:
        scored_df = churn.score(
            churn.build_labeled_customers(history_df, cutoff, horizon), model_df
        )
        return dict(scored_df.select("customer_id_nk", "churn_score").collect())

    stored_model_df = Warehouse(spark, warehouse.root).kept("model")
    assert len(stored_model_df.first().weights) > 1
    assert collect_scores(purchases_df, stored_model_df) == collect_scores(
        pre_cutoff_df, churn.train(pre_cutoff_df, cutoff, horizon)
    )


def test_churn_training_handles_small_single_class_and_empty_datasets(spark):
    cutoff = date(2024, 7, 1)

    def train_model(returning_ids: range, num_customers: int = 12):
        rows = [
            (str(customer_id), cutoff - timedelta(190 + 25 * customer_id), 1)
            for customer_id in range(num_customers)
        ]
        rows += [
            (str(customer_id), cutoff - timedelta(5), 1)
            for customer_id in returning_ids
        ]
        purchases_df = spark.createDataFrame(
            rows, "customer_id_nk string, day date, lines bigint"
        )
        return churn.train(purchases_df, cutoff, 180).first()

    baseline = train_model(range(6))
    inverted = train_model(range(6, 12))
    single_class = train_model(range(0))
    no_history = train_model(range(0), num_customers=0)
    assert baseline.weights["log_tenure"] > 0 > inverted.weights["log_tenure"]
    assert [
        (model.churned, model.returned)
        for model in (baseline, single_class, no_history)
    ] == [(6, 6), (12, 0), (0, 0)]
    assert math.isfinite(single_class.intercept)
    assert {name for name, weight in no_history.weights.items() if weight > 0} == {
        "log_recency",
        "recency_years",
    }
