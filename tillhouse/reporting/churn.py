"""Score each customer's risk of not buying again within a prediction horizon.

To avoid data leakage, a logistic regression is trained on customer features as of one horizon before the
cutoff, labeled by whether the customer bought again in that horizon. It then scores customers as of the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import is_known
from tillhouse.functions.measures import or_zero
from tillhouse.operators.frames import create_literal_df
from tillhouse.plans.landing import Landing
from tillhouse.sources.folders import temporary_folder

# A weak prior, expressed as synthetic customers that differ only in recency: (days since last purchase,
# churned count, retained count). They are added to every training set and quickly outweighed by real data.
_PRIOR_EXAMPLES = ((10, 1, 3), (100, 2, 2), (300, 3, 1))
_EXAMPLE_SCHEMA = (
    "recency_days int, tenure_days int, visits bigint, churned boolean, count bigint"
)


def _feature_columns() -> dict[str, Column]:
    return {
        "log_recency": F.log1p("recency_days"),
        "recency_years": F.col("recency_days") / 365,
        "log_visits": F.log("visits"),
        "log_tenure": F.log1p("tenure_days"),
    }


def count_daily_purchases(landing: Landing) -> DataFrame:
    """Count distinct sale ``lines`` per known customer id and ``day``."""
    sale_rows = landing.sale_rows(
        "customer_id_nk", F.to_date("transaction_dt").alias("day")
    )
    known_customer_rows = sale_rows.filter(is_known("customer_id_nk"))
    return known_customer_rows.groupBy("customer_id_nk", "day").agg(
        F.count_distinct("row_sig").alias("lines")
    )


def build_labeled_customers(
    purchases: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build customer features from purchases before the cutoff and a ``churned`` label from the following horizon."""
    days_before_cutoff = F.datediff(F.lit(str(cutoff)), "day")
    past_purchase_age = F.when(days_before_cutoff > 0, days_before_cutoff)
    labeled_customers = purchases.groupBy("customer_id_nk").agg(
        F.sum(F.when(days_before_cutoff > 0, F.col("lines"))).alias("line_count"),
        F.min(past_purchase_age).alias("recency_days"),
        F.max(past_purchase_age).alias("tenure_days"),
        F.count(past_purchase_age).alias("visits"),
        F.bool_and(~days_before_cutoff.between(1 - horizon_days, 0)).alias("churned"),
    )
    return labeled_customers.filter("visits > 0")


def train(purchases: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Train the model and return one row with ``intercept``, ``weights`` and the ``churned`` and ``returned`` counts.

    The counts exclude synthetic examples, and data on or after the cutoff is ignored. The prior allows a
    fit even when the history is empty or has only one class.
    """
    spark = purchases.sparkSession
    features = _feature_columns()
    prior_examples = [
        {
            "recency_days": days,
            "tenure_days": 365,
            "visits": 2,
            "churned": churned,
            "count": count,
        }
        for days, *counts in _PRIOR_EXAMPLES
        for churned, count in zip((True, False), counts)
    ]
    labeled_customers = build_labeled_customers(
        purchases, cutoff - timedelta(days=horizon_days), horizon_days
    )
    with temporary_folder(spark, "churn") as temp_dir:
        # Collapse customers with identical features and labels into one weighted example.
        examples = temp_dir.materialize(
            labeled_customers.groupBy(
                "recency_days", "tenure_days", "visits", "churned"
            ).count()
        )
        class_counts = (
            or_zero(F.sum(F.when(F.col("churned") == label, F.col("count"))))
            for label in (True, False)
        )
        churned, returned = examples.agg(*class_counts).first()
        lr_model = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-9).fit(
            examples.unionByName(
                create_literal_df(spark, prior_examples, _EXAMPLE_SCHEMA)
            ).select(
                array_to_vector(F.array(*features.values())).alias("features"),
                F.col("churned").cast("double").alias("label"),
                "count",
            )
        )
    # Round to four decimals so training is reproducible regardless of floating-point summation order.
    weights = {
        name: round(float(weight), 4)
        for name, weight in zip(features, lr_model.coefficients)
    }
    model_row = {
        "intercept": round(lr_model.intercept, 4),
        "weights": weights,
        "churned": churned,
        "returned": returned,
    }
    return create_literal_df(
        spark,
        [model_row],
        "intercept double, weights map<string,double>, churned bigint, returned bigint",
    )


def score(customer_features: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``churn_score``, from 0 to 1, using a trained or a stored model."""
    intercept, weights = model.select("intercept", "weights").first()
    log_odds = sum(
        (
            feature * weights.get(name, 0.0)
            for name, feature in _feature_columns().items()
        ),
        F.lit(intercept),
    )
    return customer_features.withColumn("churn_score", 1 / (1 + F.exp(-log_odds)))
