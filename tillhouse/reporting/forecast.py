"""Forecast daily sales per channel and product category from weekly seasonality and a linear trend.

The least-squares fit has a closed form in two sums per series and weekday, so training is a single
aggregation and no series is ever collected into one task. Days without sales count as 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_amount, or_zero

SERIES_KEYS = ["source_system", "product_category"]
DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class TrainingWindow:
    """Inclusive date range that a model is fitted on. Days are indexed from ``first``, which is day 0."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.count <= DAYS_PER_WEEK:
            raise ValueError(
                "Telling a trend from the weekday pattern takes more than a week"
            )

    @property
    def count(self) -> int:
        return (self.last - self.first).days + 1

    def number(self, date_column: str) -> Column:
        return F.datediff(date_column, F.lit(str(self.first)))


def build_daily_series(sale_lines: DataFrame) -> DataFrame:
    """Aggregate ``sales`` by series and ``day``. Days without sales are omitted."""
    day = F.to_date("transaction_dt").alias("day")
    return sale_lines.groupBy(*SERIES_KEYS, day).agg(
        sum_amount("total_sales").alias("sales")
    )


def fit(daily_sales: DataFrame, window: TrainingWindow) -> DataFrame:
    """Fit each series' daily slope (``trend``) and day-0 intercepts (``levels``), one per day index modulo 7."""
    day_index = window.number("day")
    days_by_weekday = [
        range(offset, window.count, DAYS_PER_WEEK) for offset in range(DAYS_PER_WEEK)
    ]
    mean_indices = [sum(days) / len(days) for days in days_by_weekday]
    sum_of_squares = sum(
        (day - mean) ** 2
        for days, mean in zip(days_by_weekday, mean_indices)
        for day in days
    )

    def sum_weekday_sales(offset: int) -> Column:
        return sum_amount(
            F.when(day_index % DAYS_PER_WEEK == offset, F.col("sales"))
        ).cast("double")

    # Mean day indices are multiples of 0.5, so doubling keeps the sum in exact decimal arithmetic.
    doubled_deviation = 2 * day_index - F.get(
        F.lit([int(2 * mean) for mean in mean_indices]), day_index % DAYS_PER_WEEK
    )
    trend = F.sum(doubled_deviation * F.col("sales")).cast("double") / (
        2 * sum_of_squares
    )
    levels = (
        sum_weekday_sales(offset) / len(days) - trend * mean_indices[offset]
        for offset, days in enumerate(days_by_weekday)
    )
    training_data = daily_sales.filter(day_index.between(0, window.count - 1))
    return training_data.groupBy(*SERIES_KEYS).agg(
        trend.alias("trend"), F.array(*levels).alias("levels")
    )


def forecast(
    model: DataFrame, daily_sales: DataFrame, window: TrainingWindow, days: int
) -> DataFrame:
    """Forecast sales for ``days`` days after the training window and join the actual sales."""
    day_index = F.col("number")
    horizon = model.withColumn(
        "number",
        F.explode(F.sequence(F.lit(window.count), F.lit(window.count + days - 1))),
    )
    predictions = horizon.select(
        *SERIES_KEYS,
        F.date_add(F.lit(str(window.first)), day_index).alias("day"),
        (F.get("levels", day_index % DAYS_PER_WEEK) + F.col("trend") * day_index).alias(
            "forecast_sales"
        ),
    )
    return predictions.join(daily_sales, [*SERIES_KEYS, "day"], "left").select(
        *SERIES_KEYS,
        F.col("day").alias("forecast_date"),
        "forecast_sales",
        or_zero("sales").alias("actual_sales"),
    )
