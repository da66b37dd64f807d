"""Jobs for reports, predictive models, audit views and row-level security."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.markers import UNKNOWN_MEMBER_ID
from tillhouse.plans.landing import Landing
from tillhouse.queries.scenario import AS_OF, build_single_load_warehouse
from tillhouse.reporting import audit, churn, forecast, sales, visibility
from tillhouse.reporting.star import LandedStarSchema, WarehouseStarSchema
from tillhouse.sources.folders import materialize
from tillhouse.sources.inputs import read_input
from tillhouse.sources.warehouse import Warehouse

FORECAST_TRAINING = forecast.TrainingWindow(date(2023, 1, 1), date(2024, 12, 13))
FORECAST_DAYS = 28
CHURN_CUTOFF = date(2024, 7, 1)
CHURN_HORIZON_DAYS = 180


def _build_landed_star(spark: SparkSession, data_dir: str) -> LandedStarSchema:
    return LandedStarSchema(Landing.from_folder(spark, data_dir))


def report_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales totals for the latest 31 days with sales."""
    return sales.daily_sales(_build_landed_star(spark, data_dir))


def report_recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales from the last 30 days with their customer, product and store keys."""
    return sales.get_recent_transactions(_build_landed_star(spark, data_dir), AS_OF)


def report_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by channel and product category."""
    return sales.aggregate_monthly_sales(_build_landed_star(spark, data_dir))


def report_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for every customer."""
    return sales.build_customer_360(_build_landed_star(spark, data_dir), AS_OF)


def report_fiscal_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by season and fiscal quarter. The fiscal year starts in April."""
    return sales.aggregate_sales_by_fiscal_season(_build_landed_star(spark, data_dir))


def report_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, then aggregate the fact table by quarter, store state and employee position."""
    star = WarehouseStarSchema(
        build_single_load_warehouse(
            Landing.from_folder(spark, data_dir, with_feed=True)
        )
    )
    return sales.aggregate_sales_by(
        star, "year_of_date", "quarter_of_year", "store_state", "employee_position"
    )


def forecast_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model per channel and category, and return a four-week forecast with actual sales."""
    sales_df = Landing.from_folder(spark, data_dir).sale_lines(
        *forecast.SERIES_KEYS, "transaction_dt", "total_sales"
    )
    daily_df = materialize(forecast.build_daily_series(sales_df))
    model_df = Warehouse.scratch(spark).keep(
        "sales_forecast_model", forecast.fit(daily_df, FORECAST_TRAINING)
    )
    return forecast.forecast(model_df, daily_df, FORECAST_TRAINING, FORECAST_DAYS)


def predict_customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a churn model, and return each customer's score with the actual churn label."""
    purchases_df = materialize(
        churn.count_daily_purchases(Landing.from_folder(spark, data_dir))
    )
    model_df = Warehouse.scratch(spark).keep(
        "churn_model", churn.train(purchases_df, CHURN_CUTOFF, CHURN_HORIZON_DAYS)
    )
    scored_df = churn.score(
        churn.build_labeled_customers(purchases_df, CHURN_CUTOFF, CHURN_HORIZON_DAYS),
        model_df,
    )
    return scored_df.select(
        "customer_id_nk", "line_count", "recency_days", "churned", "churn_score"
    )


def audit_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logged run for each procedure and table."""
    return audit.get_latest_runs(read_input(spark, data_dir, "etl_log"))


def audit_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each batch run with its step, file and error totals."""
    table_names = ("etl_batch_run", "etl_step_run", "etl_file_registry", "etl_log")
    return audit.summarize_batches(
        *(read_input(spark, data_dir, name) for name in table_names)
    )


def audit_restart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the restart point and recovery run for each failed or abandoned run."""
    return audit.find_restart_points(
        *(
            read_input(spark, data_dir, name)
            for name in ("etl_batch_run", "etl_step_run")
        )
    )


def approx_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and 95th percentile, and the maximum duration, of each load step."""
    return audit.estimate_step_durations(read_input(spark, data_dir, "etl_step_run"))


def _read_employee_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = "employee_id start_dt employee_src_id employee_position employee_salary is_active"
    return read_input(spark, data_dir, "prior_employees").select(*columns.split())


def visible_employee_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee versions visible to each employee session."""
    sessions_df = read_input(spark, data_dir, "app_sessions")
    return visibility.filter_visible_employees(
        sessions_df, _read_employee_versions(spark, data_dir)
    )


def visible_employee_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 employee versions visible to each employee session, for access auditing."""
    sessions_df = read_input(spark, data_dir, "app_sessions")
    return visibility.get_first_employees_per_session(
        sessions_df, _read_employee_versions(spark, data_dir)
    )


def visible_customer_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 prior customer records visible to each customer session, for access auditing."""
    customers_df = read_input(spark, data_dir, "prior_customers").select(
        "customer_id", "customer_id_nk", "address_id"
    )
    known_customers_df = customers_df.filter(F.col("customer_id") != UNKNOWN_MEMBER_ID)
    return visibility.get_first_customers_per_session(
        read_input(spark, data_dir, "app_sessions"), known_customers_df
    )


def visible_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles visible to each customer session, including address, city and state."""
    sessions_df = read_input(spark, data_dir, "app_sessions")
    return visibility.filter_visible_customers(
        sessions_df, _build_landed_star(spark, data_dir).customer_profiles()
    ).drop("customer_id_nk")


def visible_customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior sales visible to each customer session, and save the latest 20 per session for auditing."""
    sessions_df, customers_df, transactions_df = (
        read_input(spark, data_dir, name)
        for name in ("app_sessions", "prior_customers", "prior_transactions")
    )
    transactions_df = transactions_df.select(
        "row_sig", "transaction_id", "transaction_dt", "total_sales", "customer_id"
    )
    visible_df = materialize(
        visibility.filter_visible_transactions(
            sessions_df, customers_df, transactions_df
        ).drop("customer_id")
    )
    Warehouse.scratch(spark).keep(
        "access_evidence", visibility.get_latest_sales_per_session(visible_df)
    )
    return visible_df
