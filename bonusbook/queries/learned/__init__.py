"""Model-based forecasting, imputation, segmentation and scoring."""

from pyspark.sql import DataFrame, SparkSession

from bonusbook.models import (
    estimates,
    sale_errors,
    seasonality,
    segments,
    unusual_payouts,
)
from bonusbook.models.profiles import employee_months
from bonusbook.rules import DEFAULT_RULES, Rules
from bonusbook.sources.datasets import SALES, TARGETS
from bonusbook.sources.inputs import read_dataset, read_inputs
from bonusbook.sources.tables import read_table


def _months(spark: SparkSession, data_dir: str) -> DataFrame:
    sales_df = read_dataset(spark, data_dir, SALES)
    return employee_months(sales_df, read_dataset(spark, data_dir, TARGETS))


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seasonality not captured by targets, controlling for each month's employee mix."""
    return seasonality.seasonal_factors(_months(spark, data_dir))


def payout_forecast(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, month: str = "Dec"
) -> DataFrame:
    """Forecast each employee's sales and bonus for a month, so that the cost can be accrued."""
    return estimates.forecast(_months(spark, data_dir), rules, month)


def impute_missing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute sales for months unpaid due to an invalid amount, to estimate what is still owed."""
    return estimates.impute(_months(spark, data_dir))


def attainment_segments(
    spark: SparkSession, data_dir: str, count: int = segments.SEGMENT_COUNT
) -> DataFrame:
    """Cluster employees by monthly attainment, to separate recurring patterns from real spikes."""
    return segments.attainment_segments(_months(spark, data_dir), count)


def sale_error_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sale's error probability with a model trained on audit results."""
    audits_df = read_table(spark, data_dir, "sale_audits")
    return sale_errors.score_sales(read_inputs(spark, data_dir), audits_df)


def learned_anomaly_score(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank payouts by an anomaly score that accounts for role, season, target and history."""
    return unusual_payouts.score_payouts(read_inputs(spark, data_dir), rules)
