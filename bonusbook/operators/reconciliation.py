"""Reconcile actual bonuses against the expected bonuses derived from targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.money import percent, total
from bonusbook.operators.incentives import in_calendar_order
from bonusbook.operators.ledger import sort_by_metric_desc, listed_employees
from bonusbook.sources.datasets import EMPLOYEE_COLUMNS


def detail(entries: DataFrame) -> DataFrame:
    """Compare the actual and expected bonus for each ledger row."""
    return entries.select(
        *EMPLOYEE_COLUMNS,
        "month",
        "sales",
        "target",
        F.col("payout").alias("actual_payout"),
        "expected_payout",
        "variance",
        percent(F.col("variance"), F.col("expected_payout")).alias("variance_pct"),
    )


def by_employee(employee_totals: DataFrame, *, stored: bool = False) -> DataFrame:
    """Return annual variance per employee, largest magnitude first. Zero is labelled UNDERPAID."""
    variance = F.col("total_variance")
    annual_totals = listed_employees(employee_totals).select(
        *EMPLOYEE_COLUMNS,
        F.col("total_payout").alias("total_actual_payout"),
        F.col("total_expected").alias("total_expected_payout"),
        variance,
        percent(variance, F.col("total_expected")).alias("variance_pct"),
        F.when(variance > 0, "OVERPAID").otherwise("UNDERPAID").alias("status"),
    )
    return sort_by_metric_desc(annual_totals, F.abs(variance), stored=stored)


def by_month(month_totals: DataFrame) -> DataFrame:
    """Return actual and expected cost per month. Rows with a null target add to actual cost only."""
    monthly_summary = month_totals.select(
        "month",
        F.col("total_payout").alias("total_actual"),
        "total_expected",
        "total_variance",
    )
    return in_calendar_order(monthly_summary.fillna(0))


def summary(employee_totals: DataFrame) -> DataFrame:
    """Compute grand totals for the listed employees and count them by variance sign."""
    variance = F.col("total_variance")
    return listed_employees(employee_totals).agg(
        total("total_payout").alias("grand_actual_payout"),
        total("total_expected").alias("grand_expected_payout"),
        total(variance).alias("grand_variance"),
        F.count_if(variance > 0).alias("overpaid_count"),
        F.count_if(variance < 0).alias("underpaid_count"),
        F.count_if(variance == 0).alias("exact_count"),
    )
