"""Queries for the payout ledger, its totals and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from bonusbook.operators import cleaning, incentives, ledger, multi_year, reconciliation
from bonusbook.rules import DEFAULT_RULES, Rules
from bonusbook.sources.datasets import SALES
from bonusbook.sources.inputs import read_dataset, read_inputs
from bonusbook.sources.tables import read_table


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid sales amount per employee and month, as required to compute payouts."""
    return cleaning.clean_sales(read_dataset(spark, data_dir, SALES))


def incentive_detail(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ledger, with the rate and bonus for each paid employee-month."""
    return incentives.detail(ledger.entries(read_inputs(spark, data_dir), rules))


def incentives_by_employee(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each employee's annual sales, target and bonus, highest bonus first."""
    totals_df = ledger.employee_totals(read_inputs(spark, data_dir), rules)
    return incentives.by_employee(totals_df, rules)


def incentives_by_region(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return headcount, sales and bonus cost per region, highest cost first."""
    return incentives.by_region(
        ledger.employee_totals(read_inputs(spark, data_dir), rules)
    )


def incentives_by_month(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sales and bonus cost per month."""
    return incentives.by_month(ledger.entries(read_inputs(spark, data_dir), rules))


def incentives_by_role(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return headcount, bonus cost and mean bonus rate per role."""
    return incentives.by_role(
        ledger.employee_totals(read_inputs(spark, data_dir), rules)
    )


def top_performers(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    count: int = incentives.TOP_COUNT,
) -> DataFrame:
    """Return the employees with the highest annual bonus."""
    totals_df = ledger.employee_totals(read_inputs(spark, data_dir), rules)
    return incentives.top_performers(totals_df, count)


def recon_detail(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile actual and expected bonus for each paid employee-month."""
    return reconciliation.detail(ledger.entries(read_inputs(spark, data_dir), rules))


def recon_by_employee(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile actual and expected annual bonus per employee, largest variance first."""
    return reconciliation.by_employee(
        ledger.employee_totals(read_inputs(spark, data_dir), rules)
    )


def recon_by_month(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile actual and expected bonus cost per month."""
    entries_df = ledger.entries(read_inputs(spark, data_dir), rules)
    return reconciliation.by_month(ledger.totals(entries_df, "month"))


def multi_year_payouts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute supplier bonuses and spikes from order lines, using prior-year sales as targets."""
    line_items_df = read_table(spark, data_dir, "lineitem")
    monthly_sales_df = multi_year.monthly_sales(
        line_items_df, "l_suppkey", "l_shipdate", "l_extendedprice"
    )
    return multi_year.payouts_against_last_year(monthly_sales_df, "l_suppkey", rules)
