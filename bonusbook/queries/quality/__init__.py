"""Data quality queries on the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from bonusbook.operators import (
    audit_trail,
    constraints,
    double_credits,
    repairs,
    sketches,
    validation,
)
from bonusbook.plans.staging import new_staging_path
from bonusbook.rules import DEFAULT_RULES, Rules
from bonusbook.sources.datasets import SALES
from bonusbook.sources.inputs import read_dataset, read_inputs
from bonusbook.sources.tables import store_table


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the three inputs."""
    cell_counts = validation.cell_counts(read_inputs(spark, data_dir), DEFAULT_RULES)
    return validation.missing_profile(cell_counts)


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows in each input."""
    return validation.duplicate_counts(
        validation.duplicate_groups(read_inputs(spark, data_dir))
    )


def duplicate_sample(
    spark: SparkSession, data_dir: str, size: int = validation.DUPLICATE_SAMPLE_SIZE
) -> DataFrame:
    """Return the first exact duplicate rows of each input, including original occurrences."""
    inputs = read_inputs(spark, data_dir)
    return validation.duplicate_sample(
        inputs, validation.duplicate_groups(inputs), size
    )


def invalid_entries(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all raw rows with a negative amount or an unknown region, role or month."""
    return validation.invalid_entries(read_inputs(spark, data_dir), rules)


def invalid_samples(
    spark: SparkSession,
    data_dir: str,
    size: int = validation.INVALID_SAMPLE_SIZE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the first violations of each validation rule, with the total count."""
    return validation.invalid_samples(read_inputs(spark, data_dir), rules, size)


def validation_checklist(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the count and the action taken for each of five data quality issue types."""
    inputs = read_inputs(spark, data_dir)
    counts = validation.cell_counts(inputs, rules)
    groups = validation.duplicate_groups(inputs)
    return validation.checklist(counts, groups, rules)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate or incomplete primary keys of each input."""
    return constraints.primary_key_violations(read_inputs(spark, data_dir))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the warehouse's NOT NULL constraints."""
    return constraints.not_null_violations(read_inputs(spark, data_dir))


def check_violations(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the regions, roles, sales and targets that violate a warehouse CHECK constraint."""
    return constraints.check_violations(read_inputs(spark, data_dir), rules)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales and targets with no match in the employee master."""
    return constraints.foreign_key_violations(read_inputs(spark, data_dir))


def sales_disposition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Label each raw sale as paid or with a rejection reason, and quarantine unpaid sales."""
    base_dir = output_dir or new_staging_path(spark, "disposition")
    paid, unpaid = audit_trail.sales_disposition(read_inputs(spark, data_dir), rules)
    return paid.unionByName(store_table(unpaid, f"{base_dir}/quarantine"))


def conflicting_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee-months with conflicting amounts, and whether a valid one is dropped."""
    return audit_trail.conflicting_submissions(read_dataset(spark, data_dir, SALES))


def coverage_gaps(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return employee-months that have no payout, with the reason and the expected payout."""
    return audit_trail.coverage_gaps(read_inputs(spark, data_dir), rules)


def repeated_payouts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sales paid repeatedly due to duplicate targets or employees, with the overpayment."""
    return audit_trail.repeated_payouts(read_inputs(spark, data_dir), rules)


def key_repairs(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    plan_year: int = repairs.PLAN_YEAR,
) -> DataFrame:
    """Return the corrected key and bonus for sales unpaid only due to a misspelled ID or month."""
    return repairs.key_repairs(read_inputs(spark, data_dir), rules, plan_year)


def frequent_submitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs with at least 0.1% of all sales, such as shared accounts or runaway clients."""
    return sketches.frequent_submitters(read_dataset(spark, data_dir, SALES))


def double_credited_sales(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return employee groups that repeatedly report matching amounts, and the affected bonus."""
    return double_credits.double_credited_sales(read_inputs(spark, data_dir), rules)
