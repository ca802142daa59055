"""Merge batches and change feeds into stored tables. Reuse the same ``output_dir`` to resume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bonusbook.incremental.merged_table import MergeOnReadTable
from bonusbook.incremental.stored_ledger import StoredLedger, split_by_submission
from bonusbook.operators import history, pay_runs
from bonusbook.operators.changes import (
    EMPLOYEE_CHANGES,
    SALES_CORRECTIONS,
    ChangeFeed,
    true_up,
)
from bonusbook.operators.cleaning import dedupe_first
from bonusbook.plans.staging import new_staging_path
from bonusbook.rules import DEFAULT_RULES, Rules
from bonusbook.sources.datasets import EMPLOYEES, SALES
from bonusbook.sources.filesystem import scratch_released
from bonusbook.sources.inputs import read_dataset, read_inputs
from bonusbook.sources.tables import read_table, store_table

# The ledger is closed at mid-year and at year end; a final batch handles late-arriving sales.
CLOSING_DATES = ("2025-07-01", "2026-01-01")


def incremental_incentives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    cutoffs: Sequence[str] = CLOSING_DATES,
) -> DataFrame:
    """Merge sales into a stored ledger in batches, skipping those already processed.

    Rerunning with the same ``output_dir`` ingests all new sales, however late they arrive.
    """
    inputs = read_inputs(spark, data_dir)
    ledger = StoredLedger(
        output_dir or new_staging_path(spark, "ledger"), inputs, rules
    )
    for batch_df in split_by_submission(inputs.sales, cutoffs):
        with scratch_released(spark):
            ledger.merge_unseen(batch_df)
    return ledger.entries().drop("region", "role")


def _merge(
    rows: DataFrame, feed: ChangeFeed, data_dir: str, output_dir: str | None
) -> DataFrame:
    spark = rows.sparkSession
    table = MergeOnReadTable(
        spark, output_dir or new_staging_path(spark, feed.table), feed
    )
    table.create_if_absent(rows)
    table.merge(read_table(spark, data_dir, feed.table))
    return table.rows()


def merge_sales_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the correction feed into a stored copy of the sales and return that table."""
    return _merge(
        read_dataset(spark, data_dir, SALES), SALES_CORRECTIONS, data_dir, output_dir
    )


def merge_employee_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge transfers, promotions, hires and departures into the stored master and return it."""
    employees = read_dataset(spark, data_dir, EMPLOYEES).dropna(subset="emp_id")
    master = dedupe_first(employees, ["emp_id"], "emp_row", EMPLOYEE_CHANGES.values)
    return _merge(master, EMPLOYEE_CHANGES, data_dir, output_dir)


def payout_true_up(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the back pay or clawback from sales corrections per employee and month."""
    corrections = read_table(spark, data_dir, SALES_CORRECTIONS.table)
    return true_up(read_inputs(spark, data_dir), corrections, rules)


def employee_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each employee's name, region and role."""
    employees = read_dataset(spark, data_dir, EMPLOYEES)
    changes = read_table(spark, data_dir, EMPLOYEE_CHANGES.table)
    base_dir = output_dir or new_staging_path(spark, "history")
    return store_table(
        history.employee_history(employees, changes), f"{base_dir}/employee_history"
    )


def monthly_pay_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write payments partitioned by run month, net of earlier overpayments."""
    corrections = read_table(spark, data_dir, SALES_CORRECTIONS.table)
    payments = pay_runs.monthly_pay_runs(
        read_inputs(spark, data_dir), corrections, rules
    )
    base_dir = output_dir or new_staging_path(spark, "payroll")
    return store_table(payments, f"{base_dir}/pay_runs", "run_month")
