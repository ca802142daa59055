"""Payout job for branch offices, which upload their data as CSV files."""

from functools import partial

from pyspark.sql import DataFrame

from bonusbook.operators import incentives, ledger
from bonusbook.plans.concurrency import run_concurrently
from bonusbook.plans.staging import staged
from bonusbook.rules import Rules
from bonusbook.sources import uploads
from bonusbook.sources.datasets import EMPLOYEE_COLUMNS
from bonusbook.sources.tables import store_table


def run_branch_payouts(files_df: DataFrame, rules: Rules, folder: str) -> DataFrame:
    """Compute payouts from each file's latest version and return the stored totals per employee.

    Writes ``payouts``, ``employee_totals`` and a ``quarantine`` table of malformed lines.
    """
    lines_df = staged(
        uploads.parse_uploads(uploads.with_is_current(files_df).filter("is_current"))
    )
    entries_df = ledger.entries(uploads.lines_to_inputs(lines_df), rules)
    payouts_df, _ = run_concurrently(
        files_df.sparkSession,
        partial(store_table, entries_df, f"{folder}/payouts"),
        partial(store_table, uploads.rejected_lines(lines_df), f"{folder}/quarantine"),
    )
    employee_totals_df = incentives.by_employee(
        ledger.totals(payouts_df, *EMPLOYEE_COLUMNS), rules
    )
    return store_table(
        employee_totals_df.drop("avg_bonus_pct"), f"{folder}/employee_totals"
    )
