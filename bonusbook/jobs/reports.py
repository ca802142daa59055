"""Run validation, payouts, reconciliation and anomaly detection, storing a report for each."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.operators import (
    anomalies,
    incentives,
    ledger,
    reconciliation,
    validation,
)
from bonusbook.operators.pricing import with_bonus_and_variance
from bonusbook.plans.combine import cross_join_summaries
from bonusbook.plans.concurrency import run_once, run_concurrently
from bonusbook.plans.sizing import is_small, source_bytes
from bonusbook.plans.staging import staged
from bonusbook.rules import Rules
from bonusbook.settings import PLAIN_REPORT_BYTES
from bonusbook.sources.inputs import Inputs, read_inputs
from bonusbook.sources.reports import (
    ANOMALIES,
    INCENTIVES,
    RECONCILIATION,
    REPORTS,
    VALIDATION,
    ReportStore,
    Sections,
)

KEY_METRICS = (
    "total_employees",
    "grand_total_payout",
    "avg_bonus_pct",
    "pct_above_target",
    "total_missing_values",
    "total_duplicate_rows",
    "total_invalid_entries",
    "grand_variance",
    "overpaid_count",
    "underpaid_count",
    "total_anomalies",
    "high_count",
)


class PayoutRun:
    """Builds the selected reports concurrently. The ledger is built once and shared.

    Validation only reads the raw rows, so its findings never block the other stages.
    """

    def __init__(
        self, inputs: Inputs, rules: Rules, reports: Sequence[str] = REPORTS
    ) -> None:
        if unknown := set(reports) - set(REPORTS):
            raise ValueError(
                f"Unknown reports {sorted(unknown)}; choose from {REPORTS}."
            )
        self._spark = inputs.sales.sparkSession
        self._inputs = inputs
        self._rules = rules
        self._reports = reports
        self._sampled = run_once(self._sample_sales)
        self._ledger = run_once(self._build_ledger)
        self._subtotals = run_once(self._build_subtotals)
        self._irregular = run_once(self._find_irregular)

    def deliver_to(self, write: Callable[[str, Sections], None]) -> None:
        """Call ``write`` (e.g. ``ReportStore.write``) with each report's name and sections."""
        builders = {
            VALIDATION: self._validation,
            INCENTIVES: self._incentives,
            RECONCILIATION: self._reconciliation,
            ANOMALIES: self._anomalies,
        }

        def write_report(report: str) -> None:
            write(report, builders[report]())

        run_concurrently(
            self._spark, *(partial(write_report, report) for report in self._reports)
        )

    def _sample_sales(self) -> Inputs:
        """Sample sales for hot keys once for both validation and the ledger; return the inputs."""
        self._inputs.sales_load.hot_keys(["emp_id"])
        return self._inputs

    def _build_ledger(self) -> DataFrame:
        """Build the ledger with the columns the selected reports need, staging it if reused."""
        if ANOMALIES in self._reports or INCENTIVES in self._reports:
            return staged(
                anomalies.payout_history(self._sampled(), self._rules), compact=True
            )
        return ledger.entries(self._sampled(), self._rules)

    def _build_subtotals(self) -> ledger.Subtotals:
        # Count flagged rows instead of distinct IDs to avoid shuffling the ledger.
        paid_count = F.count_if("opens_month").alias("employees_paid")
        return ledger.staged_subtotals(
            self._entries(), *[paid_count] * (INCENTIVES in self._reports)
        )

    def _find_irregular(self) -> Inputs:
        """Return the inputs with only the sales that validation or anomaly detection itemizes."""
        sales = validation.irregular_sales(self._inputs.sales, self._rules)
        return replace(self._inputs, sales=sales if is_small(sales) else staged(sales))

    def _entries(self) -> DataFrame:
        return with_bonus_and_variance(self._ledger(), self._rules)

    def _validation(self) -> Sections:
        cell_counts, duplicate_groups = run_concurrently(
            self._spark,
            lambda: staged(validation.cell_counts(self._irregular(), self._rules)),
            lambda: staged(validation.duplicate_groups(self._sampled())),
        )
        return {
            "summary": validation.summary(cell_counts, duplicate_groups),
            "missing_values": validation.missing_profile(cell_counts),
            "duplicates/counts": validation.duplicate_counts(duplicate_groups),
            "duplicates/sample": validation.duplicate_sample(
                self._inputs, duplicate_groups
            ),
            "invalid_entries/counts": validation.invalid_counts(cell_counts),
            "invalid_entries/rows": validation.invalid_entries(
                self._irregular(), self._rules
            ),
        }

    def _incentives(self) -> Sections:
        employee_totals, month_totals = self._subtotals()
        return {
            "kpis": incentives.kpis(employee_totals, self._inputs.employees),
            "by_employee": incentives.by_employee(
                employee_totals, self._rules, stored=True
            ),
            "by_region": incentives.by_region(employee_totals),
            "by_month": incentives.by_month_of_totals(month_totals),
            "by_role": incentives.by_role(employee_totals),
            "detail_records": incentives.detail(self._entries()),
        }

    def _reconciliation(self) -> Sections:
        employee_totals, month_totals = self._subtotals()
        return {
            "summary": reconciliation.summary(employee_totals),
            "by_employee": reconciliation.by_employee(employee_totals, stored=True),
            "by_month": reconciliation.by_month(month_totals),
        }

    def _anomalies(self) -> Sections:
        flags = anomalies.build_anomaly_feed(
            anomalies.all_flags(self._ledger(), self._irregular(), self._rules)
        )
        return {"summary": anomalies.summary(flags), "anomalies": flags}


def write_reports(
    store: ReportStore, data_dir: str, rules: Rules, reports: Sequence[str] = REPORTS
) -> Inputs:
    """Rebuild the selected reports from ``data_dir`` and return the inputs read from it.

    All are invalidated first, so a failed run cannot leave a mix of stale and new reports.
    """
    store.withdraw(*reports)
    inputs = read_inputs(store.spark, data_dir)
    if VALIDATION in reports:
        store.quarantine(inputs.unreadable)
    is_large = source_bytes(inputs.sales) > PLAIN_REPORT_BYTES.of(store.spark)
    PayoutRun(inputs, rules, reports).deliver_to(partial(store.write, gzipped=is_large))
    return inputs


def read_summary_metrics(store: ReportStore) -> DataFrame:
    """Return a single row with all summary metrics from the four stored reports."""
    summaries = {report: store.summary(report) for report in REPORTS}
    summaries[ANOMALIES] = anomalies.flat_summary(summaries[ANOMALIES])
    return cross_join_summaries(*summaries.values())
