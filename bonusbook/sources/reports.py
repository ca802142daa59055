"""Storage for the four reports, as one JSON Lines directory per report section.

JSON repeats the column names in every record, so large runs gzip their detail sections.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from bonusbook.functions.money import MONEY_TYPE, RATE_TYPE
from bonusbook.plans.concurrency import run_concurrently
from bonusbook.sources import filesystem

_log = logging.getLogger(__name__)

VALIDATION = "validation"
INCENTIVES = "incentives"
RECONCILIATION = "reconciliation"
ANOMALIES = "anomalies"

_EMPLOYEE_SCHEMA = "emp_id string, name string, region string, role string"
_PAID_MONTH_SCHEMA = (
    f"{_EMPLOYEE_SCHEMA}, month string, sales {MONEY_TYPE}, target {MONEY_TYPE}"
)

# The sections of each report and their schemas. The first is the report's one-row summary.
SECTION_SCHEMAS = {
    VALIDATION: {
        "summary": (
            "total_missing_values bigint, total_duplicate_rows bigint, "
            "total_invalid_entries bigint, overall_status string"
        ),
        "missing_values": (
            "dataset string, column_name string, missing bigint, total_missing bigint"
        ),
        "duplicates/counts": "dataset string, duplicates bigint",
        "duplicates/sample": (
            f"dataset string, position int, row_id bigint, {_EMPLOYEE_SCHEMA}, month string, "
            f"amount {MONEY_TYPE}"
        ),
        "invalid_entries/counts": "rule string, count bigint",
        "invalid_entries/rows": (
            f"rule string, row_id bigint, {_EMPLOYEE_SCHEMA}, month string, sales {MONEY_TYPE}"
        ),
    },
    INCENTIVES: {
        "kpis": (
            f"grand_total_payout {MONEY_TYPE}, grand_total_sales {MONEY_TYPE}, avg_bonus_pct double, "
            "pct_above_target double, total_employees bigint, months_analyzed bigint"
        ),
        "by_employee": (
            f"{_EMPLOYEE_SCHEMA}, total_sales {MONEY_TYPE}, total_target {MONEY_TYPE}, total_payout {MONEY_TYPE}, "
            "months_above bigint, avg_bonus_pct double"
        ),
        "by_region": (
            f"region string, headcount bigint, total_sales {MONEY_TYPE}, total_payout {MONEY_TYPE}, "
            "position int"
        ),
        "by_month": (
            f"month string, monthly_sales {MONEY_TYPE}, monthly_payout {MONEY_TYPE}, employees_paid bigint, "
            "position int"
        ),
        "by_role": f"role string, headcount bigint, total_payout {MONEY_TYPE}, avg_bonus_pct double",
        "detail_records": f"{_PAID_MONTH_SCHEMA}, bonus_pct {RATE_TYPE}, payout {MONEY_TYPE}, hit_target boolean",
    },
    RECONCILIATION: {
        "summary": (
            f"grand_actual_payout {MONEY_TYPE}, grand_expected_payout {MONEY_TYPE}, grand_variance {MONEY_TYPE}, "
            "overpaid_count bigint, underpaid_count bigint, exact_count bigint"
        ),
        "by_employee": (
            f"{_EMPLOYEE_SCHEMA}, total_actual_payout {MONEY_TYPE}, total_expected_payout {MONEY_TYPE}, "
            f"total_variance {MONEY_TYPE}, variance_pct double, status string"
        ),
        "by_month": (
            f"month string, total_actual {MONEY_TYPE}, total_expected {MONEY_TYPE}, total_variance {MONEY_TYPE}, "
            "position int"
        ),
    },
    ANOMALIES: {
        "summary": (
            "total_anomalies bigint, payout_outliers bigint, mom_spikes bigint, "
            "missing_values bigint, negative_sales bigint, "
            "severity_breakdown struct<HIGH: bigint, MEDIUM: bigint, LOW: bigint>"
        ),
        "anomalies": (
            f"{_PAID_MONTH_SCHEMA}, payout {MONEY_TYPE}, anomaly_type string, anomaly_detail string, "
            "severity string"
        ),
    },
}
REPORTS = tuple(SECTION_SCHEMAS)
# A marker file in each report directory records whether the report is safe to read.
_STATE_FILE = "_STATE"
_WITHDRAWN = "withdrawn"
_COMPLETE = "complete"
# The section that stores malformed lines from CSV inputs.
_QUARANTINE_SECTION = (VALIDATION, "quarantine")
_UNREADABLE_LINES_SCHEMA = "dataset string, row_id bigint, status string, line string"
# Higher compression levels are much slower for little gain.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}
# Gzip is not splittable, so a single task has to read each file.
_MAX_RECORDS_PER_GZIP_FILE = 250_000

Sections = Mapping[str, DataFrame]


class ReportUnavailableError(RuntimeError):
    """A stored report is missing, partially written or cannot be parsed."""


def summary_section(report: str) -> str:
    """Return the name of a report's one-row summary section."""
    return next(iter(SECTION_SCHEMAS[report]))


def is_gzipped(stored: DataFrame) -> bool:
    """Return whether any input file of a stored section is gzipped."""
    return any(file.endswith(".gz") for file in stored.inputFiles())


@dataclass(frozen=True)
class ReportStore:
    """Reads and writes the reports under one output directory."""

    spark: SparkSession
    folder: str

    def path(self, report: str, section: str) -> str:
        """Return the path of a report section."""
        return f"{self.folder}/{report}/{section}"

    def withdraw(self, *reports: str) -> None:
        """Invalidate the reports so that readers reject them until they are rewritten."""
        for report in reports:
            filesystem.write_text(
                self.spark, self.path(report, _STATE_FILE), _WITHDRAWN
            )

    def write(self, report: str, sections: Sections, *, gzipped: bool = False) -> None:
        """Overwrite a report. The summary stays uncompressed even if ``gzipped`` is set.

        The report is invalidated first and marked complete last, so an interrupted run leaves
        a report that readers reject rather than a stale summary alongside new rows.
        """
        self.withdraw(report)
        summary, *detail_sections = SECTION_SCHEMAS[report]
        write_section = partial(self._write_section, report)
        detail_writes = (
            partial(write_section, name, sections[name], gzipped)
            for name in detail_sections
        )
        run_concurrently(
            self.spark,
            *detail_writes,
            partial(write_section, summary, sections[summary]),
        )
        filesystem.write_text(self.spark, self.path(report, _STATE_FILE), _COMPLETE)
        _log.info("Wrote the %s report to %s", report, self.folder)

    def quarantine(self, lines: DataFrame | None) -> None:
        """Quarantine malformed CSV lines, overwriting those from any previous run."""
        if lines is not None:
            self._write_section(
                *_QUARANTINE_SECTION,
                lines.select("dataset", "row_id", "status", "line"),
            )
        elif filesystem.exists(self.spark, self.path(*_QUARANTINE_SECTION)):
            self._write_section(*_QUARANTINE_SECTION, self.spark.range(0))

    def quarantined(self) -> DataFrame:
        """Read the lines quarantined by the last CSV validation, with their rejection reasons."""
        return self.spark.read.json(
            self.path(*_QUARANTINE_SECTION), _UNREADABLE_LINES_SCHEMA, mode="FAILFAST"
        )

    def summary(self, report: str) -> DataFrame:
        """Return a report's one-row summary after checking that it exists and is readable."""
        path = self.path(report, summary_section(report))
        state_path = self.path(report, _STATE_FILE)
        has_state = filesystem.exists(self.spark, state_path)
        if has_state and filesystem.read_text(self.spark, state_path) != _COMPLETE:
            raise ReportUnavailableError(
                f"The {report} report is incomplete at {path}."
            )
        if not filesystem.exists(self.spark, path):
            raise ReportUnavailableError(
                f"The {report} report is missing from {self.folder}."
            )
        summary = self._read_section(report, summary_section(report))
        try:
            summary_rows = summary.take(2)
        except (PySparkException, Py4JJavaError) as error:
            raise ReportUnavailableError(
                f"The {report} report is unreadable at {path}."
            ) from error
        if len(summary_rows) != 1 or summary_rows[0][0] is None:
            raise ReportUnavailableError(
                f"The {report} report is incomplete at {path}."
            )
        return summary

    def read(self, report: str) -> Sections:
        """Read all sections of a complete report."""
        self.summary(report)
        return {
            section: self._read_section(report, section)
            for section in SECTION_SCHEMAS[report]
        }

    def _write_section(
        self, report: str, section: str, df: DataFrame, gzipped: bool = False
    ) -> None:
        options = (
            GZIP_OPTIONS | {"maxRecordsPerFile": _MAX_RECORDS_PER_GZIP_FILE}
            if gzipped
            else {}
        )
        writer = df.write.options(ignoreNullFields=False, **options)
        writer.json(self.path(report, section), mode="overwrite")

    def _read_section(self, report: str, section: str) -> DataFrame:
        schema = SECTION_SCHEMAS[report][section]
        return self.spark.read.json(self.path(report, section), schema, mode="FAILFAST")
