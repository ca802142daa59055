"""Export each report as a nested JSON file small enough for a browser to load.

Each list is truncated in Spark before it is collected, and its total row count is included.
The stored reports retain all rows; use ``publishing`` for untruncated documents.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bonusbook.functions.months import month_number
from bonusbook.operators import validation
from bonusbook.operators.anomalies import ANOMALY_TYPES
from bonusbook.plans.concurrency import run_concurrently
from bonusbook.plans.ordering import Order
from bonusbook.sources import filesystem
from bonusbook.sources.datasets import DATASETS, Dataset
from bonusbook.sources.reports import (
    ANOMALIES,
    INCENTIVES,
    RECONCILIATION,
    SECTION_SCHEMAS,
    VALIDATION,
    Sections,
    summary_section,
)

DEFAULT_LIST_LENGTH = 500

FILE_NAMES = {
    VALIDATION: "validation_report.json",
    INCENTIVES: "incentives.json",
    RECONCILIATION: "reconciliation.json",
    ANOMALIES: "anomalies.json",
}

Document = dict[str, Any]


def as_json(value: Any) -> str:
    """Serialize a value to strict JSON, preserving decimal precision."""
    if isinstance(value, dict):
        return (
            "{"
            + ", ".join(f"{as_json(key)}: {as_json(value[key])}" for key in value)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ", ".join(map(as_json, value)) + "]"
    if isinstance(value, Decimal):
        return format(value, "f")
    return json.dumps(value, ensure_ascii=False, allow_nan=False)


def _collect_top_records(
    rows: DataFrame, order: Order, length: int, *columns: str
) -> list[Document]:
    """Collect ``columns`` (default: all) of the top ``length`` rows; row values break ties."""
    top_df = rows.orderBy(*order, *rows.columns).limit(length)
    return [row.asDict() for row in top_df.select(*(columns or rows.columns)).collect()]


def _build_missing_values_section(profile_rows: list[Row]) -> Document:
    section = {
        dataset.name: {"total_missing": 0, "by_column": {}} for dataset in DATASETS
    }
    for row in sorted(row for row in profile_rows if row.missing):
        section[row.dataset]["total_missing"] = row.total_missing
        section[row.dataset]["by_column"][row.column_name] = row.missing
    return section


def _build_duplicates_section(sections: Sections) -> Document:
    counts = dict(sections["duplicates/counts"].collect())
    section: Document = {}
    for dataset in DATASETS:
        section[dataset.name] = counts[dataset.name]
        if counts[dataset.name]:
            sample_df = dataset.from_common_layout(sections["duplicates/sample"])
            section[f"{dataset.name}_sample"] = _collect_top_records(
                sample_df,
                [dataset.row_id],
                validation.DUPLICATE_SAMPLE_SIZE,
                *dataset.columns,
            )
    return section


def build_summary_document(report: str, sections: Sections) -> Document:
    """Build a document containing only the report's summary."""
    name = summary_section(report)
    return {name: sections[name].first().asDict(recursive=True)}


def validation_document(
    sections: Sections, format_violations: Callable[[Dataset, str, DataFrame], Document]
) -> Document:
    """Nest the validation report by table and rule, calling ``format_violations`` for each rule."""
    counts = dict(sections["invalid_entries/counts"].collect())

    def build_rule_entry(dataset: Dataset, rule: str) -> tuple[str, Document]:
        violations_df = sections["invalid_entries/rows"].filter(F.col("rule") == rule)
        return rule, {"count": counts[rule]} | format_violations(
            dataset, rule, violations_df
        )

    rules = (
        (dataset, rule)
        for dataset in DATASETS
        for rule in validation.rule_names(dataset)
    )
    tasks = (
        partial(build_rule_entry, dataset, rule)
        for dataset, rule in rules
        if rule in counts
    )
    return build_summary_document(VALIDATION, sections) | {
        "missing_values": _build_missing_values_section(
            sections["missing_values"].collect()
        ),
        "duplicates": _build_duplicates_section(sections),
        "invalid_entries": dict(
            run_concurrently(sections["summary"].sparkSession, *tasks)
        ),
    }


def _build_anomaly_document(sections: Sections, length: int) -> Document:
    """Build the anomaly document, limiting rows per type so that rare types are still included."""
    document = build_summary_document(ANOMALIES, sections)
    anomalies_df = sections["anomalies"]
    per_type_dfs = (
        anomalies_df.filter(F.col("anomaly_type") == anomaly_type.code)
        for anomaly_type in ANOMALY_TYPES
    )
    tasks = (
        partial(_collect_top_records, df, [F.abs("sales").desc()], length)
        for df in per_type_dfs
    )
    return document | {
        "anomalies_count": document["summary"]["total_anomalies"],
        "counts_by_type": {
            anomaly_type.code: document["summary"][anomaly_type.count_name]
            for anomaly_type in ANOMALY_TYPES
        },
        "anomalies": [
            record
            for records in run_concurrently(anomalies_df.sparkSession, *tasks)
            for record in records
        ],
    }


def _get_list_sort_orders(report: str) -> dict[str, Order]:
    """Return the sort order for each list in a ledger report, most relevant rows first."""
    return {
        INCENTIVES: {
            "by_employee": [F.desc("total_payout")],
            "by_region": ["position"],
            "by_month": ["position"],
            "by_role": ["role"],
            "detail_records": ["emp_id", month_number().asc_nulls_last()],
        },
        RECONCILIATION: {
            "by_employee": [F.abs("total_variance").desc()],
            "by_month": ["position"],
        },
    }[report]


def build_document(
    report: str, sections: Sections, length: int = DEFAULT_LIST_LENGTH
) -> Document:
    """Build a nested document with at most ``length`` records per list, rule or anomaly type."""

    def collect_violations(
        dataset: Dataset, _: str, violations_df: DataFrame
    ) -> Document:
        return {
            "rows": _collect_top_records(
                violations_df, ["row_id"], length, *dataset.columns
            )
        }

    def collect_section(name: str, order: Order) -> Document:
        df = sections[name]
        return {
            f"{name}_count": df.count(),
            name: _collect_top_records(df, order, length),
        }

    if report == VALIDATION:
        return validation_document(sections, collect_violations)
    if report == ANOMALIES:
        return _build_anomaly_document(sections, length)
    document = build_summary_document(report, sections)
    tasks = (
        partial(collect_section, name, order)
        for name, order in _get_list_sort_orders(report).items()
    )
    for section in run_concurrently(sections["by_month"].sparkSession, *tasks):
        document |= section
    return document


@dataclass(frozen=True)
class DocumentStore:
    """Reads and writes the four JSON report documents in an output folder."""

    spark: SparkSession
    folder: str
    list_length: int = DEFAULT_LIST_LENGTH

    def path(self, report: str) -> str:
        """Return the file path of a report's document."""
        return f"{self.folder}/{FILE_NAMES[report]}"

    def write(self, report: str, sections: Sections) -> None:
        """Overwrite a report's document, serializing amounts as plain JSON numbers."""
        text = as_json(build_document(report, sections, self.list_length))
        filesystem.write_text(self.spark, self.path(report), text)

    def read_texts(self) -> DataFrame:
        """Read each stored document as raw text into ``file_name`` and ``document`` columns."""
        files_df = self.spark.read.text(
            [self.path(report) for report in FILE_NAMES], wholetext=True
        )
        return files_df.select("_metadata.file_name", F.col("value").alias("document"))

    def read_list(self, report: str, name: str) -> DataFrame:
        """Read one list from a ledger report as typed records. Supports multiline JSON."""
        schema = f"{name} array<struct<{SECTION_SCHEMAS[report][name]}>>"
        document_df = self.spark.read.json(
            self.path(report), schema, multiLine=True, mode="FAILFAST"
        )
        return document_df.select(F.inline(name))
