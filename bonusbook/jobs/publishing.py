"""Publish stored reports as the four JSON documents that the dashboard loads.

Each document embeds the first page of each list. For a list ``NAME``, the sibling ``NAME_pages``
lists the remaining page files, each a single JSON object with a ``records`` array. Page files are
gzipped (``.json.gz``) if the stored list is. The documents themselves are never compressed.

Runs alternate between two folders, and ``current.json`` points to a folder only once it is fully
written. Readers that follow the pointer therefore see a complete run, even if the next one fails.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import getitem

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusbook.functions.money import total
from bonusbook.jobs.documents import (
    FILE_NAMES,
    Document,
    as_json,
    build_summary_document,
    validation_document,
)
from bonusbook.operators import validation
from bonusbook.operators.anomalies import ANOMALY_TYPES
from bonusbook.plans.combine import union_all
from bonusbook.plans.concurrency import run_concurrently
from bonusbook.plans.ordering import file_split, with_row_number_by_slice
from bonusbook.rules import DEFAULT_RULES
from bonusbook.sources import filesystem
from bonusbook.sources.datasets import DATASETS
from bonusbook.sources.reports import (
    ANOMALIES,
    GZIP_OPTIONS,
    INCENTIVES,
    RECONCILIATION,
    REPORTS,
    SECTION_SCHEMAS,
    VALIDATION,
    ReportStore,
    ReportUnavailableError,
    Sections,
    is_gzipped,
)

DEFAULT_PAGE_LENGTH = 5_000

_POINTER_FILE = "current.json"
_SLOTS = ("run-a", "run-b")
# The amount column used as the control total for each list in the ledger reports.
_LIST_AMOUNT_COLUMNS = {
    (INCENTIVES, "by_employee"): "total_payout",
    (INCENTIVES, "by_region"): "total_payout",
    (INCENTIVES, "by_role"): "total_payout",
    (INCENTIVES, "by_month"): "monthly_payout",
    (INCENTIVES, "detail_records"): "payout",
    (RECONCILIATION, "by_employee"): "total_variance",
    (RECONCILIATION, "by_month"): "total_variance",
}


def _file_write_order() -> Column:
    """Return a key that sorts a section's files in write order. Longer part numbers sort later."""
    return F.struct(F.length("_metadata.file_path"), file_split())


@dataclass(frozen=True)
class Publication:
    """The published documents under one output folder."""

    spark: SparkSession
    folder: str
    page_length: int = DEFAULT_PAGE_LENGTH

    def publish(self, store: ReportStore) -> None:
        """Write documents for the four complete stored reports and mark them as current."""
        sections = run_concurrently(
            self.spark, *(partial(store.read, report) for report in REPORTS)
        )
        slot = next(slot for slot in _SLOTS if slot != self._pointer().get("folder"))
        metadata = {"run_id": uuid.uuid4().hex}

        def write(report: str, report_sections: Sections) -> None:
            text = as_json(
                metadata
                | self._document(f"{self.folder}/{slot}", report, report_sections)
            )
            filesystem.write_text(
                self.spark, f"{self.folder}/{slot}/{FILE_NAMES[report]}", text
            )

        run_concurrently(
            self.spark, *(partial(write, *args) for args in zip(REPORTS, sections))
        )
        pointer = as_json(metadata | {"folder": slot})
        filesystem.write_text(self.spark, f"{self.folder}/{_POINTER_FILE}", pointer)

    def current_folder(self) -> str:
        """Return the document folder of the latest completed run."""
        if slot := self._pointer().get("folder"):
            return f"{self.folder}/{slot}"
        raise ReportUnavailableError(f"No documents are published in {self.folder}.")

    def contents(self) -> DataFrame:
        """Return the published row count and amount total per ``document`` and ``part``."""
        folder = self.current_folder()

        def summarize(
            report: str, part: str, df: DataFrame, amount_col: str
        ) -> DataFrame:
            return df.agg(
                F.lit(FILE_NAMES[report]).alias("document"),
                F.lit(part).alias("part"),
                F.count("*").alias("row_count"),
                total(amount_col).alias("amount_total"),
            )

        summaries = [
            summarize(
                report, name, self.read_list(folder, report, name, [name]), amount_col
            )
            for (report, name), amount_col in _LIST_AMOUNT_COLUMNS.items()
        ]
        anomalies_df = self.read_list(folder, ANOMALIES, "anomalies", ["anomalies"])
        for anomaly_type in ANOMALY_TYPES:
            filtered_df = anomalies_df.filter(
                F.col("anomaly_type") == anomaly_type.code
            )
            summaries.append(
                summarize(ANOMALIES, anomaly_type.code, filtered_df, "sales")
            )
        for dataset in DATASETS:
            for rule in validation.rule_failures(dataset, DEFAULT_RULES):
                key_path = ["invalid_entries", rule, "rows"]
                invalid_df = self.read_list(
                    folder, VALIDATION, "invalid_entries/rows", key_path
                )
                summaries.append(summarize(VALIDATION, rule, invalid_df, "sales"))
        return union_all(summaries)

    def read_list(
        self, folder: str, report: str, section: str, key_path: Sequence[str]
    ) -> DataFrame:
        """Read all pages of a document's list at ``key_path``, using the schema of ``section``."""
        *parent_keys, name = key_path
        path = f"{folder}/{FILE_NAMES[report]}"
        records_type = f"array<struct<{SECTION_SCHEMAS[report][section]}>>"
        schema = f"{name} {records_type}"
        for key in reversed(parent_keys):
            schema = f"{key} struct<{schema}>"
        first_page = self.spark.read.json(path, schema, mode="FAILFAST")
        page_dfs = [first_page.select(F.inline(".".join(key_path)))]
        parent = reduce(
            getitem, parent_keys, json.loads(filesystem.read_text(self.spark, path))
        )
        if page_paths := [f"{folder}/{page}" for page in parent[f"{name}_pages"]]:
            later_pages = self.spark.read.json(
                page_paths, f"records {records_type}", mode="FAILFAST"
            )
            page_dfs.append(later_pages.select(F.inline("records")))
        return union_all(page_dfs)

    def _pointer(self) -> Document:
        path = f"{self.folder}/{_POINTER_FILE}"
        text = (
            filesystem.read_text(self.spark, path)
            if filesystem.exists(self.spark, path)
            else ""
        )
        return json.loads(text or "{}")

    def _document(self, folder: str, report: str, sections: Sections) -> Document:
        if report == VALIDATION:
            return validation_document(
                sections,
                lambda _, rule, df: self._paged(folder, f"{report}/{rule}", "rows", df),
            )
        summary = build_summary_document(report, sections)
        list_names = [name for name in SECTION_SCHEMAS[report] if name not in summary]
        tasks = (
            partial(self._paged, folder, f"{report}/{n}", n, sections[n])
            for n in list_names
        )
        return reduce(dict.__or__, run_concurrently(self.spark, *tasks), summary)

    def _paged(
        self, folder: str, subdir: str, name: str, stored: DataFrame
    ) -> Document:
        """Return a list's first page and the paths of the later pages, which executors write."""
        keyed_df = stored.select(
            F.struct(*stored.columns).alias("record"),
            _file_write_order().alias("split"),
            F.monotonically_increasing_id().alias("serial"),
        )
        head = keyed_df.orderBy("split", "serial").take(self.page_length + 1)
        first_page, files = [
            row.record.asDict() for row in head[: self.page_length]
        ], []
        if len(head) > self.page_length:
            numbered_df = with_row_number_by_slice(
                stored, _file_write_order(), "number", compact=True
            )
            record = F.struct(*stored.columns).alias("record")
            records = F.sort_array(F.collect_list(F.struct("number", record)))["record"]
            pages_df = (
                numbered_df.withColumn(
                    "page", F.ceil(F.col("number") / self.page_length)
                )
                .filter(F.col("page") > 1)
                .repartitionByRange("page")
                .groupBy("page")
                .agg(records.alias("records"))
                .sortWithinPartitions("page")
            )
            compression = GZIP_OPTIONS if is_gzipped(stored) else {}
            writer = pages_df.write.options(
                maxRecordsPerFile=1, ignoreNullFields=False, **compression
            )
            writer.json(f"{folder}/{subdir}", mode="overwrite")
            files = filesystem.list_names_descending(
                self.spark, f"{folder}/{subdir}/part-*"
            )
        page_paths = [
            f"{subdir}/{file}" for file in sorted(files, key=_parse_part_file_name)
        ]
        return {name: first_page, f"{name}_pages": page_paths}


def _parse_part_file_name(file_name: str) -> tuple[int, int]:
    """Parse ``part-TASK-JOB-cNUMBER.json`` into its task ID and per-task file number."""
    _, task_id, *_, file_number = (
        file_name.removesuffix(".gz").removesuffix(".json").split("-")
    )
    return int(task_id), int(file_number.removeprefix("c"))
