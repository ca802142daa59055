"""Tests for stored reports and JSON documents: contents, reruns and failure recovery."""

import gzip
import json
import shutil
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bonusbook.jobs.documents import DocumentStore, as_json
from bonusbook.jobs.publishing import Publication
from bonusbook.jobs.reports import PayoutRun
from bonusbook.queries import browsing, files, reports
from bonusbook.settings import PLAIN_REPORT_BYTES
from bonusbook.sources.reports import (
    ANOMALIES,
    INCENTIVES,
    RECONCILIATION,
    SECTION_SCHEMAS,
    VALIDATION,
    ReportStore,
    ReportUnavailableError,
)
from tests.support.compare import to_multiset, expected_rows
from tests.support.failures import SimulatedStop
from tests.support.tables import tables_from_months, write_tables


@pytest.fixture(scope="module")
def store(spark, dirty_dir, example_dir, tmp_path_factory):
    """Report store for the dirty dataset, overwriting an earlier run on different inputs."""
    report_dir = str(tmp_path_factory.mktemp("reports"))
    reports.full_payout_run(spark, example_dir, report_dir)
    reports.full_payout_run(spark, dirty_dir, report_dir)
    return ReportStore(spark, report_dir)


@pytest.fixture
def spare_store(store, tmp_path):
    """Copy of the report store that a test can safely modify or corrupt."""
    return ReportStore(
        store.spark, str(shutil.copytree(store.folder, tmp_path / "copy"))
    )


@pytest.mark.parametrize(
    ("report", "section", "query"),
    [
        (VALIDATION, "summary", "validation_report"),
        (VALIDATION, "missing_values", "missing_profile"),
        (VALIDATION, "duplicates/counts", "duplicate_counts"),
        (VALIDATION, "duplicates/sample", "duplicate_sample"),
        (VALIDATION, "invalid_entries/rows", "invalid_entries"),
        (INCENTIVES, "kpis", "incentive_report"),
        (INCENTIVES, "by_employee", "incentives_by_employee"),
        (INCENTIVES, "by_region", "incentives_by_region"),
        (INCENTIVES, "by_month", "incentives_by_month"),
        (INCENTIVES, "by_role", "incentives_by_role"),
        (INCENTIVES, "detail_records", "incentive_detail"),
        (RECONCILIATION, "summary", "reconciliation_report"),
        (RECONCILIATION, "by_employee", "recon_by_employee"),
        (RECONCILIATION, "by_month", "recon_by_month"),
        (ANOMALIES, "anomalies", "anomaly_feed"),
    ],
)
def test_section_contains_rows_from_latest_run(
    store, dirty_dir, report, section, query
):
    section_df = reports.stored_section(store.spark, store.folder, report, section)
    assert to_multiset(section_df) == expected_rows(query, dirty_dir)


def test_invalid_entry_counts_match_rows_per_rule(store):
    sections = store.read(VALIDATION)
    counts_df = sections["invalid_entries/rows"].groupBy("rule").count()
    assert to_multiset(sections["invalid_entries/counts"]) == to_multiset(counts_df)


def test_files_are_strict_json_with_explicit_nulls(store):
    for report in SECTION_SCHEMAS:
        for section, section_df in store.read(report).items():
            part_files = Path(store.path(report, section)).glob("*.json")
            lines = [
                line for part in part_files for line in part.read_bytes().splitlines()
            ]
            records = [json.loads(line, parse_constant=pytest.fail) for line in lines]
            assert {tuple(record) for record in records} == {tuple(section_df.columns)}


def test_stored_anomalies_are_filtered_by_severity(spark, store):
    def read_anomalies(severity):
        return to_multiset(reports.stored_anomalies(spark, store.folder, severity))

    assert {anomaly[-1] for anomaly in read_anomalies("LOW")} == {"LOW"}
    assert read_anomalies("HIGH") + read_anomalies("MEDIUM") + read_anomalies(
        "LOW"
    ) == read_anomalies("ALL")
    with pytest.raises(ValueError, match="severity"):
        read_anomalies("high")


def test_full_run_computes_example_kpis_from_csv(spark, example_dir, tmp_path):
    files.csv_sink(spark, example_dir, str(tmp_path))
    assert reports.full_payout_run(spark, str(tmp_path)).first().asDict() == {
        "total_employees": 3,
        "grand_total_payout": 633,
        "avg_bonus_pct": 7.1,
        "pct_above_target": 42.9,
        "total_missing_values": 2,
        "total_duplicate_rows": 1,
        "total_invalid_entries": 3,
        "grand_variance": 338,
        "overpaid_count": 1,
        "underpaid_count": 0,
        "total_anomalies": 3,
        "high_count": 1,
    }


def test_standalone_stage_writes_only_its_report(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", **tables_from_months(("E1", "Jan", 5, 5))
    )
    summary_df = reports.validation_report(spark, data_dir, str(tmp_path / "out"))
    assert summary_df.first() == (0, 0, 0, "CLEAN")
    assert [path.name for path in (tmp_path / "out").iterdir()] == [VALIDATION]
    with pytest.raises(ReportUnavailableError, match="incentives report is missing"):
        reports.stored_dashboard(spark, str(tmp_path / "out"))


def test_error_identifies_unreadable_report(spark, spare_store):
    # Simulate corruption with a truncated JSON part file.
    Path(spare_store.path(ANOMALIES, "summary"), "part-damaged.json").write_text(
        '{"total_an'
    )
    with pytest.raises(ReportUnavailableError, match="anomalies report is unreadable"):
        reports.stored_dashboard(spark, spare_store.folder)


def test_partially_written_report_is_rejected_until_rerun(
    spark, spare_store, example_dir
):
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("string").alias("month")
    )
    sections = {
        **spare_store.read(RECONCILIATION),
        "by_employee": failing_df,
        "by_month": failing_df,
    }
    with pytest.raises(PySparkException, match="disk full"):
        spare_store.write(RECONCILIATION, sections)
    with pytest.raises(
        ReportUnavailableError, match="reconciliation report is incomplete"
    ):
        reports.stored_dashboard(spark, spare_store.folder)

    reports.reconciliation_report(spark, example_dir, spare_store.folder)
    assert (
        reports.stored_dashboard(spark, spare_store.folder).first().grand_variance
        == "+$338"
    )


@pytest.fixture(scope="module")
def documents(spark, example_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("documents"))
    rows = reports.report_documents(
        spark, example_dir, output_dir, list_length=2
    ).collect()
    return {file_name: json.loads(text) for file_name, text in rows}


def test_validation_document_is_nested_by_table_and_rule(documents):
    duplicate_sale = {"emp_id": "A1", "month": "Apr", "sales": 3130}
    document = documents["validation_report.json"]
    assert document["summary"]["overall_status"] == "ISSUES FOUND"
    assert document["missing_values"] == {
        "employees": {"total_missing": 1, "by_column": {"region": 1}},
        "sales": {"total_missing": 1, "by_column": {"sales": 1}},
        "targets": {"total_missing": 0, "by_column": {}},
    }
    assert document["duplicates"] == {
        "employees": 0,
        "sales": 1,
        "sales_sample": [duplicate_sale, duplicate_sale],
        "targets": 0,
    }
    assert document["invalid_entries"]["invalid_roles"] == {"count": 0, "rows": []}
    assert document["invalid_entries"]["invalid_regions"] == {
        "count": 1,
        "rows": [{"emp_id": "A3", "name": "Cy", "region": None, "role": "AE"}],
    }


def test_long_lists_are_truncated_and_keep_total_counts(documents):
    incentives = documents["incentives.json"]
    anomalies = documents["anomalies.json"]
    assert (incentives["detail_records_count"], len(incentives["detail_records"])) == (
        7,
        2,
    )
    assert [record["month"] for record in incentives["by_month"]] == ["Jan", "Feb"]
    assert anomalies["summary"]["severity_breakdown"] == {
        "HIGH": 1,
        "MEDIUM": 1,
        "LOW": 1,
    }
    assert [anomaly["severity"] for anomaly in anomalies["anomalies"]] == [
        "MEDIUM",
        "LOW",
        "HIGH",
    ]


def test_reads_list_from_multiline_json(spark, documents, example_dir, tmp_path):
    text = json.dumps(documents["reconciliation.json"], indent=2)
    (tmp_path / "reconciliation.json").write_text(text)
    df = DocumentStore(spark, str(tmp_path)).read_list(RECONCILIATION, "by_employee")
    assert to_multiset(df) == expected_rows("recon_by_employee", example_dir)


def test_empty_inputs_produce_documents_with_empty_lists(spark, empty_dir):
    json_by_file = dict(reports.report_documents(spark, empty_dir).collect())
    incentives = json.loads(json_by_file["incentives.json"])
    assert (incentives["kpis"]["avg_bonus_pct"], incentives["by_employee"]) == (
        None,
        [],
    )


def test_list_limit_applies_per_anomaly_type(spark, store, dirty_dir, tmp_path):
    DocumentStore(spark, str(tmp_path), list_length=3).write(
        ANOMALIES, store.read(ANOMALIES)
    )
    document = json.loads((tmp_path / "anomalies.json").read_text(encoding="utf-8"))
    type_counts = to_multiset(
        (row[-3],) for row in expected_rows("anomaly_feed", dirty_dir).elements()
    )
    assert document["counts_by_type"] == {
        code: count for (code,), count in type_counts.items()
    }
    listed_types = [anomaly["anomaly_type"] for anomaly in document["anomalies"]]
    assert listed_types == [
        code for code in document["counts_by_type"] for _ in range(3)
    ]


def test_json_preserves_precision_of_large_decimals():
    assert (
        as_json([Decimal("175000000000000.01"), None]) == "[175000000000000.01, null]"
    )


def test_failure_before_write_invalidates_stale_reports(
    spark, spare_store, example_dir
):
    with mock.patch.object(PayoutRun, "_build_ledger", side_effect=SimulatedStop):
        with pytest.raises(SimulatedStop):
            reports.full_payout_run(spark, example_dir, spare_store.folder)
    with pytest.raises(ReportUnavailableError, match="incentives report is incomplete"):
        reports.stored_dashboard(spark, spare_store.folder)
    with pytest.raises(ReportUnavailableError, match="incentives report is incomplete"):
        browsing.stored_employees(spark, spare_store.folder)


def test_top_performers_are_read_only_from_stored_report(spark, store, dirty_dir):
    top_df = browsing.stored_employees(spark, store.folder, count=10)
    assert to_multiset(row[:-2] for row in top_df.collect()) == expected_rows(
        "top_performers", dirty_dir
    )
    assert all(store.folder in file for file in top_df.inputFiles())


def test_published_lists_remain_complete_and_ordered_after_failed_run(
    spark, store, tmp_path
):
    def parse_json(text):
        return json.loads(text, parse_float=Decimal)

    def read_published_pages(report, section):
        run_dir = (
            tmp_path / parse_json((tmp_path / "current.json").read_bytes())["folder"]
        )
        document = parse_json((run_dir / f"{report}.json").read_bytes())
        page_paths = document[f"{section}_pages"]
        pages = [
            parse_json((run_dir / path).read_bytes())["records"] for path in page_paths
        ]
        return [document[section], *pages]

    publication = Publication(spark, str(tmp_path), page_length=30)
    publication.publish(store)
    with mock.patch(
        "bonusbook.jobs.publishing.validation_document", side_effect=SimulatedStop
    ):
        with pytest.raises(SimulatedStop):
            Publication(spark, str(tmp_path)).publish(store)

    for report, section in [(INCENTIVES, "by_employee"), (ANOMALIES, "anomalies")]:
        part_files = sorted(Path(store.path(report, section)).glob("*.json"))
        records = [
            parse_json(line)
            for part in part_files
            for line in part.read_bytes().splitlines()
        ]
        assert len(records) > 30
        assert read_published_pages(report, section) == [
            records[i : i + 30] for i in range(0, len(records), 30)
        ]
    paginated_contents = to_multiset(publication.contents())
    assert (
        to_multiset(reports.publish_stored_reports(spark, store.folder, str(tmp_path)))
        == paginated_contents
    )
    assert len(read_published_pages(ANOMALIES, "anomalies")) == 1


@pytest.fixture(scope="module")
def large_run(spark, dirty_dir, tmp_path_factory):
    """Output directory and result of publishing the dirty dataset with compression forced on."""
    session = spark.newSession()
    output_dir = tmp_path_factory.mktemp("large")
    session.conf.set(PLAIN_REPORT_BYTES.name, "0")
    contents_df = reports.dashboard_publish_run(
        session, dirty_dir, str(output_dir), page_length=30
    )
    return output_dir, to_multiset(contents_df)


def test_large_run_publishes_complete_lists_as_gzipped_pages(large_run, dirty_dir):
    output_dir, contents = large_run
    assert contents == expected_rows("dashboard_publish_run", dirty_dir)
    run_dir = output_dir / "documents" / "run-a"
    for report, section in [(INCENTIVES, "by_employee"), (ANOMALIES, "anomalies")]:
        part_files = sorted((output_dir / "reports" / report / section).glob("part-*"))
        lines = b"".join(
            gzip.decompress(part.read_bytes()) for part in part_files
        ).splitlines()
        records = [json.loads(line) for line in lines]
        document = json.loads((run_dir / f"{report}.json").read_bytes())
        gzipped_pages = (
            (run_dir / path).read_bytes() for path in document[f"{section}_pages"]
        )
        pages = [
            document[section],
            *(json.loads(gzip.decompress(page))["records"] for page in gzipped_pages),
        ]
        assert len(pages) > 1
        assert pages == [records[i : i + 30] for i in range(0, len(records), 30)]


def test_dashboard_refreshes_from_gzipped_reports(spark, large_run, dirty_dir):
    report_dir = large_run[0] / "reports"
    assert {file.suffix for file in report_dir.glob("*/summary/part-*")} == {".json"}
    assert {file.suffix for file in report_dir.glob("*/by_employee/part-*")} == {".gz"}
    dashboard_df = reports.stored_dashboard(spark, str(report_dir))
    assert to_multiset(dashboard_df) == expected_rows("dashboard_refresh", dirty_dir)
