"""The payout run, its four reports and the outputs derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bonusbook.jobs import configured_run
from bonusbook.jobs.documents import DEFAULT_LIST_LENGTH, DocumentStore
from bonusbook.jobs.publishing import DEFAULT_PAGE_LENGTH, Publication
from bonusbook.jobs.reports import (
    KEY_METRICS,
    PayoutRun,
    read_summary_metrics,
    write_reports,
)
from bonusbook.operators import anomalies, display
from bonusbook.plans.staging import new_staging_path
from bonusbook.rules import DEFAULT_RULES, REGIONS, ROLES, Rules
from bonusbook.sources.catalog import Warehouse
from bonusbook.sources.inputs import read_inputs
from bonusbook.sources.reports import (
    ANOMALIES,
    INCENTIVES,
    RECONCILIATION,
    REPORTS,
    SECTION_SCHEMAS,
    VALIDATION,
    ReportStore,
)

# Example rules with a fifth region, a trainee role and peer groups by region and role.
EXAMPLE_COMPANY = Rules(
    regions=(*REGIONS, "Central"),
    roles=(*ROLES, "Trainee"),
    peer_columns=("region", "role"),
)


def _write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    rules: Rules,
    reports: Sequence[str],
) -> ReportStore:
    store = ReportStore(spark, output_dir or new_staging_path(spark, "reports"))
    write_reports(store, data_dir, rules, reports)
    return store


def full_payout_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full payout pipeline, write all four reports and return the key metrics."""
    return read_summary_metrics(
        _write(spark, data_dir, output_dir, rules, REPORTS)
    ).select(*KEY_METRICS)


def validation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the report on missing, duplicate and invalid entries and return its summary."""
    return _write(spark, data_dir, output_dir, rules, [VALIDATION]).summary(VALIDATION)


def incentive_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the ledger with its totals by employee, region, month and role; return the KPIs."""
    return _write(spark, data_dir, output_dir, rules, [INCENTIVES]).summary(INCENTIVES)


def reconciliation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write actual vs. expected payouts by employee and month and return the grand totals."""
    return _write(spark, data_dir, output_dir, rules, [RECONCILIATION]).summary(
        RECONCILIATION
    )


def anomaly_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the anomalies from all four detectors and return counts by type and severity."""
    store = _write(spark, data_dir, output_dir, rules, [ANOMALIES])
    return anomalies.flat_summary(store.summary(ANOMALIES))


def stored_section(
    spark: SparkSession, reports_dir: str, report: str, section: str
) -> DataFrame:
    """Read one section of a stored report, such as ``by_region`` of ``incentives``."""
    if section not in SECTION_SCHEMAS.get(report, {}):
        choices = [
            f"{name} {key}"
            for name, schemas in SECTION_SCHEMAS.items()
            for key in schemas
        ]
        raise ValueError(f"Unknown report and section; choose from {choices}.")
    return ReportStore(spark, reports_dir).read(report)[section]


def stored_anomalies(
    spark: SparkSession, reports_dir: str, severity: str = anomalies.ANY_SEVERITY
) -> DataFrame:
    """Read the anomalies of the given severity (or ALL) from a stored anomaly report."""
    anomalies_df = stored_section(spark, reports_dir, ANOMALIES, "anomalies")
    return anomalies.filter_by_severity(anomalies_df, severity)


def filter_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    severity: str = "HIGH",
) -> DataFrame:
    """Write the anomaly report and read back the anomalies of the given severity (or ALL)."""
    store = _write(spark, data_dir, output_dir, rules, [ANOMALIES])
    return stored_anomalies(spark, store.folder, severity)


def stored_dashboard(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Build the dashboard cards from the four stored reports."""
    return display.dashboard_cards(
        read_summary_metrics(ReportStore(spark, reports_dir))
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh the four stored reports and build the dashboard cards from them."""
    return stored_dashboard(
        spark, _write(spark, data_dir, output_dir, rules, REPORTS).folder
    )


def report_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    list_length: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Write each report as one nested JSON file for a browser, truncating long lists."""
    store = DocumentStore(
        spark, output_dir or new_staging_path(spark, "documents"), list_length
    )
    PayoutRun(read_inputs(spark, data_dir), rules).deliver_to(store.write)
    return store.read_texts()


def publish_stored_reports(
    spark: SparkSession,
    reports_dir: str,
    output_dir: str,
    page_length: int = DEFAULT_PAGE_LENGTH,
) -> DataFrame:
    """Publish the four stored reports as complete documents and return their contents."""
    publication = Publication(spark, output_dir, page_length)
    publication.publish(ReportStore(spark, reports_dir))
    return publication.contents()


def dashboard_publish_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    page_length: int = DEFAULT_PAGE_LENGTH,
) -> DataFrame:
    """Write the reports from the raw inputs and publish the complete dashboard documents."""
    base_dir = output_dir or new_staging_path(spark, "dashboard")
    store = _write(spark, data_dir, f"{base_dir}/reports", rules, REPORTS)
    return publish_stored_reports(
        spark, store.folder, f"{base_dir}/documents", page_length
    )


def configured_payout_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = EXAMPLE_COMPANY,
    database: str | None = None,
) -> DataFrame:
    """Run the payout pipeline and warehouse load with custom rules; total by region and role."""
    base_dir = output_dir or new_staging_path(spark, "company")
    warehouse = Warehouse.open(spark, f"{base_dir}/warehouse", database)
    return configured_run.run(
        data_dir, ReportStore(spark, f"{base_dir}/reports"), warehouse, rules
    )
