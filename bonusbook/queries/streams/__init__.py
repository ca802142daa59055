"""Entry points for the streaming jobs.

Each job stops after processing the available data or, given a trigger ``interval`` such as
"5 minutes", runs until stopped. Rerunning with the same ``output_dir`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from bonusbook.plans.staging import new_staging_path
from bonusbook.rules import DEFAULT_RULES, Rules
from bonusbook.sources.datasets import EMPLOYEES, SALES, TARGETS
from bonusbook.sources.inputs import read_dataset, read_inputs
from bonusbook.sources.tables import stream_table
from bonusbook.streaming.intake import (
    DailyIngestionStats,
    QualityAlerts,
    UploadIngestion,
)
from bonusbook.streaming.payouts import MonthlyReconciliation, PayoutLedger, SpikeAlerts


def stream_payout_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> DataFrame:
    """Compute payouts as sales arrive and return the stored ledger."""
    base_dir = output_dir or new_staging_path(spark, "ledger-stream")
    job = PayoutLedger(base_dir, read_inputs(spark, data_dir), rules)
    return job.run(stream_table(spark, data_dir, SALES.table), interval)


def stream_mom_spikes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> DataFrame:
    """Raise, update and retract spike alerts as sales arrive, and return the open alerts."""
    base_dir = output_dir or new_staging_path(spark, "spike-stream")
    job = SpikeAlerts(base_dir, read_inputs(spark, data_dir), rules)
    return job.run(stream_table(spark, data_dir, SALES.table), interval)


def stream_recon_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> DataFrame:
    """Update actual vs. expected monthly cost as sales and targets arrive."""
    base_dir = output_dir or new_staging_path(spark, "reconciliation-stream")
    job = MonthlyReconciliation(
        base_dir, read_dataset(spark, data_dir, EMPLOYEES), rules
    )
    sales = stream_table(spark, data_dir, SALES.table)
    targets = stream_table(spark, data_dir, TARGETS.table)
    return job.run(job.arrivals(sales, targets), interval)


def stream_quality_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Raise an alert for each invalid sale as it arrives and return all alerts so far."""
    base_dir = output_dir or new_staging_path(spark, "alert-stream")
    job = QualityAlerts(base_dir, read_dataset(spark, data_dir, EMPLOYEES))
    return job.run(stream_table(spark, data_dir, SALES.table), interval)


def stream_daily_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update daily volume and data quality metrics as sales arrive."""
    job = DailyIngestionStats(
        output_dir or new_staging_path(spark, "intake-stream"), spark
    )
    return job.run(stream_table(spark, data_dir, SALES.table), interval)


def stream_csv_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest branch office CSV files as they arrive and return the load log."""
    job = UploadIngestion(output_dir or new_staging_path(spark, "upload-stream"), spark)
    return job.run(stream_table(spark, data_dir, "csv_uploads"), interval)
