"""Warehouse tables, views and standard reports for SQL users."""

from pyspark.sql import DataFrame, SparkSession

from bonusbook.jobs import warehouse as jobs
from bonusbook.operators import ledger, standing_reports, views
from bonusbook.plans.staging import new_staging_path
from bonusbook.rules import DEFAULT_RULES, Rules
from bonusbook.sources.catalog import INCENTIVES_TABLE, Warehouse
from bonusbook.sources.inputs import read_inputs


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    database: str | None = None,
) -> DataFrame:
    """Load the rows that meet every constraint, quarantine the rest and count each outcome."""
    warehouse = Warehouse.open(
        spark, output_dir or new_staging_path(spark, "warehouse"), database
    )
    jobs.load(read_inputs(spark, data_dir), warehouse, rules)
    jobs.create_views(warehouse, rules)
    return jobs.count_load_outcomes(warehouse)


def materialize_incentives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    database: str | None = None,
) -> DataFrame:
    """Write all payouts to the warehouse's incentives table and return its rows."""
    warehouse = Warehouse.open(
        spark, output_dir or new_staging_path(spark, "warehouse"), database
    )
    jobs.store_incentives(read_inputs(spark, data_dir), rules, warehouse)
    return warehouse.read(INCENTIVES_TABLE).drop("incentive_id")


def _read_published_view(
    spark: SparkSession, data_dir: str, rules: Rules, view: str
) -> DataFrame:
    views.publish(views.view_rows(read_inputs(spark, data_dir), rules))
    return spark.table(view)


def _employee_totals(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    return views.employee_totals(read_inputs(spark, data_dir), rules)


def _month_totals(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    return ledger.totals(views.view_rows(read_inputs(spark, data_dir), rules), "month")


def v_incentive_calc(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish the views and return the payout for every valid sale, including duplicates."""
    return _read_published_view(spark, data_dir, rules, views.PAYOUT_VIEW)


def v_reconciliation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish the views and return the actual and expected payout for every valid sale."""
    return _read_published_view(spark, data_dir, rules, views.RECONCILIATION_VIEW)


def sql_payout_by_employee(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return annual totals and mean bonus rate per employee from the payout view."""
    return standing_reports.payout_by_employee(_employee_totals(spark, data_dir, rules))


def sql_payout_by_region(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return headcount, totals and mean bonus rate per region from the payout view."""
    return standing_reports.payout_by_region(_employee_totals(spark, data_dir, rules))


def sql_payout_by_month(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the monthly bonus trend from the payout view."""
    return standing_reports.payout_by_month(_month_totals(spark, data_dir, rules))


def sql_top_performers(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ten highest annual payouts from the payout view."""
    return standing_reports.top_performers(_employee_totals(spark, data_dir, rules))


def sql_recon_by_employee(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return annual variance per employee from the reconciliation view, largest gap first."""
    return standing_reports.recon_by_employee(_employee_totals(spark, data_dir, rules))


def sql_recon_by_month(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return actual vs. expected bonus cost per month from the reconciliation view."""
    return standing_reports.recon_by_month(_month_totals(spark, data_dir, rules))


def sql_reports_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the views, write the six standard reports and return the size and total of each."""
    base_dir = output_dir or new_staging_path(spark, "standing-reports")
    return jobs.run_standard_reports(read_inputs(spark, data_dir), rules, base_dir)


def ledger_view_gap(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return per-employee discrepancies between the ledger and the payout view."""
    return views.ledger_view_gap(read_inputs(spark, data_dir), rules)
