"""Run the payout job and warehouse load with company-specific rules, and summarize by team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.money import total
from bonusbook.jobs import warehouse as warehouse_jobs
from bonusbook.jobs.reports import write_reports
from bonusbook.operators.anomalies import PAYOUT_OUTLIER
from bonusbook.operators.validation import rule_failures
from bonusbook.plans.combine import union_all
from bonusbook.rules import Rules
from bonusbook.sources.catalog import Warehouse
from bonusbook.sources.datasets import EMPLOYEES, SALES
from bonusbook.sources.reports import ANOMALIES, INCENTIVES, VALIDATION, ReportStore

_TEAM_COLUMNS = ("region", "role")


def _to_team_count_rows(count_column: str, df: DataFrame) -> DataFrame:
    return df.select(*_TEAM_COLUMNS, F.lit(1).alias(count_column))


def run(
    data_dir: str, store: ReportStore, warehouse: Warehouse, rules: Rules
) -> DataFrame:
    """Write the reports, load the warehouse and return metrics for both by region and role."""
    inputs = write_reports(store, data_dir, rules)
    warehouse_jobs.load(inputs, warehouse, rules)
    warehouse_jobs.create_views(warehouse, rules)

    employees_df = warehouse.read(EMPLOYEES.name)
    sales_counts_df = (
        warehouse.read(SALES.name)
        .groupBy("emp_id")
        .agg(F.count("*").alias("loaded_sales"))
    )
    invalid_df = store.read(VALIDATION)["invalid_entries/rows"]
    anomalies_df = store.read(ANOMALIES)["anomalies"]
    entries_df = store.read(INCENTIVES)["detail_records"]
    payouts_df = entries_df.groupBy("emp_id", *_TEAM_COLUMNS).agg(
        total("payout").alias("total_payout")
    )
    metric_dfs = [
        _to_team_count_rows("master_rows", inputs.employees),
        _to_team_count_rows(
            "invalid_entries",
            invalid_df[F.col("rule").isin(*rule_failures(EMPLOYEES, rules))],
        ),
        _to_team_count_rows("loaded_employees", employees_df),
        employees_df.join(sales_counts_df, "emp_id"),
        payouts_df.join(
            inputs.employees.select("emp_id").distinct(), "emp_id", "left_semi"
        ),
        _to_team_count_rows(
            "payout_outliers",
            anomalies_df.filter(F.col("anomaly_type") == PAYOUT_OUTLIER.code),
        ),
    ]
    count_columns = (
        "master_rows",
        "invalid_entries",
        "loaded_employees",
        "loaded_sales",
    )
    grouped_by_team = union_all(metric_dfs).groupBy(*_TEAM_COLUMNS)
    return grouped_by_team.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns),
        total("total_payout").alias("total_payout"),
        F.count("payout_outliers").alias("payout_outliers"),
    )
