"""Queries that search, sort and format the dashboard's employee tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusbook.jobs.reports import write_reports
from bonusbook.operators import browsing, display, ledger
from bonusbook.plans.combine import union_all
from bonusbook.plans.concurrency import run_concurrently
from bonusbook.plans.staging import new_staging_path, staged
from bonusbook.queries.payouts import (
    incentives_by_employee,
    incentives_by_role,
    recon_by_employee,
)
from bonusbook.rules import DEFAULT_RULES, Rules
from bonusbook.sources.datasets import EMPLOYEE_COLUMNS
from bonusbook.sources.inputs import read_inputs
from bonusbook.sources.reports import INCENTIVES, ReportStore

# One search of each kind: role, partial region, partial ID, accented letter, symbol, match-all.
EXAMPLE_SEARCHES = ("aE", "OUTH", "e10", "É", "%", "")
# Four typical views of the employee table, keyed by name.
EXAMPLE_REQUESTS = {
    "top_ten": browsing.BrowseRequest(count=10),
    "south_by_name": browsing.BrowseRequest("south", "name"),
    "managers_by_target": browsing.BrowseRequest(
        "MANAGER", "total_target", ascending=True
    ),
    "all_by_rate": browsing.BrowseRequest("", "avg_bonus_pct", ascending=True),
}


def _employee_annual_totals(
    spark: SparkSession, data_dir: str, rules: Rules, *figures: str
) -> DataFrame:
    totals_df = ledger.employee_totals(read_inputs(spark, data_dir), rules)
    return ledger.listed_employees(totals_df).select(*EMPLOYEE_COLUMNS, *figures)


def search_employees(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    texts: Sequence[str] = EXAMPLE_SEARCHES,
) -> DataFrame:
    """Return annual payouts of employees whose ID, name, region or role contains a search term."""
    return browsing.search(
        _employee_annual_totals(spark, data_dir, rules, "total_payout"), texts
    )


def sort_employees(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each employee's sort position by sales and by name, for pagination."""
    totals_df = staged(
        _employee_annual_totals(spark, data_dir, rules, "total_sales", "total_payout")
    )
    by_sales_df = browsing.with_sort_position(
        totals_df, "total_sales", "sales_position", ascending=False
    )
    return browsing.with_sort_position(by_sales_df, "name", "name_position")


def employees_sorted_by(
    spark: SparkSession,
    data_dir: str,
    column: str,
    ascending: bool = True,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return annual employee totals sorted by the given column."""
    totals_df = incentives_by_employee(spark, data_dir, rules)
    return totals_df.orderBy(
        *browsing.sort_order(totals_df, column, ascending=ascending)
    )


def display_employee_table(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Format annual employee totals as text for export."""
    return display.employee_table(incentives_by_employee(spark, data_dir, rules))


def display_role_cards(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Format headcount, bonus cost and mean rate per role as text for export."""
    return display.role_cards(incentives_by_role(spark, data_dir, rules))


def display_recon_table(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Format the per-employee reconciliation as text for export."""
    return display.reconciliation_table(recon_by_employee(spark, data_dir, rules))


def stored_employees(
    spark: SparkSession,
    reports_dir: str,
    text: str = "",
    column: str = "total_payout",
    ascending: bool = False,
    count: int = 0,
) -> DataFrame:
    """Search, sort and number the employees of a stored incentive report, or its top ``count``."""
    totals_df = ReportStore(spark, reports_dir).read(INCENTIVES)["by_employee"]
    result_df = browsing.execute_request(
        totals_df, browsing.BrowseRequest(text, column, ascending, count)
    )
    return result_df.orderBy("position")


def browse_stored_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the incentive report and run the four example requests against the stored copy."""
    store = ReportStore(spark, output_dir or new_staging_path(spark, "reports"))
    write_reports(store, data_dir, rules, [INCENTIVES])
    totals_df = staged(store.read(INCENTIVES)["by_employee"])

    def run_request(name: str) -> DataFrame:
        result_df = browsing.execute_request(totals_df, EXAMPLE_REQUESTS[name])
        return result_df.select(F.lit(name).alias("request"), "*")

    return union_all(
        run_concurrently(
            spark, *(partial(run_request, name) for name in EXAMPLE_REQUESTS)
        )
    )
