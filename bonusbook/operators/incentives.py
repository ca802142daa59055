"""Aggregate bonuses by employee, region, role and month.

``entries`` is the ledger and ``employee_totals`` its per-employee aggregates, both from
:mod:`bonusbook.operators.ledger`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.conditions import all_not_null
from bonusbook.functions.money import percent, total
from bonusbook.functions.months import month_number
from bonusbook.operators.ledger import (
    headcount,
    sort_by_metric_desc,
    listed_employees,
    mean_rate,
    roll_up,
)
from bonusbook.plans.combine import cross_join_summaries
from bonusbook.plans.ordering import top_n, with_position
from bonusbook.rules import MONTHS, Rules
from bonusbook.sources.datasets import EMPLOYEE_COLUMNS

TOP_COUNT = 10

_ANNUAL_COLUMNS = (*EMPLOYEE_COLUMNS, "total_sales", "total_target", "total_payout")


def in_calendar_order(monthly_summary: DataFrame) -> DataFrame:
    """Number the rows of a monthly summary from Jan to Dec, with unrecognized months last."""
    return with_position(monthly_summary, [month_number().asc_nulls_last(), "month"])


def detail(entries: DataFrame) -> DataFrame:
    """Return the bonus rate and payout for each ledger row."""
    return entries.select(
        *EMPLOYEE_COLUMNS,
        "month",
        "sales",
        "target",
        "bonus_pct",
        "payout",
        "hit_target",
    )


def by_employee(
    employee_totals: DataFrame, rules: Rules, *, stored: bool = False
) -> DataFrame:
    """Return annual totals per employee, highest bonus first.

    ``avg_bonus_pct`` is the rate tier reached by the annual totals. It is not a mean, and no
    payout depends on it.
    """
    exceeds_target = F.col("total_sales") > F.col("total_target")
    annual_tier = F.when(exceeds_target, rules.above_pct).otherwise(rules.base_pct)
    annual_totals = listed_employees(employee_totals).select(
        *_ANNUAL_COLUMNS,
        F.col("rows_above").alias("months_above"),
        annual_tier.cast("double").alias("avg_bonus_pct"),
    )
    return sort_by_metric_desc(annual_totals, F.col("total_payout"), stored=stored)


def top_performers(employee_totals: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the top ``count`` employees by annual bonus. Ties past the limit are dropped."""
    annual_totals = listed_employees(employee_totals).select(*_ANNUAL_COLUMNS)
    return top_n(annual_totals, [F.desc("total_payout"), *EMPLOYEE_COLUMNS], count)


def by_region(employee_totals: DataFrame) -> DataFrame:
    """Aggregate headcount, sales and bonus cost per non-null region, highest cost first."""
    region_totals = roll_up(
        employee_totals.filter(all_not_null("region")), "region", headcount=headcount()
    )
    report = region_totals.select("region", "headcount", "total_sales", "total_payout")
    return with_position(report, [F.desc("total_payout"), "region"])


def by_role(employee_totals: DataFrame) -> DataFrame:
    """Aggregate headcount, bonus cost and the mean rate of ledger rows per non-null role."""
    role_totals = roll_up(
        employee_totals.filter(all_not_null("role")), "role", headcount=headcount()
    )
    return role_totals.select("role", "headcount", "total_payout", mean_rate()).orderBy(
        "role"
    )


def by_month(entries: DataFrame) -> DataFrame:
    """Aggregate sales, bonus cost and employees paid per month, including unmatched employees."""
    monthly_summary = entries.groupBy("month").agg(
        total("sales").alias("monthly_sales"),
        total("payout").alias("monthly_payout"),
        headcount().alias("employees_paid"),
    )
    return in_calendar_order(monthly_summary)


def by_month_of_totals(month_totals: DataFrame) -> DataFrame:
    """Build :func:`by_month` from monthly ledger totals, which must include ``employees_paid``."""
    column_mapping = {"total_sales": "monthly_sales", "total_payout": "monthly_payout"}
    monthly_summary = month_totals.select("month", *column_mapping, "employees_paid")
    return in_calendar_order(monthly_summary.withColumnsRenamed(column_mapping))


def kpis(employee_totals: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute ledger-wide KPIs and the employee master headcount, including unpaid employees."""
    payout_metrics = roll_up(employee_totals).select(
        F.zeroifnull("total_payout").alias("grand_total_payout"),
        F.zeroifnull("total_sales").alias("grand_total_sales"),
        mean_rate(),
        percent(F.col("rows_above"), F.col("n_rows")).alias("pct_above_target"),
    )
    scope_metrics = employees.agg(
        headcount().alias("total_employees"),
        F.lit(len(MONTHS)).cast("bigint").alias("months_analyzed"),
    )
    return cross_join_summaries(payout_metrics, scope_metrics)
