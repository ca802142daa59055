"""The six standard reports built on the rows of the SQL views.

All six derive from :func:`bonusbook.operators.ledger.totals`, grouped by employee or by month.
They follow SQL semantics: null keys form a group and sort first, all-null sums are null, and
ties round away from zero.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.money import percent
from bonusbook.functions.months import month_number
from bonusbook.operators.incentives import TOP_COUNT
from bonusbook.operators.ledger import (
    headcount,
    sort_by_metric_desc,
    mean_rate,
    roll_up,
)
from bonusbook.plans.ordering import top_n, with_position

_EMPLOYEE = ("emp_id", "name", "role", "region")
_AMOUNTS = ("total_sales", "total_target", "total_payout")


def _in_calendar_order(df: DataFrame) -> DataFrame:
    return with_position(df, [month_number().asc_nulls_first(), "month"])


def payout_by_employee(
    employee_totals: DataFrame, *, stored: bool = False
) -> DataFrame:
    """Return annual totals and mean rate per employee, ordered by payout descending."""
    report = employee_totals.select(*_EMPLOYEE, *_AMOUNTS, mean_rate(F.round))
    return sort_by_metric_desc(report, F.col("total_payout"), stored=stored)


def payout_by_region(employee_totals: DataFrame) -> DataFrame:
    """Return headcount, totals and mean rate per region, ordered by payout descending."""
    region_totals = roll_up(employee_totals, "region", headcount=headcount())
    report = region_totals.select("region", "headcount", *_AMOUNTS, mean_rate(F.round))
    return with_position(report, [F.desc("total_payout"), "region"])


def payout_by_month(month_totals: DataFrame) -> DataFrame:
    """Return the payout per month. ``employees_paid`` counts rows, including duplicate sales."""
    report = month_totals.select(
        "month",
        F.col("total_payout").alias("monthly_payout"),
        F.col("n_rows").alias("employees_paid"),
    )
    return _in_calendar_order(report)


def top_performers(employee_totals: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the top ``count`` employees by annual payout. Ties past the cutoff are dropped."""
    annual_payouts = employee_totals.select(*_EMPLOYEE, "total_payout")
    return top_n(annual_payouts, [F.desc("total_payout"), *_EMPLOYEE], count)


def recon_by_employee(employee_totals: DataFrame, *, stored: bool = False) -> DataFrame:
    """Return annual variance per employee, ordered by absolute variance descending."""
    variance = F.col("total_variance")
    report = employee_totals.select(
        *_EMPLOYEE,
        F.col("total_payout").alias("total_actual_payout"),
        F.col("total_expected").alias("total_expected_payout"),
        variance,
        percent(variance, F.col("total_expected"), F.round).alias("variance_pct"),
    )
    return sort_by_metric_desc(report, F.abs(variance), stored=stored)


def recon_by_month(month_totals: DataFrame) -> DataFrame:
    """Compare actual and expected payouts per month."""
    report = month_totals.select(
        "month",
        F.col("total_payout").alias("total_actual"),
        "total_expected",
        "total_variance",
    )
    return _in_calendar_order(report)
