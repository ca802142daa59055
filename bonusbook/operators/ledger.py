"""Build and aggregate the payout ledger that underlies every bonus report.

Each cleaned sale is joined to all targets for its employee and month, then to all master rows for
its employee. A sale with no matching target is not paid; one with no matching employee is paid
with null employee attributes.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bonusbook.functions.conditions import all_not_null
from bonusbook.functions.money import RoundingFn, safe_divide, sum_money
from bonusbook.operators.cleaning import clean_sales, valid_amounts
from bonusbook.operators.gathering import colocate_by_employee
from bonusbook.operators.pairing import join_employees, join_targets
from bonusbook.operators.pricing import with_bonus_and_variance
from bonusbook.plans.staging import materialize_partitions
from bonusbook.rules import Rules
from bonusbook.sources.datasets import EMPLOYEE_COLUMNS, EMPLOYEE_MONTH
from bonusbook.sources.inputs import Inputs

# Composite key of a ledger entry: the ids of its three source rows.
ENTRY_ID = ("sale_id", "target_id", "emp_row")

_MONEY_TOTALS = {
    "total_sales": "sales",
    "total_target": "target",
    "total_payout": "payout",
    "total_expected": "expected_payout",
    "total_variance": "variance",
}


def payable_sales(inputs: Inputs) -> DataFrame:
    """Return cleaned sales matched to their targets, usually partitioned by employee."""
    colocated = colocate_by_employee(inputs.sales_load, inputs.target_load)
    if colocated is None:
        return join_targets(clean_sales(inputs.sales), inputs)
    # Use a window to avoid the extra shuffle of a join. Targets sort after sales within each
    # employee and month, so every target row can read the first sale.
    month_window = Window.partitionBy(*EMPLOYEE_MONTH).orderBy(
        F.asc_nulls_last("sale_id")
    )
    running_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first_sale = {
        name: F.first(name).over(running_window) for name in ("sale_id", "sales")
    }
    return valid_amounts(
        colocated.withColumns(first_sale).filter(all_not_null("target_id"))
    )


def entries(inputs: Inputs, rules: Rules) -> DataFrame:
    """Build the ledger: one row per paid sale, target and master row, with their ids and values."""
    return with_bonus_and_variance(
        join_employees(payable_sales(inputs), inputs, [inputs.target_load]), rules
    )


def additive_metrics() -> list[Column]:
    """Return the aggregates over payout rows shared by all reports. Spark prunes unused ones.

    A sum is null if all of its inputs are null.
    """
    return [
        F.count("*").alias("n_rows"),
        F.count_if("hit_target").alias("rows_above"),
        F.sum("bonus_pct").alias("rate_sum"),
        *(sum_money(column).alias(name) for name, column in _MONEY_TOTALS.items()),
    ]


def totals(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute :func:`additive_metrics` grouped by ``group_cols``."""
    return df.groupBy(*group_cols).agg(*additive_metrics())


def roll_up(
    subtotals: DataFrame, *group_cols: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Re-aggregate the output of :func:`totals` by ``group_cols``, adding any ``extra_aggs``."""
    return subtotals.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "rows_above", "rate_sum")),
        *(sum_money(name).alias(name) for name in _MONEY_TOTALS),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def headcount() -> Column:
    """Return the exact count of distinct employee ids in a group."""
    return F.count_distinct("emp_id")


def mean_rate(rounding: RoundingFn = F.bround) -> Column:
    """Compute ``avg_bonus_pct`` from totals: the unweighted mean rate per row, to one decimal."""
    mean = safe_divide(F.col("rate_sum"), F.col("n_rows"), 1, rounding)
    return mean.cast("double").alias("avg_bonus_pct")


def totals_by_employee(
    payouts: DataFrame, inputs: Inputs, how: str = "left"
) -> DataFrame:
    """Compute :func:`totals` of payout rows by id, name, region and role, keeping null attributes.

    Aggregating before the employee master join avoids shuffling names with the monthly rows.
    """
    return roll_up(
        join_employees(totals(payouts, "emp_id"), inputs, how=how), *EMPLOYEE_COLUMNS
    )


def employee_totals(inputs: Inputs, rules: Rules) -> DataFrame:
    """Compute :func:`totals_by_employee` for the ledger."""
    return totals_by_employee(
        with_bonus_and_variance(payable_sales(inputs), rules), inputs
    )


class Subtotals(NamedTuple):
    """The :func:`totals` of the same rows per employee and per month."""

    by_employee: DataFrame
    by_month: DataFrame


def staged_subtotals(payouts: DataFrame, *extra_aggs: Column) -> Subtotals:
    """Materialize employee and month totals, plus any ``extra_aggs``, in a single pass."""
    grouped = payouts.groupingSets(
        [EMPLOYEE_COLUMNS, ["month"]], *EMPLOYEE_COLUMNS, "month"
    )
    # A sale without a month is never paid, so a null month identifies the employee grain.
    grain = all_not_null("month").cast("int")
    return Subtotals(
        *materialize_partitions(grouped.agg(*additive_metrics(), *extra_aggs), grain, 2)
    )


def listed_employees(employee_totals: DataFrame) -> DataFrame:
    """Filter totals for per-employee reports to those with a non-null id, name, region and role."""
    valid_totals = employee_totals.filter(all_not_null(*EMPLOYEE_COLUMNS))
    return valid_totals.fillna(0, list(_MONEY_TOTALS))


def sort_by_metric_desc(
    employee_rows: DataFrame, metric: Column, *, stored: bool = False
) -> DataFrame:
    """Sort employee totals by ``metric`` descending, nulls last, then by id, name, region and role.

    Set ``stored`` when the totals are read from a table, to skip a shuffle.
    """
    # A global sort reads its input twice. This small shuffle avoids recomputing the ledger.
    sort_input = (
        employee_rows if stored else employee_rows.repartition(*EMPLOYEE_COLUMNS)
    )
    return sort_input.orderBy(metric.desc_nulls_last(), *EMPLOYEE_COLUMNS)
