"""Build yearly profiles: one row per employee, with arrays of monthly values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.operators.cleaning import first_sales_and_targets
from bonusbook.plans.staging import staged
from bonusbook.rules import MONTHS

MONTH_NUMBERS = range(1, len(MONTHS) + 1)
# Cap attainment so that a single data entry error cannot dominate a year.
ATTAINMENT_CAP = 2.0


def employee_months(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the first sale and target per employee and ``month_no``, partitioned by employee.

    Each employee has at most twelve rows, so there are no hot keys. Shuffling these narrow rows is
    also cheaper than shuffling partially aggregated arrays.
    """
    return first_sales_and_targets(sales, targets).repartition("emp_id")


def is_usable() -> Column:
    """Return whether a month has a valid sale and a positive target."""
    return (F.col("sales") >= 0) & (F.col("target") > 0)


def attainment() -> Column:
    """Return the ratio of sales to target, or null if the month is not usable."""
    return F.when(
        is_usable(), F.col("sales").cast("double") / F.col("target").cast("double")
    )


def capped_attainment() -> Column:
    """Return :func:`attainment` capped at ``ATTAINMENT_CAP``."""
    return F.when(is_usable(), F.least(attainment(), F.lit(ATTAINMENT_CAP)))


def yearly_profiles(
    months: DataFrame, *aggregates: Column, **values: Column
) -> DataFrame:
    """Stage one row per employee, with a 12-month array per named value plus any ``aggregates``.

    If an employee has duplicate rows for a ``month_no``, the maximum value is used.
    """

    def build_monthly_array(name: str) -> Column:
        elements = ", ".join(
            f"max(if(month_no = {month_no}, {name}, NULL))"
            for month_no in MONTH_NUMBERS
        )
        return F.expr(f"array({elements})").alias(name)

    by_employee = months.withColumns(values).groupBy("emp_id")
    return staged(by_employee.agg(*map(build_monthly_array, values), *aggregates))
