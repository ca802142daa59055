"""Deduplicate and filter raw rows to one record per employee and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.conditions import all_not_null
from bonusbook.functions.months import month_number
from bonusbook.plans.combine import union_all
from bonusbook.rules import MONTHS
from bonusbook.sources.datasets import EMPLOYEE_MONTH


def first_row(order_by: str, *value_columns: str) -> list[Column]:
    """Build aggregates that select each group's first row by the unique column ``order_by``.

    Unlike a window, partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return [
        F.min(order_by).alias(order_by),
        *(F.min_by(name, order_by).alias(name) for name in value_columns),
    ]


def dedupe_first(
    df: DataFrame, key: Sequence[str], order_by: str, value_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row by ``order_by``. Null keys compare as equal."""
    return (
        df.groupBy(*key)
        .agg(*first_row(order_by, *value_columns))
        .select(order_by, *key, *value_columns)
    )


def valid_amounts(sales: DataFrame) -> DataFrame:
    """Filter out sales with a null or negative amount. Zero is valid."""
    return sales.filter(F.col("sales") >= 0)


def clean_sales(sales: DataFrame) -> DataFrame:
    """Keep the first sale per employee and month, then filter out invalid amounts.

    A month whose first sale is invalid is dropped, even if a later sale is valid.
    """
    return valid_amounts(dedupe_first(sales, EMPLOYEE_MONTH, "sale_id", ["sales"]))


def first_sales_and_targets(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the first sale and target, with their ids, per employee and calendar ``month_no``.

    Either may be missing. The tables are unioned and aggregated together, which avoids a join and
    yields at most twelve rows per employee.
    """
    return (
        union_all([sales, targets])
        .filter(all_not_null("emp_id") & F.col("month").isin(*MONTHS))
        .groupBy("emp_id", month_number().alias("month_no"))
        .agg(*first_row("sale_id", "sales"), *first_row("target_id", "target"))
    )
