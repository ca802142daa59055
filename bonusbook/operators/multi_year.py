"""Apply the bonus and spike rules to monthly sales histories that span multiple years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bonusbook.functions.money import MONEY_TYPE, round_to_cents, total
from bonusbook.operators.pricing import exact_payout
from bonusbook.operators.scores import is_spike
from bonusbook.rules import MONTHS, Rules

# Prices of this magnitude or greater are sentinel values, not real sales.
_IMPLAUSIBLE_PRICE = 1e12


def monthly_sales(
    order_lines: DataFrame, seller_col: str, date_col: str, price_col: str
) -> DataFrame:
    """Aggregate ``sales`` by seller and ``period_start`` from order lines with double-typed prices."""
    valid_lines = order_lines.dropna(subset=[seller_col, date_col, price_col]).filter(
        F.abs(price_col) < _IMPLAUSIBLE_PRICE
    )
    period_start = F.trunc(F.col(date_col).cast("date"), "month").alias("period_start")
    return valid_lines.groupBy(seller_col, period_start).agg(
        total(F.col(price_col).cast(MONEY_TYPE)).alias("sales")
    )


def payouts_against_last_year(
    month_totals: DataFrame, seller_col: str, rules: Rules
) -> DataFrame:
    """Compute monthly payouts with the seller's prior-year sales as the target, and flag spikes.

    Each window partition has one row per month, regardless of the seller's order line count.
    """
    months_per_year = len(MONTHS)
    seller_window = Window.partitionBy(seller_col).orderBy("period")
    return (
        month_totals.withColumn(
            "period", F.year("period_start") * months_per_year + F.month("period_start")
        )
        .withColumn(
            "target",
            F.first("sales").over(
                seller_window.rangeBetween(-months_per_year, -months_per_year)
            ),
        )
        .filter(F.col("target").isNotNull() & (F.col("sales") >= 0))
        .withColumn("payout", round_to_cents(exact_payout(rules)))
        .withColumn("prev_payout", F.lag("payout").over(seller_window))
        .withColumn("is_spike", is_spike(rules))
        .drop("period")
    )
