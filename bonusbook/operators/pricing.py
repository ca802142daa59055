"""Calculate bonuses for rows with ``sales`` and ``target`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.money import (
    MONEY_TYPE,
    RATE_TYPE,
    RoundingFn,
    round_to_cents,
    pct_to_fraction,
)
from bonusbook.rules import Rules


def hit_target() -> Column:
    """Check whether sales strictly exceed the target. False if either is null."""
    return F.coalesce(F.col("sales") > F.col("target"), F.lit(False))


def exact_payout(rules: Rules) -> Column:
    """Compute the unrounded bonus. The rate applies to the full amount, not just the excess."""
    rate = F.when(hit_target(), pct_to_fraction(rules.above_pct)).otherwise(
        pct_to_fraction(rules.base_pct)
    )
    return F.col("sales") * rate


def payout_if_valid(rules: Rules, rounding: RoundingFn = F.bround) -> Column:
    """Compute the bonus for a raw sale, or null if its amount is null or negative."""
    return F.when(F.col("sales") >= 0, round_to_cents(exact_payout(rules), rounding))


def exact_expected_payout(rules: Rules) -> Column:
    """Compute the unrounded expected bonus from the target."""
    return F.col("target") * pct_to_fraction(rules.expected_pct)


def with_bonus(
    df: DataFrame, rules: Rules, rounding: RoundingFn = F.bround
) -> DataFrame:
    """Add ``bonus_pct``, ``payout`` and ``hit_target``."""
    exceeds_target = hit_target()
    return df.withColumns(
        {
            "bonus_pct": F.when(exceeds_target, rules.above_pct)
            .otherwise(rules.base_pct)
            .cast(RATE_TYPE),
            "payout": round_to_cents(exact_payout(rules), rounding),
            "hit_target": exceeds_target,
        }
    )


def with_variance(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``expected_payout`` and ``variance``, the difference of the two rounded payouts."""
    df = df.withColumn("expected_payout", round_to_cents(exact_expected_payout(rules)))
    return df.withColumn(
        "variance", (F.col("payout") - F.col("expected_payout")).cast(MONEY_TYPE)
    )


def with_bonus_and_variance(df: DataFrame, rules: Rules) -> DataFrame:
    """Add the ledger's bonus and variance columns, using half-even rounding."""
    return with_variance(with_bonus(df, rules), rules)
