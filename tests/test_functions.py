"""Tests for monetary, string formatting and pseudorandom column expressions."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bonusbook.functions import draws, formats, money


def _evaluate_on_amounts(spark, expression, amounts):
    columns = (
        expression(money.money_lit(amount and Decimal(amount))) for amount in amounts
    )
    return dict(zip(amounts, spark.range(1).select(*columns).first(), strict=True))


@pytest.mark.parametrize(
    ("expression", "texts"),
    [
        (
            formats.dollars,
            {
                "1234567.50": "$1,234,568",
                "2.50": "$3",
                "-0.40": "$-0",
                "0": "$0",
                None: None,
            },
        ),
        (
            lambda amount: formats.dollars(amount, F.bround),
            {"-7250.50": "$-7,250", "1.50": "$2"},
        ),
        (
            formats.compact_dollars,
            {
                "999.50": "$1,000",
                "1000": "$1.0K",
                "-2450": "$-2.5K",
                "999999.99": "$1000.0K",
                "1249999.99": "$1.2M",
                "1234550000": "$1234.6M",
            },
        ),
        (
            lambda amount: formats.format_trimmed(amount, 2),
            {"-700": "-700", "12.50": "12.5", "0": "0"},
        ),
        (
            lambda amount: formats.with_plus_sign(amount, formats.dollars(amount)),
            {"0": "+$0", "-9": "$-9"},
        ),
    ],
)
def test_formats(spark, expression, texts):
    assert _evaluate_on_amounts(spark, expression, list(texts)) == texts


def test_safe_divide_avoids_double_rounding_near_ties(spark):
    """Simulate rates summed over a billion rows, using Spark's widened decimal for nested sums."""

    def mean_rate(rate_sum):
        return money.safe_divide(
            rate_sum.cast("decimal(34,1)"), F.lit(10**9), 1
        ).cast("string")

    expected = {"7250000000": "7.2", "7250000005": "7.3", "7349999995": "7.3"}
    assert _evaluate_on_amounts(spark, mean_rate, list(expected)) == expected


def test_totals_are_exact_beyond_double_precision(spark):
    amounts_df = spark.sql(
        "VALUES (9000000000000000.01BD), (0.01BD), (NULL) AS amounts(amount)"
    )
    all_null = F.when(F.col("amount") < 0, F.col("amount"))
    totals_df = amounts_df.agg(
        money.total("amount"), money.total(all_null), money.sum_money(all_null)
    )
    assert totals_df.first() == (Decimal("9000000000000000.02"), 0, None)


def test_random_draws_are_uniform_and_uncorrelated(spark):
    x = draws.uniform(1, "one", "id")
    y = draws.uniform(1, "other", "id")
    aggregates = F.min(x), F.max(x), F.avg(x), F.var_pop(x), F.corr(x, y)
    min_value, max_value, *moments = spark.range(100_000).agg(*aggregates).first()
    assert 0 <= min_value < max_value < 1
    assert moments == pytest.approx([1 / 2, 1 / 12, 0], abs=0.01)
