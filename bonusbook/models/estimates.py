"""Forecast sales for an upcoming month and impute missing or invalid sales amounts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.months import month_name
from bonusbook.models.expectation import QUARTER, AttainmentModel
from bonusbook.models.moments import logistic
from bonusbook.models.profiles import capped_attainment, is_usable, yearly_profiles
from bonusbook.plans.staging import staged
from bonusbook.rules import MONTHS, Rules

MIN_HISTORY_MONTHS = 3
HOLDOUT_EVERY = 20

# Lower bound on the attainment RMSE: even a perfect training fit leaves forecast uncertainty.
_MIN_ERROR = 0.01
# The scale of a logistic distribution whose standard deviation is 1.
_LOGISTIC_SCALE = math.sqrt(3) / math.pi


def _share_above_target(expected: Column, scale: float) -> Column:
    """Return the fraction of expected sales contributed by above-target outcomes.

    This exceeds the probability of beating the target, since those outcomes are also larger. The
    formula uses the partial expectation of a logistic distribution of attainment.
    """
    margin = (expected - 1) / scale
    mean_excess = scale * (
        F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    )
    return F.least(F.try_divide(logistic(margin) + mean_excess, expected), F.lit(1.0))


def forecast(months: DataFrame, rules: Rules, month: str = "Dec") -> DataFrame:
    """Forecast each employee's sales, probability of exceeding target and bonus for ``month``.

    ``months`` contains the first sale and target per employee and month. The model is trained on
    earlier months only; ``actual_sales`` is included for comparison.
    """
    if month not in MONTHS[QUARTER:]:
        raise ValueError(f"month must be one of {MONTHS[QUARTER:]}, got {month!r}")
    month_no = MONTHS.index(month) + 1
    is_forecast_month = F.col("month_no") == month_no
    profiles = yearly_profiles(
        months,
        F.max(F.when(is_forecast_month, F.col("target"))).alias("target"),
        F.max(F.when(is_forecast_month & is_usable(), F.col("sales"))).alias(
            "actual_sales"
        ),
        attainment=F.when(F.col("month_no") < month_no, capped_attainment()),
    )
    model = AttainmentModel.for_coming_month(profiles, month_no)
    employees = model.histories(profiles).filter(
        (F.col("target") > 0) & (F.col("months_seen") >= MIN_HISTORY_MONTHS)
    )

    expected = F.col("expected_attainment")
    predicted_sales = expected * F.col("target").cast("double")
    scale = max(model.error, _MIN_ERROR) * _LOGISTIC_SCALE
    hit_probability = logistic((expected - 1) / scale)
    premium = float((rules.above_pct - rules.base_pct) / 100)
    bonus_rate = float(rules.base_pct / 100) + premium * _share_above_target(
        expected, scale
    )
    return model.predict(employees.withColumn("month_no", F.lit(month_no))).select(
        "emp_id",
        "target",
        "actual_sales",
        predicted_sales.alias("predicted_sales"),
        hit_probability.alias("hit_probability"),
        (predicted_sales * bonus_rate).alias("predicted_payout"),
    )


def impute(months: DataFrame) -> DataFrame:
    """Impute sales for months with a positive target and a missing or negative amount.

    Every twentieth valid sale is excluded from training and also estimated, marked ``HOLDOUT``,
    so imputation error can be measured on each run.
    """
    kind = (
        F.when(F.col("sales").isNull() | (F.col("sales") < 0), "TO_FILL")
        .when(F.col("sale_id") % HOLDOUT_EVERY == 0, "HOLDOUT")
        .alias("kind")
    )
    reported = months.filter(F.col("sale_id").isNotNull() & (F.col("target") > 0))
    reported = staged(
        reported.select("sale_id", kind, "emp_id", "month_no", "sales", "target")
    )
    should_impute = F.col("kind").isNotNull()
    profiles = yearly_profiles(
        reported.filter(~should_impute), attainment=capped_attainment()
    )
    model = AttainmentModel.for_gaps(profiles)
    rows_to_impute = reported.filter(should_impute).join(
        model.histories(profiles), "emp_id", "left"
    )
    return model.predict(rows_to_impute).select(
        "sale_id",
        "kind",
        "emp_id",
        month_name().alias("month"),
        "sales",
        "target",
        (F.col("expected_attainment") * F.col("target").cast("double")).alias(
            "estimated_sales"
        ),
    )
