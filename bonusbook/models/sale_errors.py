"""Predict the probability that a reported sales amount is wrong, using audit results as labels."""

from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.months import month_number
from bonusbook.models.expectation import AttainmentModel, log_residual
from bonusbook.models.moments import logistic, weighted_sum
from bonusbook.models.profiles import (
    attainment,
    capped_attainment,
    employee_months,
    yearly_profiles,
)
from bonusbook.plans.joins import skew_aware_join
from bonusbook.plans.staging import cached, staged
from bonusbook.sources.inputs import Inputs

TEST_EVERY = 4

# Knots of the piecewise linear response to positive and negative log residuals (``surprise``).
_KNOTS = (0.1, 0.25, 0.4, 0.7, 1.2, 2.0)
# L2 regularization strength. Its effect decreases as the number of labels grows.
_PRIOR_STRENGTH = 0.3
_TOLERANCE = 1e-3

_FEATURES = {
    "is_missing": "sales IS NULL",
    "is_negative": "sales < 0",
    "is_zero": "sales = 0",
    "is_repeat": "is_repeat",
    "beats_target": "sales > target",
    # Shared accounts have many small deals that are far below target but still valid.
    "is_small_repeat": "is_repeat AND surprise < -0.4",
    **{
        f"{side}_{segment}": f"least(greatest({sign}surprise - {low}D, 0), {high}D - {low}D)"
        for side, sign in (("over", "+"), ("under", "-"))
        for segment, (low, high) in enumerate(pairwise(_KNOTS))
    },
}


def get_audit_labels(audits: DataFrame) -> DataFrame:
    """Return each audited sale's latest non-null audit result as its ``label``."""
    resolved_audits = audits.dropna(subset=["sale_id", "is_error"])
    return resolved_audits.groupBy("sale_id").agg(
        F.max_by("is_error", "audit_id").alias("label")
    )


def _fit_error_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return the error probability as a column expression."""
    feature_vector = array_to_vector(F.array(*_FEATURES)).alias("features")
    with cached(
        staged(examples).select(feature_vector, F.col("label").cast("double"))
    ) as training:
        n_examples, n_errors = training.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if n_errors in (0, n_examples):
            # A classifier needs both classes, so fall back to the smoothed base rate.
            return F.lit((n_errors + 1) / (n_examples + 2))
        # With so few features, Newton's method needs far fewer passes than gradient descent.
        model = GeneralizedLinearRegression(
            family="binomial", regParam=_PRIOR_STRENGTH / n_examples, tol=_TOLERANCE
        ).fit(training)
    weights = dict(zip(_FEATURES, model.coefficients.toArray(), strict=True))
    return logistic(weighted_sum(weights) + model.intercept)


def score_sales(inputs: Inputs, audits: DataFrame) -> DataFrame:
    """Return the ``error_probability``, ``label`` and ``split`` of every raw sale.

    A logistic regression scores how far the amount deviates from the value predicted by the
    employee's other months. Labels for every fourth sale are held out as ``TEST`` for evaluation.
    """
    profiles = yearly_profiles(
        employee_months(inputs.sales, inputs.targets),
        attainment=capped_attainment(),
        targets=F.col("target"),
        first_ids=F.col("sale_id"),
    )
    attainment_model = AttainmentModel.for_gaps(profiles)
    histories = attainment_model.histories(profiles)

    def with_features(sales: DataFrame) -> DataFrame:
        month_index = F.col("month_no") - 1
        df = skew_aware_join(
            sales, histories, ["emp_id"], "left", left_loads=[inputs.sales_load]
        )
        df = (
            df.withColumn("month_no", month_number())
            .withColumn("target", F.get("targets", month_index))
            .withColumn(
                "is_repeat", F.get("first_ids", month_index) != F.col("sale_id")
            )
        )
        df = attainment_model.predict(df).withColumn(
            "surprise", F.when(F.col("sales") > 0, log_residual(attainment()))
        )
        features = (
            f"nvl(double({sql}), 0) AS {name}" for name, sql in _FEATURES.items()
        )
        return df.selectExpr("sale_id", "split", "label", *features)

    split = (
        F.when(F.col("label").isNull(), "UNLABELLED")
        .when(F.col("sale_id") % TEST_EVERY == 0, "TEST")
        .otherwise("TRAIN")
    )
    sales = inputs.sales.join(get_audit_labels(audits), "sale_id", "left").withColumn(
        "split", split
    )
    probability = _fit_error_model(
        with_features(sales.filter(F.col("split") == "TRAIN"))
    )
    return with_features(sales).select(
        "sale_id", "split", "label", probability.alias("error_probability")
    )
