"""Unsupervised anomaly scoring for payouts.

Each ledger row has three deviation features: payout and target relative to the same role and
month, and attainment relative to the employee's own history. The score is their Mahalanobis
distance, so a high payout explained by a high target scores lower than an unexplained one.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.months import month_number
from bonusbook.models.expectation import AttainmentModel, log_residual
from bonusbook.models.moments import gram_matrix, weighted_sum
from bonusbook.models.profiles import attainment, capped_attainment, yearly_profiles
from bonusbook.operators import ledger
from bonusbook.operators.ledger import ENTRY_ID
from bonusbook.plans.joins import skew_aware_join, join_group_aggregates
from bonusbook.plans.ordering import with_row_number
from bonusbook.plans.skew import KeyDistribution
from bonusbook.plans.staging import staged
from bonusbook.rules import Rules
from bonusbook.sources.inputs import Inputs

OUTPUT_COLUMNS = (*ENTRY_ID, "emp_id", "role", "month", "sales", "target", "payout")

_DEVIATION_FEATURES = ("payout_for_peers", "target_for_peers", "sales_for_history")
# For normally distributed features, 99.9% of rows fall within this distance.
_MAX_INLIER_DISTANCE = 4.03
# Treat deviations of about 1% as noise, even if the data has no larger ones.
_MIN_VARIANCE = 1e-4


def _with_deviation_features(inputs: Inputs, rules: Rules) -> DataFrame:
    entries = staged(
        ledger.entries(inputs, rules).select(*OUTPUT_COLUMNS), compact=True
    )
    df = entries.withColumn("month_no", month_number())
    profiles = yearly_profiles(df, attainment=capped_attainment())
    model = AttainmentModel.for_gaps(profiles)

    # The log of a non-positive amount is null, so those amounts are excluded from the means.
    peer_means = df.groupBy("role", "month_no").agg(
        F.avg(F.log("payout")).alias("usual_payout"),
        F.avg(F.log("target")).alias("usual_target"),
    )
    df = join_group_aggregates(
        KeyDistribution(df, ["role", "month_no"], ENTRY_ID), staged(peer_means)
    )
    histories = model.histories(profiles)
    df = skew_aware_join(
        df, histories, ["emp_id"], "left", left_loads=inputs.ledger_loads
    )
    deviations = (
        F.log("payout") - F.col("usual_payout"),
        F.log("target") - F.col("usual_target"),
        log_residual(attainment()),
    )
    return model.predict(df).select(
        *OUTPUT_COLUMNS,
        *(
            F.zeroifnull(deviation).alias(name)
            for name, deviation in zip(_DEVIATION_FEATURES, deviations, strict=True)
        ),
    )


def _covariance(features: DataFrame) -> np.ndarray:
    row_count, gram = gram_matrix(features, _DEVIATION_FEATURES)
    return gram / max(row_count, 1) + _MIN_VARIANCE * np.eye(len(_DEVIATION_FEATURES))


def _mahalanobis_distance(covariance: np.ndarray) -> Column:
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    return F.sqrt(
        sum(
            weighted_sum(dict(zip(_DEVIATION_FEATURES, row, strict=True))) ** 2
            for row in whitening
        )
    )


def score_payouts(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return every ledger row with its ``anomaly_score``, ``anomaly_rank`` and ``main_reason``."""
    features = staged(_with_deviation_features(inputs, rules), compact=True)
    # Outliers inflate the covariance, so re-estimate it from the inliers only.
    covariance = _covariance(
        features.filter(
            _mahalanobis_distance(_covariance(features)) <= _MAX_INLIER_DISTANCE
        )
    )
    feature_scores = (
        F.struct(
            (F.abs(name) / float(stddev)).alias("size"),
            F.lit(name.upper()).alias("reason"),
        )
        for name, stddev in zip(
            _DEVIATION_FEATURES, np.sqrt(covariance.diagonal()), strict=True
        )
    )
    scored = features.select(
        *OUTPUT_COLUMNS,
        F.greatest(*feature_scores)["reason"].alias("main_reason"),
        _mahalanobis_distance(covariance).alias("anomaly_score"),
    )
    return with_row_number(
        scored, [F.desc("anomaly_score"), *ENTRY_ID], "anomaly_rank", compact=True
    )
