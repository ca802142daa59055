"""Evaluate the outlier and spike detectors against audit labels across a range of thresholds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bonusbook.functions.conditions import all_not_null
from bonusbook.functions.money import RATE_TYPE
from bonusbook.operators import scores
from bonusbook.operators.anomalies import MOM_SPIKE, PAYOUT_OUTLIER
from bonusbook.plans.combine import union_all
from bonusbook.rules import Rules

# Thresholds range from 0.1 to 5.0 in steps of 0.1.
THRESHOLD_COUNT = 50

_DETECTORS = [PAYOUT_OUTLIER.code, MOM_SPIKE.code]


def _count_thresholds_exceeded(score: Column) -> Column:
    """Count the thresholds strictly below a score with three decimal places."""
    clamped = F.least(
        F.greatest(score.cast("double"), F.lit(0.0)), F.lit(float(THRESHOLD_COUNT))
    )
    tenths_below = F.floor((F.rint(clamped * 1000) - 1) / 100)
    return F.least(F.greatest(tenths_below, F.lit(0)), F.lit(THRESHOLD_COUNT))


def detector_scorecard(
    history: DataFrame, audits: DataFrame, rules: Rules
) -> DataFrame:
    """Compute flag counts, precision and recall over paid sales per detector and threshold.

    Each sale is labeled by its latest audit with a verdict. Sales are bucketed by the highest
    threshold they exceed, so the cumulative sums run over only about 100 bucket counts.
    ``history`` should be staged.
    """
    per_sale = (
        scores.with_zscore(history, rules)
        .groupBy("sale_id")
        .agg(
            F.max(_count_thresholds_exceeded(F.abs("zscore"))).alias(
                PAYOUT_OUTLIER.code
            ),
            F.max(_count_thresholds_exceeded(scores.payout_change())).alias(
                MOM_SPIKE.code
            ),
        )
    )
    audits_by_sale = audits.filter(all_not_null("sale_id", "is_error")).groupBy(
        "sale_id"
    )
    labels = audits_by_sale.agg(F.max_by("is_error", "audit_id").alias("is_error"))
    labeled_sales = per_sale.join(labels, "sale_id", "left").unpivot(
        ["sale_id", "is_error"], _DETECTORS, "detector", "level"
    )
    threshold_grid = history.sparkSession.range(
        1, THRESHOLD_COUNT + 1, numPartitions=1
    ).select(F.col("id").alias("level"), F.explode(F.lit(_DETECTORS)).alias("detector"))
    detector_window = Window.partitionBy("detector")
    cumulative_window = detector_window.orderBy(F.desc("level"))
    error_count = F.count_if("is_error")
    level_counts = (
        union_all([labeled_sales, threshold_grid])
        .groupBy("detector", "level")
        .agg(
            F.sum(F.count("sale_id")).over(cumulative_window).alias("flagged_sales"),
            F.sum(error_count).over(cumulative_window).alias("true_flags"),
            F.sum(F.count_if(~F.col("is_error")))
            .over(cumulative_window)
            .alias("false_flags"),
            F.sum(error_count).over(detector_window).alias("errors"),
        )
    )
    true_positives = F.col("true_flags")
    return level_counts.filter(F.col("level") > 0).select(
        "detector",
        (F.col("level") / 10).cast(RATE_TYPE).alias("threshold"),
        "flagged_sales",
        "true_flags",
        "false_flags",
        (F.col("errors") - true_positives).alias("missed_errors"),
        F.try_divide(true_positives, true_positives + F.col("false_flags")).alias(
            "flag_precision"
        ),
        F.try_divide(true_positives, "errors").alias("flag_recall"),
    )
