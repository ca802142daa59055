"""Payout anomaly scores: peer-group z-scores and change from the employee's previous payout."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.conditions import all_not_null
from bonusbook.functions.money import safe_divide
from bonusbook.functions.months import month_number
from bonusbook.operators.ledger import ENTRY_ID
from bonusbook.plans.combine import union_all
from bonusbook.plans.joins import join_group_aggregates
from bonusbook.plans.ordering import with_previous
from bonusbook.plans.skew import KeyDistribution
from bonusbook.plans.staging import staged
from bonusbook.rules import Rules
from bonusbook.sources.inputs import Inputs

MAX_CLIPPING_PASSES = 10

# Z-scores are first rounded to 12 decimal places. Otherwise, floating-point noise would make
# exact ties round nondeterministically between runs.
_NOISE_SCALE = 1e12


def _mean_and_stddev() -> list[Column]:
    """Return payout mean and population stddev aggregates. Stddev is null if all are equal."""
    payout = F.col("payout").cast("double")
    varies = F.min("payout") < F.max("payout")
    return [
        F.avg(payout).alias("mean"),
        F.when(varies, F.stddev_pop(payout)).alias("deviation"),
    ]


def _zscore() -> Column:
    """Compute the payout z-score from ``mean`` and ``deviation``.

    The result is rounded half-even to three decimal places and is never negative zero.
    """
    unrounded = F.try_divide(
        F.col("payout").cast("double") - F.col("mean"), F.col("deviation")
    )
    return F.rint(F.rint(unrounded * _NOISE_SCALE) / (_NOISE_SCALE / 1000)) / 1000 + 0.0


def with_zscore(entries: DataFrame, rules: Rules) -> DataFrame:
    """Add each payout's ``zscore`` within its peer group (by default, its role).

    The score is null if any peer column is null or the group has zero variance. ``entries`` is
    scanned twice and should be staged.
    """
    keys = rules.peer_columns
    stats = staged(
        entries.filter(all_not_null(*keys)).groupBy(*keys).agg(*_mean_and_stddev())
    )
    joined = join_group_aggregates(
        KeyDistribution(entries, keys, ENTRY_ID), stats, "left"
    )
    return joined.select(*entries.columns, _zscore().alias("zscore"))


def is_outlier(rules: Rules) -> Column:
    """Return whether the absolute value of the rounded ``zscore`` exceeds the threshold."""
    return F.abs("zscore") > float(rules.zscore_limit)


def with_previous_payout(entries: DataFrame, inputs: Inputs) -> DataFrame:
    """Add ``prev_payout`` from the employee's previous ledger row, skipping missing months.

    ``opens_month`` marks the first row of each sale. There is one sale per employee and month.
    """
    order_by = [month_number().asc_nulls_last(), *ENTRY_ID]
    df = entries.withColumn("_paid", F.struct("sale_id", "payout"))
    return with_previous(
        df, "emp_id", order_by, "_paid", "_before", inputs.ledger_loads
    ).select(
        *entries.columns,
        F.col("_before.payout").alias("prev_payout"),
        (~F.col("sale_id").eqNullSafe(F.col("_before.sale_id"))).alias("opens_month"),
    )


def payout_change() -> Column:
    """Return the relative change from ``prev_payout``, rounded half-even to three decimals."""
    return safe_divide(F.col("payout") - F.col("prev_payout"), F.col("prev_payout"), 3)


def is_spike(rules: Rules) -> Column:
    """Return whether the rounded change exceeds the spike threshold.

    False for an employee's first row or when the previous payout is zero.
    """
    # Check for an increase first to skip the expensive decimal division on all other rows.
    increased = F.col("payout") > F.col("prev_payout")
    return F.coalesce(increased & (payout_change() > rules.spike_limit), F.lit(False))


def period_changes(history: DataFrame) -> DataFrame:
    """Return each payout with the previous payout and the relative change, ``mom_change``."""
    change = payout_change().cast("double").alias("mom_change")
    return history.select(*ENTRY_ID, "emp_id", "month", "payout", "prev_payout", change)


def _unrounded_zscore_threshold(rules: Rules) -> float:
    """Return the largest unrounded z-score that stays within the threshold after rounding."""
    thousandths = math.floor(rules.zscore_limit * 1000)
    tie_rounds_down = thousandths % 2 == 0
    return (thousandths + 0.5) / 1000 + (
        0.5 if tie_rounds_down else -0.5
    ) / _NOISE_SCALE


def _run_clipping_pass(inliers: DataFrame, rules: Rules) -> DataFrame:
    """Run one sigma-clipping pass, returning old and new bounds for peer groups with outliers."""
    payout = F.col("payout").cast("double")
    margin = F.col("deviation") * _unrounded_zscore_threshold(rules)
    return (
        inliers.withColumns({"old_low": F.col("low"), "old_high": F.col("high")})
        .groupBy(*rules.peer_columns, "old_low", "old_high")
        .agg(
            *_mean_and_stddev(),
            F.min(payout).alias("least"),
            F.max(payout).alias("most"),
        )
        .withColumn("low", F.greatest("old_low", F.col("mean") - margin))
        .withColumn("high", F.least("old_high", F.col("mean") + margin))
        .filter((F.col("least") < F.col("low")) | (F.col("most") > F.col("high")))
    )


def clipped_outliers(
    entries: DataFrame, rules: Rules, max_passes: int = MAX_CLIPPING_PASSES
) -> DataFrame:
    """Find outliers by iterative sigma clipping, stopping at convergence or ``max_passes``.

    A peer group's inliers always fall in a single interval, so each pass is a small aggregation
    that tightens two bounds per group. Individual rows are only flagged at the end.
    ``entries`` is scanned once per pass and should be staged.
    """
    peers = KeyDistribution(
        entries.filter(all_not_null(*rules.peer_columns)), rules.peer_columns, ENTRY_ID
    )
    payout = F.col("payout").cast("double")
    in_bounds = payout.between(F.col("low"), F.col("high"))
    in_old_bounds = payout.between(F.col("old_low"), F.col("old_high"))

    inliers = peers.rows.withColumns({"low": F.lit(-math.inf), "high": F.lit(math.inf)})
    pass_results = []
    for pass_no in range(1, max_passes + 1):
        bounds = staged(_run_clipping_pass(inliers, rules))
        pass_results.append(bounds.withColumn("round_no", F.lit(pass_no)))
        if bounds.isEmpty():
            break
        inliers = join_group_aggregates(peers, bounds).filter(in_bounds)

    pass_stats = F.struct(
        "round_no", "mean", "deviation", "old_low", "old_high", "low", "high"
    )
    final_bounds = (F.max("low").alias("low"), F.min("high").alias("high"))
    pass_history = F.collect_list(pass_stats).alias("tests")
    group_results = (
        union_all(pass_results).groupBy(*peers.key).agg(*final_bounds, pass_history)
    )
    outliers = join_group_aggregates(peers, group_results).filter(~in_bounds)
    by_pass = outliers.select(*entries.columns, F.inline("tests")).filter(
        in_old_bounds & ~in_bounds
    )
    return by_pass.select(*entries.columns, "round_no", _zscore().alias("zscore"))
