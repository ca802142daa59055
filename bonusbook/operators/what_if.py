"""What-if analysis of annual bonus cost under alternative rates or higher targets."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from bonusbook.functions.conditions import all_not_null
from bonusbook.functions.money import (
    MONEY_TYPE,
    ceil_divide,
    round_to_cents,
    pct_to_fraction,
    from_cents,
    to_cents,
    total,
)
from bonusbook.plans.combine import union_all
from bonusbook.plans.staging import staged
from bonusbook.rules import Rules

BUDGET_PCT = Decimal("90")
# Spark disables whole-stage codegen for aggregates with more than about 100 columns.
PLANS_PER_PASS = 25

_BASIS_POINTS = 10_000
_PLAN_RESULTS_SCHEMA = (
    "array<struct<plan_id bigint, plan_name string, rows_above bigint, paid bigint>>"
)


def _plan_payout_agg(plan: Row) -> Column:
    """Build an aggregate of a plan's above-threshold row count and payout, in integer cents.

    Integer arithmetic is several times faster here than decimal. Amounts are split into quotient
    and remainder to prevent overflow. Dividing by 2000 also keeps the first term even, so the
    remainder term alone determines half-even rounding.
    """
    threshold, above_rate, base_rate = (
        int(pct * 10) for pct in (plan.threshold_pct, plan.above_pct, plan.base_pct)
    )
    is_above = f"sales > target div 1000 * {threshold} + floor(target % 1000 * {threshold} / 1000)"
    per_mille = f"if({is_above}, {above_rate}, {base_rate})"
    payout = f"sales div 2000 * 2 * {per_mille} + bigint(rint(sales % 2000 * {per_mille} / 1000))"
    metrics = (F.expr(f"count_if({is_above})"), F.expr(f"sum({payout})"))
    return F.struct(F.lit(plan.plan_id), F.lit(plan.plan_name), *metrics)


def _aggregate_plan_costs(cents_df: DataFrame, plans: list[Row]) -> DataFrame:
    annual_totals = cents_df.groupBy("emp_id", "region").agg(
        F.sum("payout").alias("payout"),
        F.array(*map(_plan_payout_agg, plans))
        .cast(_PLAN_RESULTS_SCHEMA)
        .alias("plans"),
    )
    change = F.col("paid") - F.col("payout")
    return (
        annual_totals.select("region", "payout", F.inline("plans"))
        .groupBy("plan_id", "plan_name", "region")
        .agg(
            F.sum("rows_above").alias("rows_above"),
            from_cents(F.sum("paid")).alias("plan_payout"),
            from_cents(F.sum(change)).alias("cost_change"),
            F.count_if(change > 0).alias("winners"),
            F.count_if(change < 0).alias("losers"),
        )
    )


def plan_costs(entries: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute annual cost, cost change and winner and loser counts per candidate plan and region.

    ``plans`` is small and manually maintained, so it is collected to the driver. Plans become
    columns of one aggregate to avoid replicating ledger rows; longer lists run in batches.
    """
    plan_rows = plans.collect()
    amounts = (to_cents(name).alias(name) for name in ("sales", "target", "payout"))
    cents_df = entries.select("emp_id", "region", *amounts)
    if len(plan_rows) <= PLANS_PER_PASS:
        return _aggregate_plan_costs(cents_df, plan_rows)
    cents_df = staged(cents_df)
    offsets = range(0, len(plan_rows), PLANS_PER_PASS)
    return union_all(
        _aggregate_plan_costs(cents_df, plan_rows[i : i + PLANS_PER_PASS])
        for i in offsets
    )


def _savings_by_uplift(entries: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate savings by region and the ``uplift_bp`` at which rows drop to the base rate.

    Rows that never drop are grouped under an uplift of 0.
    """
    sales, target = F.col("sales"), F.col("target")
    can_demote = (sales > target) & (sales <= target * 2)
    uplift_bp = F.when(
        can_demote, ceil_divide((sales - target) * _BASIS_POINTS, target)
    ).otherwise(0)
    saving = F.when(
        can_demote,
        F.col("payout") - round_to_cents(sales * pct_to_fraction(rules.base_pct)),
    )
    return (
        entries.filter(all_not_null("region"))
        .groupBy("region", uplift_bp.cast("int").alias("uplift_bp"))
        .agg(
            total("payout").alias("payout"),
            total(saving).alias("saving"),
            F.count_if(can_demote).alias("dropped"),
        )
    )


def target_uplift(
    entries: DataFrame, rules: Rules, budget_pct: Decimal = BUDGET_PCT
) -> DataFrame:
    """Find the minimum uniform target uplift, up to 100%, that brings each region within budget.

    No search is needed: each row above target drops to the base rate at a known uplift. Savings
    are aggregated by uplift, so the cumulative sum covers at most 10,001 rows per region.
    """
    region_window = Window.partitionBy("region")
    cumulative_window = region_window.orderBy("uplift_bp")
    current = F.col("current_payout")
    budget = F.col("budget")
    cost_curve = (
        _savings_by_uplift(entries, rules)
        .withColumn(
            "current_payout", F.sum("payout").over(region_window).cast(MONEY_TYPE)
        )
        .withColumn(
            "budget",
            round_to_cents(current * pct_to_fraction(Decimal(str(budget_pct)))),
        )
        .withColumn(
            "new_payout",
            (current - F.sum("saving").over(cumulative_window)).cast(MONEY_TYPE),
        )
        .withColumn("rows_demoted", F.sum("dropped").over(cumulative_window))
    )
    baseline = F.struct(
        F.lit(0).alias("uplift_bp"),
        current.alias("new_payout"),
        F.lit(0).cast("bigint").alias("rows_demoted"),
    )
    uplifted = F.struct("uplift_bp", "new_payout", "rows_demoted")
    feasible = F.when(current <= budget, baseline).when(
        F.col("new_payout") <= budget, uplifted
    )
    by_region = cost_curve.groupBy("region", current, budget).agg(
        F.min(feasible).alias("least")
    )
    return by_region.select("region", current, budget, "least.*")
