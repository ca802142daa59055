"""Breakdowns, rankings, samples and what-if costs derived from the ledger."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from bonusbook.operators import breakdowns, ledger, ranking, sampling, sketches, what_if
from bonusbook.plans.staging import new_staging_path, staged
from bonusbook.rules import DEFAULT_RULES, Rules
from bonusbook.sources.inputs import read_inputs
from bonusbook.sources.tables import read_table, store_table


def _entries(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    return ledger.entries(read_inputs(spark, data_dir), rules)


def payout_cube(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate bonus cost and variance by region, role and month, with all subtotals."""
    return breakdowns.cube(read_inputs(spark, data_dir), rules)


def payout_statements(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return monthly employee statements with year-to-date totals and above-target streaks."""
    return breakdowns.statements(_entries(spark, data_dir, rules))


def payout_by_assignment(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    year: int = breakdowns.PLAN_YEAR,
) -> DataFrame:
    """Attribute bonus cost to each employee's region and role as of the payout month."""
    changes_df = read_table(spark, data_dir, "employee_changes")
    return breakdowns.by_assignment(
        read_inputs(spark, data_dir), changes_df, rules, year
    )


def attainment_histogram(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a target attainment histogram per role, to show bunching above the bonus threshold."""
    return breakdowns.attainment_histogram(_entries(spark, data_dir, rules))


def peer_rank(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank employees by annual bonus within their role, and within their region and role."""
    totals_df = ledger.employee_totals(read_inputs(spark, data_dir), rules)
    return ranking.peer_ranks(ledger.listed_employees(totals_df))


def plan_costs(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each candidate rate plan's cost on the year's sales, and who would gain or lose."""
    plans_df = read_table(spark, data_dir, "bonus_plans")
    return what_if.plan_costs(_entries(spark, data_dir, rules), plans_df)


def budget_target_uplift(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    budget_pct: Decimal = what_if.BUDGET_PCT,
) -> DataFrame:
    """Compute the target increase each region needs to bring its bonus cost within budget."""
    return what_if.target_uplift(_entries(spark, data_dir, rules), rules, budget_pct)


def approx_headcount(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write sketches of paid employees per region and month, and roll them up into headcounts."""
    output_path = output_dir or new_staging_path(spark, "headcount")
    sketches_df = sketches.headcount_sketches(_entries(spark, data_dir, rules))
    return sketches.headcounts(
        store_table(sketches_df, f"{output_path}/headcount_sketches")
    )


def approx_payout_quantiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the median and tail percentiles of monthly payouts per role."""
    return sketches.payout_quantiles(_entries(spark, data_dir, rules))


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    share: Decimal = sampling.AUDIT_SHARE,
    seed: int = sampling.AUDIT_SEED,
) -> DataFrame:
    """Sample payouts reproducibly, stratified by region and role, weighted to estimate totals."""
    columns = (*ledger.ENTRY_ID, "emp_id", "region", "role", "month", "payout")
    entries_df = staged(_entries(spark, data_dir, rules).select(*columns))
    return sampling.audit_sample(entries_df, share, seed)
