"""Ledger breakdowns: subtotals, statements, attainment and cost by assignment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bonusbook.functions.conditions import all_not_null
from bonusbook.functions.money import ceil_divide, from_cents, to_cents, total
from bonusbook.functions.months import month_number
from bonusbook.operators import ledger, pricing
from bonusbook.operators.pairing import join_employees, with_master_rows
from bonusbook.plans.joins import skew_aware_join
from bonusbook.rules import MONTHS, Rules
from bonusbook.sources.datasets import EMPLOYEE_MONTH
from bonusbook.sources.inputs import Inputs

PLAN_YEAR = 2025
# Overflow bucket for attainment above 200% of target.
LAST_BUCKET = 201


def _cube_base(inputs: Inputs, rules: Rules) -> DataFrame:
    """Pre-aggregate the ledger by region and role, for each month and for ``all_months``.

    A distinct count would expand every ledger row into all eight subtotals. An id that is unique
    in the employee master has a single region and role, so it is pre-aggregated into ``counted``.
    Only duplicated ids are kept in ``person`` for the distinct count.
    """
    distributions = [inputs.target_load]
    sales = pricing.with_bonus_and_variance(ledger.payable_sales(inputs), rules)
    min_target_id = F.min("target_id").alias("target_id")
    employee_months = sales.groupBy(*EMPLOYEE_MONTH).agg(
        *ledger.additive_metrics(), min_target_id
    )

    all_months = F.col("all_months")
    periods = (
        join_employees(
            with_master_rows(employee_months, inputs.employees, distributions),
            inputs,
            distributions,
        )
        .withColumn("person", F.when(F.col("master_rows") > 1, F.col("emp_id")))
        .withColumn("all_months", F.explode(F.lit([False, True])))
        .withColumn("month", F.when(~all_months, F.col("month")))
    )
    group_keys = ("region", "role", "all_months", "month", "person")
    # An employee has one row per month, so collapse their rows to count them once for the year.
    aggregated = ledger.roll_up(
        periods, *group_keys, F.when(all_months, F.col("emp_id")), n=F.count("*")
    )
    headcount = (
        F.when(all_not_null("person"), 0).when(all_months, 1).otherwise(F.col("n"))
    )
    return ledger.roll_up(aggregated, *group_keys, counted=F.sum(headcount))


def cube(inputs: Inputs, rules: Rules) -> DataFrame:
    """Aggregate headcount and amounts by region, role and month, including all subtotals."""
    period_columns = ["all_months", "month"]
    grouping_sets = [
        [*period_columns, *dimensions]
        for dimensions in ([], ["region"], ["role"], ["region", "role"])
    ]
    amount_columns = ("total_sales", "total_payout", "total_variance")
    aggregated = (
        _cube_base(inputs, rules)
        .groupingSets(grouping_sets, *period_columns, "region", "role")
        .agg(
            (F.grouping("region") == 1).alias("all_regions"),
            (F.grouping("role") == 1).alias("all_roles"),
            (F.sum("counted") + F.count_distinct("person")).alias("headcount"),
            *(total(name).alias(name) for name in amount_columns),
        )
    )
    return aggregated.select(
        "all_regions",
        "all_roles",
        "all_months",
        "region",
        "role",
        "month",
        "headcount",
        *amount_columns,
    )


def statements(entries: DataFrame) -> DataFrame:
    """Return totals, year-to-date totals and above-target streak per employee and calendar month.

    Rows are aggregated by month first, so each window partition has at most twelve rows.
    """
    amount_columns = ("sales", "target", "payout")
    monthly_totals = (
        entries.filter(F.col("month").isin(*MONTHS))
        .groupBy(*EMPLOYEE_MONTH)
        .agg(*(total(name).alias(name) for name in amount_columns))
        .withColumn("month_no", month_number())
    )
    employee_window = Window.partitionBy("emp_id").orderBy("month_no")
    ytd_window = employee_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ytd_totals = (
        from_cents(F.sum(to_cents(name)).over(ytd_window)).alias(f"ytd_{name}")
        for name in amount_columns
    )
    # Build a bitmask of months missing or not above target. Its highest bit is the last break.
    month_bit = F.expr("shiftleft(1, month_no)")
    is_above_target = (F.col("target") > 0) & (F.col("sales") > F.col("target"))
    break_mask = (2 * month_bit - 1) - F.sum(
        F.when(is_above_target, month_bit).otherwise(0)
    ).over(ytd_window)
    last_break_month = F.length(F.bin(break_mask)) - 1
    streak = (F.col("month_no") - last_break_month).alias("streak")
    return monthly_totals.select(*EMPLOYEE_MONTH, *amount_columns, *ytd_totals, streak)


def attainment_histogram(entries: DataFrame) -> DataFrame:
    """Bucket ledger rows by role and percent of target, rounded up: 101 is just above target."""
    sales, target = F.col("sales"), F.col("target")
    bucket = F.when(sales * 100 > target * (LAST_BUCKET - 1), LAST_BUCKET).otherwise(
        ceil_divide(sales * 100, target)
    )
    buckets = (
        entries.filter(target > 0)
        .groupBy("role", bucket.cast("int").alias("bucket"))
        .agg(F.count("*").alias("n_rows"), total("payout").alias("total_payout"))
    )
    role_row_count = F.sum("n_rows").over(Window.partitionBy("role"))
    return buckets.withColumn("share", F.col("n_rows") / role_row_count)


def _monthly_assignments(changes: DataFrame, year: int) -> DataFrame:
    """Collect each employee's ``assignments`` in effect at the start of any month of the year.

    A change applies from the first month that starts at or after its timestamp. Only the latest
    change per effective month is kept, so each array has at most twelve elements.
    """
    effective_at = F.col("effective_at")
    effective_date = effective_at.cast("date")
    is_month_start = effective_at == F.trunc(effective_date, "month").cast(
        "timestamp_ntz"
    )
    effective_month = (
        (F.year(effective_date) - year) * len(MONTHS)
        + F.month(effective_date)
        + (~is_month_start).cast("int")
    )
    assignment = F.struct("from_month", "latest.region", "latest.role")
    return (
        changes.filter(
            (F.col("change_type") == "UPSERT") & (effective_month <= len(MONTHS))
        )
        .groupBy("emp_id", F.greatest(effective_month, F.lit(1)).alias("from_month"))
        .agg(
            F.max(F.struct(effective_at, "change_id", "region", "role")).alias("latest")
        )
        .groupBy("emp_id")
        .agg(F.collect_list(assignment).alias("assignments"))
    )


def by_assignment(
    inputs: Inputs, changes: DataFrame, rules: Rules, year: int = PLAN_YEAR
) -> DataFrame:
    """Sum monthly bonus cost by region and role as of month start, defaulting to master data."""
    entries = ledger.entries(inputs, rules).filter(F.col("month").isin(*MONTHS))
    joined = skew_aware_join(
        entries,
        _monthly_assignments(changes, year),
        ["emp_id"],
        "left",
        left_loads=inputs.ledger_loads,
    )
    assignments_to_date = F.filter(
        "assignments", lambda assignment: assignment["from_month"] <= F.col("month_no")
    )
    current_assignment = F.col("held")
    cost_dimensions = (
        F.when(current_assignment.isNull(), F.col(name))
        .otherwise(current_assignment[name])
        .alias(name)
        for name in ("region", "role")
    )
    return (
        joined.withColumn("month_no", month_number())
        .withColumn("held", F.array_max(assignments_to_date))
        .groupBy("month", *cost_dimensions)
        .agg(
            ledger.headcount().alias("headcount"), total("payout").alias("total_payout")
        )
    )
