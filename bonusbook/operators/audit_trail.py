"""Audit which rows cleaning and joins silently leave unpaid or pay more than once, and why."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.conditions import all_not_null
from bonusbook.functions.money import MONEY_TYPE, round_to_cents, money_lit, total
from bonusbook.functions.months import month_name
from bonusbook.operators import ledger, pricing
from bonusbook.operators.cleaning import first_sales_and_targets, first_row
from bonusbook.operators.pairing import join_targets, with_master_rows
from bonusbook.plans.combine import union_all
from bonusbook.plans.grouping import aggregate_by_key
from bonusbook.plans.joins import skew_aware_join
from bonusbook.plans.staging import staged
from bonusbook.rules import MONTHS, Rules
from bonusbook.sources.datasets import EMPLOYEE_MONTH, SALES
from bonusbook.sources.inputs import Inputs, get_key_distribution

PAID_OUTCOMES = ("PAID", "PAID_UNKNOWN_EMPLOYEE")


def _classify_first_sales(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return each employee-month's first sale, ``outcome``, ``payout`` and raw row count."""
    first_sales = (
        inputs.sales.filter(all_not_null(*EMPLOYEE_MONTH))
        .groupBy(*EMPLOYEE_MONTH)
        .agg(*first_row("sale_id", "sales"), F.count("*").alias("month_rows"))
    )
    employee_months = (
        join_targets(first_sales, inputs, how="left")
        .groupBy(*first_sales.columns)
        .agg(
            F.count("target_id").alias("target_rows"),
            total(
                F.when(all_not_null("target_id"), pricing.payout_if_valid(rules))
            ).alias("earned"),
        )
    )
    outcome = (
        F.when(F.col("sales").isNull(), "MISSING")
        .when(F.col("sales") < 0, "NEGATIVE")
        .when(F.col("target_rows") == 0, "NO_TARGET")
        .when(F.col("master_rows") == 0, "PAID_UNKNOWN_EMPLOYEE")
        .otherwise("PAID")
    )
    payout = (F.col("earned") * F.greatest("master_rows", F.lit(1))).cast(MONEY_TYPE)
    return with_master_rows(
        employee_months, inputs.employees, [inputs.sales_load]
    ).select(*first_sales.columns, outcome.alias("outcome"), payout.alias("payout"))


def _find_duplicate_sales(inputs: Inputs, first_sales: DataFrame) -> DataFrame:
    """Return the sales dropped by deduplication. Only the few keys with duplicates are joined."""
    duplicate_keys = first_sales.filter(F.col("month_rows") > 1).select(
        *EMPLOYEE_MONTH,
        F.col("sale_id").alias("first_sale_id"),
        F.col("sales").alias("first_sales"),
    )
    matched_sales = skew_aware_join(
        inputs.sales,
        staged(duplicate_keys),
        EMPLOYEE_MONTH,
        left_loads=[inputs.sales_load],
    )
    outcome = F.when(F.col("sales").eqNullSafe(F.col("first_sales")), "COPY").otherwise(
        "CONFLICT"
    )
    return matched_sales.filter(F.col("sale_id") != F.col("first_sale_id")).withColumn(
        "outcome", outcome
    )


class Disposition(NamedTuple):
    """Raw sales split by whether they are included in the ledger."""

    paid: DataFrame
    unpaid: DataFrame


def sales_disposition(inputs: Inputs, rules: Rules) -> Disposition:
    """Split raw sales into paid and unpaid, with ``first_sale_id``, ``outcome`` and ``payout``."""
    first_sales = staged(_classify_first_sales(inputs, rules))
    null_key_sales = inputs.sales.filter(~all_not_null(*EMPLOYEE_MONTH)).withColumn(
        "outcome", F.lit("NO_KEY")
    )
    dropped_sales = union_all(
        [_find_duplicate_sales(inputs, first_sales), null_key_sales]
    ).withColumn("payout", money_lit(0))
    first_sales = first_sales.withColumn("first_sale_id", F.col("sale_id"))
    is_paid = F.col("outcome").isin(*PAID_OUTCOMES)
    columns = [SALES.row_id, *SALES.columns, "first_sale_id", "outcome", "payout"]
    unpaid = union_all([first_sales.filter(~is_paid), dropped_sales])
    return Disposition(
        first_sales.filter(is_paid).select(columns), unpaid.select(columns)
    )


def _amounts_by_month(sales: DataFrame) -> DataFrame:
    amounts = sales.groupBy(*EMPLOYEE_MONTH, "sales").agg(
        F.count("*").alias("n_rows"),
        F.min("sale_id").alias("first_id"),
        F.max("sale_id").alias("last_id"),
    )
    last_valid_id = F.when(F.col("sales") >= 0, F.col("last_id"))
    return amounts.groupBy(*EMPLOYEE_MONTH).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_amounts"),
        F.min_by("sales", "first_id").alias("first_sales"),
        F.max_by("sales", last_valid_id).alias("last_valid_sales"),
    )


def conflicting_submissions(sales: DataFrame) -> DataFrame:
    """Return employee-months with more than one distinct amount, counting null as a value."""
    employee_months = aggregate_by_key(
        get_key_distribution(SALES, sales.filter(all_not_null(*EMPLOYEE_MONTH))),
        _amounts_by_month,
    )
    first_is_invalid = F.col("first_sales").isNull() | (F.col("first_sales") < 0)
    return employee_months.filter(F.col("n_amounts") > 1).withColumn(
        "valid_lost", first_is_invalid & all_not_null("last_valid_sales")
    )


def coverage_gaps(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return each known employee's unpaid months, with the reason and expected payout."""
    calendar = F.explode(F.sequence(F.lit(1), F.lit(len(MONTHS)))).alias("month_no")
    month_spine = (
        inputs.employees.filter(all_not_null("emp_id"))
        .select("emp_id", calendar)
        .distinct()
    )
    no_sale = F.col("sale_id").isNull()
    no_target = F.col("target_id").isNull()
    reason = (
        F.when(no_sale & no_target, "NO_DATA")
        .when(no_sale, "NO_SALE")
        .when(no_target, "NO_TARGET")
        .when(F.col("sales").isNull(), "MISSING")
        .when(F.col("sales") < 0, "NEGATIVE")
    )
    # Both sides are co-partitioned by employee and month, so a sort-merge join adds no shuffle.
    sales_and_targets = first_sales_and_targets(inputs.sales, inputs.targets).hint(
        "merge"
    )
    return (
        month_spine.join(sales_and_targets, ["emp_id", "month_no"], "left")
        .select(
            "emp_id",
            month_name().alias("month"),
            reason.alias("reason"),
            round_to_cents(pricing.exact_expected_payout(rules)).alias(
                "expected_payout"
            ),
        )
        .filter(all_not_null("reason"))
    )


def repeated_payouts(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return the sales paid more than once because of duplicate target or employee rows.

    ``excess`` is the overpayment compared with paying each sale once, against its first target.
    """
    employee_months = (
        pricing.with_bonus(ledger.payable_sales(inputs), rules)
        .groupBy("sale_id", *EMPLOYEE_MONTH, "sales")
        .agg(
            *first_row("target_id", "payout"),
            F.count("*").alias("target_rows"),
            total("payout").alias("earned"),
        )
    )
    ledger_payout = (F.col("earned") * F.greatest("master_rows", F.lit(1))).cast(
        MONEY_TYPE
    )
    return (
        with_master_rows(employee_months, inputs.employees, [inputs.target_load])
        .filter(F.greatest("target_rows", "master_rows") > 1)
        .select(
            SALES.row_id,
            *SALES.columns,
            "target_rows",
            "master_rows",
            ledger_payout.alias("ledger_payout"),
            F.col("payout").alias("single_payout"),
            (ledger_payout - F.col("payout")).cast(MONEY_TYPE).alias("excess"),
        )
    )
