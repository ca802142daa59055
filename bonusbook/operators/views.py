"""Payout and reconciliation views for SQL users.

The views intentionally differ from the ledger: they pay every valid sale rather than the first
per employee and month, exclude unknown employees and round ties away from zero.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.money import MONEY_TYPE, RATE_TYPE, round_to_cents, total
from bonusbook.operators import ledger, pricing
from bonusbook.operators.cleaning import valid_amounts
from bonusbook.operators.pairing import join_employees, join_targets, with_master_rows
from bonusbook.plans.skew import Salt
from bonusbook.rules import Rules
from bonusbook.sources.datasets import EMPLOYEE_COLUMNS, EMPLOYEE_MONTH, SALES
from bonusbook.sources.inputs import Inputs

PAYOUT_VIEW = "v_incentive_calc"
RECONCILIATION_VIEW = "v_reconciliation"


def payable_sales(inputs: Inputs) -> DataFrame:
    """Join valid sales, including duplicates, to all targets for the same employee and month."""
    sales = valid_amounts(SALES.own_columns(inputs.sales))
    return join_targets(sales, inputs, [inputs.sales_load])


def with_bonus_and_variance(df: DataFrame, rules: Rules) -> DataFrame:
    """Add the bonus and its variance. The variance is rounded once, from the exact amounts."""
    expected = pricing.exact_expected_payout(rules)
    return pricing.with_bonus(df, rules, F.round).withColumns(
        {
            "expected_payout": round_to_cents(expected, F.round),
            "variance": round_to_cents(pricing.exact_payout(rules) - expected, F.round),
        }
    )


def view_rows(inputs: Inputs, rules: Rules) -> DataFrame:
    """Build the base rows for both views: payable sales joined to all matching employee records."""
    distributions = [inputs.sales_load, inputs.target_load]
    return with_bonus_and_variance(
        join_employees(payable_sales(inputs), inputs, distributions, "inner"), rules
    )


def employee_totals(inputs: Inputs, rules: Rules) -> DataFrame:
    """Aggregate :func:`view_rows` by employee ID, name, region and role."""
    return ledger.totals_by_employee(
        with_bonus_and_variance(payable_sales(inputs), rules), inputs, "inner"
    )


def publish(df: DataFrame) -> None:
    """Create or replace both temporary views from the output of :func:`view_rows`."""
    payouts = df.select(
        *EMPLOYEE_COLUMNS, "month", "sales", "target", "bonus_pct", "payout"
    )
    payouts.createOrReplaceTempView(PAYOUT_VIEW)
    reconciliation = df.select(
        *EMPLOYEE_COLUMNS,
        "month",
        F.col("sales").alias("actual_sales"),
        F.col("target").alias("target_sales"),
        F.col("payout").alias("actual_payout"),
        "expected_payout",
        "variance",
    )
    reconciliation.createOrReplaceTempView(RECONCILIATION_VIEW)


def _salted_join_sql(
    left: str, right: str, on: Sequence[str], salts: tuple[Salt, Salt]
) -> str:
    """Build SQL for an inner join that salts each side's hot keys to mitigate skew."""
    salt_columns = []
    for side, salt in enumerate(salts):
        if salt:
            salt_columns.append(f"share_{len(on)}_{side}")
            salt_exprs = salt.own_share_sql, salt.every_share_sql
            left = f"(SELECT *, {salt_exprs[side]} AS {salt_columns[-1]} FROM {left})"
            right = (
                f"(SELECT *, {salt_exprs[1 - side]} AS {salt_columns[-1]} FROM {right})"
            )
    return (
        f"(SELECT * FROM {left} JOIN {right} USING ({', '.join([*on, *salt_columns])}))"
    )


def definitions(
    inputs: Inputs, rules: Rules, employees: str, sales: str, targets: str
) -> dict[str, str]:
    """Return SQL definitions of both views over the named tables, for storage in a catalog.

    Hot keys found in ``inputs`` are embedded in the joins, so they are salted for every reader
    regardless of session configuration.
    """
    id_salts = (
        Salt.of(["emp_id"], [dist])
        for dist in (inputs.target_load, inputs.employee_load)
    )
    month_salts = (
        Salt.of(EMPLOYEE_MONTH, [dist])
        for dist in (inputs.sales_load, inputs.target_load)
    )
    employee_targets = _salted_join_sql(targets, employees, ["emp_id"], tuple(id_salts))
    base_query = f"""
        SELECT *, if(sales > target, {rules.above_pct:f}, {rules.base_pct:f}) AS pct,
               sales * pct * 0.01 AS actual,
               target * {rules.expected_pct:f} * 0.01 AS expected
        FROM {_salted_join_sql(sales, employee_targets, EMPLOYEE_MONTH, tuple(month_salts))}
        WHERE sales >= 0
    """
    return {
        PAYOUT_VIEW: f"""
            SELECT emp_id, name, region, role, month, sales, target,
                   CAST(pct AS {RATE_TYPE}) AS bonus_pct,
                   CAST(round(actual, 2) AS {MONEY_TYPE}) AS payout
            FROM ({base_query})
        """,
        RECONCILIATION_VIEW: f"""
            SELECT emp_id, name, region, role, month, sales AS actual_sales, target AS target_sales,
                   CAST(round(actual, 2) AS {MONEY_TYPE}) AS actual_payout,
                   CAST(round(expected, 2) AS {MONEY_TYPE}) AS expected_payout,
                   CAST(round(actual - expected, 2) AS {MONEY_TYPE}) AS variance
            FROM ({base_query})
        """,
    }


def ledger_view_gap(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return employee IDs whose row count or payout differs between the ledger and payout view.

    Both sides share one join: for each target, the ledger pays the first sale and the view pays all.
    """
    per_target = (
        join_targets(inputs.sales, inputs, [inputs.sales_load])
        .groupBy(*EMPLOYEE_MONTH, "target_id")
        .agg(
            F.min_by(pricing.payout_if_valid(rules), "sale_id").alias("ledger_payout"),
            F.count_if(F.col("sales") >= 0).alias("view_rows"),
            total(pricing.payout_if_valid(rules, F.round)).alias("view_payout"),
        )
    )
    per_employee = per_target.groupBy("emp_id").agg(
        F.count("ledger_payout").alias("ledger_rows"),
        F.sum("view_rows").alias("view_rows"),
        total("ledger_payout").alias("ledger_payout"),
        total("view_payout").alias("view_payout"),
    )
    # Both fan out once per employee master record, but only the ledger keeps unmatched rows.
    view_fanout = F.col("master_rows")
    ledger_fanout = F.greatest(view_fanout, F.lit(1))
    totals = with_master_rows(per_employee, inputs.employees).select(
        "emp_id",
        (F.col("ledger_rows") * ledger_fanout).alias("ledger_rows"),
        (F.col("view_rows") * view_fanout).alias("view_rows"),
        (F.col("ledger_payout") * ledger_fanout)
        .cast(MONEY_TYPE)
        .alias("ledger_payout"),
        (F.col("view_payout") * view_fanout).cast(MONEY_TYPE).alias("view_payout"),
    )
    gaps = totals.withColumn(
        "gap", (F.col("view_payout") - F.col("ledger_payout")).cast(MONEY_TYPE)
    )
    return gaps.filter(
        (F.col("gap") != 0) | (F.col("ledger_rows") != F.col("view_rows"))
    )
