"""Compute monthly pay runs from the data known as of each run's close, with no clawbacks.

Runs are indexed by months since year 0. Sales without a timestamp go into a final closing run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bonusbook.functions.conditions import all_not_null
from bonusbook.functions.money import from_cents, to_cents
from bonusbook.operators.changes import SALES_CORRECTIONS, UPSERT
from bonusbook.operators.cleaning import valid_amounts
from bonusbook.operators.pairing import join_targets, with_master_rows
from bonusbook.operators.pricing import with_bonus
from bonusbook.plans.combine import union_all
from bonusbook.plans.staging import staged
from bonusbook.rules import MONTHS, Rules
from bonusbook.sources.datasets import EMPLOYEE_MONTH
from bonusbook.sources.inputs import Inputs

_CLOSING_RUN = 2**30
_OPEN_ENDED_RUN = _CLOSING_RUN + 1


def _pay_run_index(timestamp: Column | str) -> Column:
    return F.coalesce(
        F.year(timestamp) * len(MONTHS) + F.month(timestamp) - 1, F.lit(_CLOSING_RUN)
    )


def _sale_versions(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return every version of each sale with its validity interval in runs, ``[since, until)``."""
    feed = SALES_CORRECTIONS
    latest_change = F.max(
        F.struct(feed.changed_at, feed.change_id, "change_type", *feed.values)
    )
    next_change_run = F.lead("since", default=_OPEN_ENDED_RUN).over(
        Window.partitionBy(feed.key).orderBy("since")
    )
    changes = staged(
        corrections.filter(feed.is_usable())
        .groupBy(feed.key, _pay_run_index(feed.changed_at).alias("since"))
        .agg(latest_change.alias("newest"))
        .select(feed.key, "since", next_change_run.alias("until"), "newest.*")
    )
    first_change = changes.groupBy(feed.key).agg(F.min("since").alias("until"))
    submitted_run = (
        _pay_run_index("submitted_at")
        if "submitted_at" in sales.columns
        else F.lit(_CLOSING_RUN)
    )
    originals = sales.withColumn("since", submitted_run).join(
        first_change, feed.key, "left"
    )
    versions = [
        originals.fillna(_OPEN_ENDED_RUN, "until"),
        changes.filter(F.col("change_type") == UPSERT),
    ]
    return union_all(versions).filter(
        all_not_null(*EMPLOYEE_MONTH) & (F.col("since") < F.col("until"))
    )


def _amount_changes(versions: DataFrame) -> DataFrame:
    """Emit the new (``sign`` 1) and old (-1) amount when a ``run`` changes a month's first amount.

    Only the first sale in each validity interval can affect the result. This bounds the collected
    list by the number of run pairs, even for a hot key such as a house account.
    """
    first_sale = F.min(F.struct("sale_id", "sales", "since", "until")).alias("first")
    intervals = versions.groupBy(*EMPLOYEE_MONTH, "since", "until").agg(first_sale)
    monthly_candidates = intervals.groupBy(*EMPLOYEE_MONTH).agg(
        F.collect_list("first").alias("rivals")
    )

    def get_amount_as_of(run: Column) -> Column:
        active_sales = F.filter(
            "rivals", lambda sale: (sale["since"] <= run) & (run < sale["until"])
        )
        return F.array_min(active_sales)["sales"]

    boundary_runs = F.array_remove(
        F.array_union("rivals.since", "rivals.until"), _OPEN_ENDED_RUN
    )
    return (
        monthly_candidates.withColumn("run", F.explode(boundary_runs))
        .withColumns(
            {
                "new": get_amount_as_of(F.col("run")),
                "old": get_amount_as_of(F.col("run") - 1),
            }
        )
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .selectExpr(
            *EMPLOYEE_MONTH, "run", "stack(2, 1, new, -1, old) AS (sign, sales)"
        )
    )


def monthly_pay_runs(inputs: Inputs, corrections: DataFrame, rules: Rules) -> DataFrame:
    """Return each employee's earnings, payment and debt for every run that changes their earnings.

    Overpayments are carried forward as debt against later earnings. Each window partition has
    one row per pay run.
    """
    amounts = valid_amounts(_amount_changes(_sale_versions(inputs.sales, corrections)))
    payout_deltas = (
        with_bonus(join_targets(amounts, inputs), rules)
        .groupBy("emp_id", "run")
        .agg(F.sum(F.col("sign") * to_cents("payout")).alias("change"))
        .filter(F.col("change") != 0)
    )
    employee_window = Window.partitionBy("emp_id").orderBy("run")
    earnings_delta = F.col("change") * F.greatest("master_rows", F.lit(1))
    balances = (
        with_master_rows(payout_deltas, inputs.employees)
        .withColumn("earned", F.sum(earnings_delta).over(employee_window))
        .withColumn("paid", F.greatest(F.max("earned").over(employee_window), F.lit(0)))
    )
    month_start = F.add_months(F.make_date(F.lit(0), F.lit(1), F.lit(1)), F.col("run"))
    return balances.select(
        "emp_id",
        F.when(F.col("run") != _CLOSING_RUN, month_start).alias("run_month"),
        from_cents(F.col("earned")).alias("earned_to_date"),
        from_cents(
            F.col("paid") - F.lag("paid", default=0).over(employee_window)
        ).alias("payment"),
        from_cents(F.col("paid")).alias("paid_to_date"),
        from_cents(F.col("paid") - F.col("earned")).alias("carried_debt"),
    )
