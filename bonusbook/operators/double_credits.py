"""Detect possible double crediting: employees with identical sales in consecutive months."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bonusbook.functions.conditions import all_not_null
from bonusbook.functions.money import MONEY_TYPE, total
from bonusbook.functions.months import month_name, month_number
from bonusbook.operators.cleaning import clean_sales
from bonusbook.operators.pairing import join_targets, with_master_rows
from bonusbook.operators.pricing import with_bonus
from bonusbook.plans.components import component_labels
from bonusbook.plans.joins import skew_aware_join, join_group_aggregates
from bonusbook.plans.skew import KeyDistribution
from bonusbook.plans.staging import staged
from bonusbook.rules import MONTHS, Rules
from bonusbook.sources.inputs import Inputs

RUN_MONTHS = 3


def _consecutive_sales_runs(sales: DataFrame) -> DataFrame:
    """Return the start and amounts of each employee's ``RUN_MONTHS``-month runs of positive sales."""
    calendar_sales = sales.filter(all_not_null("emp_id") & F.col("month").isin(*MONTHS))
    positive_sales = clean_sales(calendar_sales).filter(F.col("sales") > 0)
    run_window = (
        Window.partitionBy("emp_id")
        .orderBy(month_number())
        .rangeBetween(0, RUN_MONTHS - 1)
    )
    amounts = F.collect_list("sales").over(run_window).alias("amounts")
    runs = positive_sales.select(
        "emp_id", F.struct(month_number().alias("start"), amounts).alias("run")
    )
    return runs.filter(F.size("run.amounts") == RUN_MONTHS)


def _shared_runs(sales: DataFrame) -> DataFrame:
    """Return runs shared by multiple employees, with the lowest employee id as the ``hub``.

    Linking each employee to the hub keeps the edge count linear; linking all pairs is quadratic.
    """
    runs = KeyDistribution(staged(_consecutive_sales_runs(sales)), ["run"], ["emp_id"])
    run_stats = runs.rows.groupBy("run").agg(
        F.min("emp_id").alias("hub"), F.count("*").alias("n")
    )
    shared_runs = staged(run_stats.filter(F.col("n") > 1).drop("n"))
    return staged(skew_aware_join(runs.rows, shared_runs, ["run"], left_loads=[runs]))


def _connected_groups(shared_runs: DataFrame) -> DataFrame:
    edges = shared_runs.select(
        F.col("emp_id").alias("node"), F.col("hub").alias("other")
    ).distinct()
    members = KeyDistribution(component_labels(edges), ["label"], ["node"])
    groups = members.rows.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    labeled_nodes = join_group_aggregates(members, staged(groups))
    return labeled_nodes.select(F.col("node").alias("emp_id"), "group_id", "group_size")


def double_credited_sales(inputs: Inputs, rules: Rules) -> DataFrame:
    """Find employees whose deduplicated sales exactly match another's for three consecutive months.

    Matching employees are grouped into connected components. Each row has the number of months
    in the employee's shared runs, and the sales and ledger payout for those months.
    """
    shared_runs = _shared_runs(inputs.sales)
    shared_months = (
        shared_runs.select(
            "emp_id", "run.start", F.posexplode("run.amounts").alias("step", "sales")
        )
        .withColumn("month_no", F.col("start") + F.col("step"))
        .select("emp_id", month_name().alias("month"), "sales")
        .distinct()
    )
    sales_totals = shared_months.groupBy("emp_id").agg(
        F.count("*").cast("int").alias("shared_months"),
        total("sales").alias("shared_sales"),
    )
    payouts = with_bonus(join_targets(shared_months, inputs), rules)
    earnings = payouts.groupBy("emp_id").agg(total("payout").alias("earned"))
    employees = (
        _connected_groups(shared_runs)
        .join(sales_totals, "emp_id")
        .join(earnings, "emp_id", "left")
    )
    payout = F.zeroifnull("earned") * F.greatest("master_rows", F.lit(1))
    return (
        with_master_rows(employees, inputs.employees)
        .withColumn("shared_payout", payout.cast(MONEY_TYPE))
        .drop("earned", "master_rows")
    )
