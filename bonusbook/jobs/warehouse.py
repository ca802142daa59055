"""Filling the warehouse, and running the standing reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.money import total
from bonusbook.operators import constraints, ledger, standing_reports, views
from bonusbook.plans.combine import union_all
from bonusbook.plans.concurrency import run_concurrently
from bonusbook.rules import Rules
from bonusbook.sources.catalog import INCENTIVES_TABLE, Warehouse, quarantine_table_name
from bonusbook.sources.datasets import DATASETS, EMPLOYEES, SALES, TARGETS, Dataset
from bonusbook.sources.inputs import Inputs
from bonusbook.sources.tables import store_table


def load(inputs: Inputs, warehouse: Warehouse, rules: Rules) -> None:
    """Store the raw rows that meet every constraint and quarantine the others with the reason."""

    def store(dataset: Dataset, judged: DataFrame) -> None:
        if inputs.unreadable is not None:
            lines = inputs.unreadable.withColumnRenamed("status", "outcome")
            judged = union_all([judged, dataset.from_common_layout(lines, "outcome")])
        warehouse.load(dataset, judged, F.col("outcome") == constraints.LOADED)

    def store_facts(dataset: Dataset, rows: DataFrame) -> None:
        employees = warehouse.read(EMPLOYEES.name)
        store(
            dataset, constraints.with_fact_load_outcome(dataset, rows, employees, rules)
        )

    store(EMPLOYEES, constraints.with_employee_load_outcome(inputs.employees, rules))
    run_concurrently(
        warehouse.spark,
        partial(store_facts, SALES, inputs.sales),
        partial(store_facts, TARGETS, inputs.targets),
    )


def create_views(warehouse: Warehouse, rules: Rules) -> None:
    """Store the payout and reconciliation views over the loaded rows, for all SQL users."""
    tables = {dataset.name: warehouse.name_of(dataset.name) for dataset in DATASETS}
    for view, query in views.definitions(warehouse.inputs(), rules, **tables).items():
        warehouse.define_view(view, query)


def count_load_outcomes(warehouse: Warehouse) -> DataFrame:
    """How many rows of each dataset are stored, or quarantined for each reason."""

    def outcomes(dataset: Dataset) -> DataFrame:
        stored = warehouse.read(dataset.name).select(
            F.lit(constraints.LOADED).alias("outcome")
        )
        rejected = warehouse.read(quarantine_table_name(dataset)).select("outcome")
        return stored.unionByName(rejected).withColumn("dataset", F.lit(dataset.name))

    rows = union_all(map(outcomes, DATASETS))
    return rows.groupBy("dataset", "outcome").agg(F.count("*").alias("row_count"))


def store_incentives(inputs: Inputs, rules: Rules, warehouse: Warehouse) -> None:
    """Replace the incentives table with the ledger. Its ids are unique but not consecutive."""
    rows = ledger.entries(inputs, rules).withColumn(
        "incentive_id", F.monotonically_increasing_id()
    )
    warehouse.replace(INCENTIVES_TABLE, rows)


def run_standard_reports(inputs: Inputs, rules: Rules, folder: str) -> DataFrame:
    """Publish the views, store each standing report and return its size and payout total.

    The rows of the views are read only once, for the subtotals that all six reports start from.
    """
    rows = views.view_rows(inputs, rules)
    views.publish(rows)
    employees, months = ledger.staged_subtotals(rows)

    def store(
        report: Callable[..., DataFrame], totals: DataFrame, paid: str, **options: bool
    ) -> DataFrame:
        name = f"sql_{report.__name__}"
        return store_table(report(totals, **options), f"{folder}/{name}").agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            total(paid).alias("payout_total"),
        )

    store_list = partial(store, stored=True)
    stored = run_concurrently(
        rows.sparkSession,
        partial(
            store_list, standing_reports.payout_by_employee, employees, "total_payout"
        ),
        partial(store, standing_reports.payout_by_region, employees, "total_payout"),
        partial(store, standing_reports.payout_by_month, months, "monthly_payout"),
        partial(store, standing_reports.top_performers, employees, "total_payout"),
        partial(
            store_list,
            standing_reports.recon_by_employee,
            employees,
            "total_actual_payout",
        ),
        partial(store, standing_reports.recon_by_month, months, "total_actual"),
    )
    return union_all(stored)
