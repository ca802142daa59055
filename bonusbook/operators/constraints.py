"""Data quality checks for warehouse schema constraints, which Parquet tables cannot enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.conditions import any_of, all_not_null
from bonusbook.operators.cleaning import dedupe_first
from bonusbook.operators.pairing import with_master_rows
from bonusbook.plans.combine import explode_matches, union_all
from bonusbook.plans.grouping import aggregate_by_key
from bonusbook.plans.joins import skew_aware_join
from bonusbook.plans.sizing import num_in_memory_partitions
from bonusbook.rules import DEFAULT_RULES, Rules
from bonusbook.sources.datasets import EMPLOYEES, Dataset
from bonusbook.sources.inputs import Inputs, get_key_distribution

LOADED = "LOADED"


def null_failures(dataset: Dataset) -> dict[str, Column]:
    """Map each required column to the condition that violates its NOT NULL constraint."""
    return {name: F.col(name).isNull() for name in dataset.required}


def check_failures(dataset: Dataset, rules: Rules) -> dict[str, Column]:
    """Map columns to the conditions that violate their CHECK constraints. As in SQL, nulls pass."""
    conditions = {
        "region": ~F.col("region").isin(*rules.regions),
        "role": ~F.col("role").isin(*rules.roles),
        "sales": F.col("sales") < 0,
        "target": F.col("target") <= 0,
    }
    return {
        name: condition
        for name, condition in conditions.items()
        if name in dataset.columns
    }


def primary_key_violations(inputs: Inputs) -> DataFrame:
    """Return the primary keys that contain a null or are duplicated."""

    def classify_keys(dataset: Dataset, df: DataFrame) -> DataFrame:
        violation = F.when(~all_not_null(*dataset.key), "NULL_KEY").when(
            F.col("n") > 1, "REPEATED"
        )
        key_counts = aggregate_by_key(
            get_key_distribution(dataset, df),
            lambda partitioned: partitioned.groupBy(*dataset.key).agg(
                F.count("*").alias("n")
            ),
        )
        return key_counts.withColumns(
            {"dataset": F.lit(dataset.name), "violation": violation}
        )

    keys = union_all(classify_keys(dataset, df) for dataset, df in inputs)
    return keys.filter(all_not_null("violation")).select(
        "dataset", "emp_id", "month", "n", "violation"
    )


def _violations(
    dataset: Dataset, df: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    return dataset.in_common_layout(
        explode_matches(df, conditions, "column_name"), "column_name"
    )


def not_null_violations(inputs: Inputs) -> DataFrame:
    """Return one row per null value in a required column."""
    violations = union_all(
        _violations(dataset, df, null_failures(dataset)) for dataset, df in inputs
    )
    return violations.select("dataset", "row_id", "column_name")


def check_violations(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per value that violates a CHECK constraint."""
    column_name = F.col("column_name")
    bad_text = F.when(column_name == "region", F.col("region")).when(
        column_name == "role", F.col("role")
    )
    violations = union_all(
        _violations(dataset, df, check_failures(dataset, rules))
        for dataset, df in inputs
    )
    return violations.select(
        "dataset",
        "row_id",
        "column_name",
        "emp_id",
        bad_text.alias("bad_text"),
        F.col("amount").alias("bad_amount"),
    )


def foreign_key_violations(inputs: Inputs) -> DataFrame:
    """Return the sales and targets whose non-null ``emp_id`` is not in the employee master."""
    employee_ids = inputs.employees.select("emp_id").distinct()

    def find_orphans(dataset: Dataset, df: DataFrame) -> DataFrame:
        distributions = [get_key_distribution(dataset, df)]
        unmatched = skew_aware_join(
            df, employee_ids, ["emp_id"], "left_anti", left_loads=distributions
        )
        return dataset.in_common_layout(unmatched)

    return union_all(
        find_orphans(dataset, df.filter(all_not_null("emp_id")))
        for dataset, df in inputs
        if dataset != EMPLOYEES
    ).select("dataset", "row_id", "emp_id", "month", "amount")


def _first_row_violation(dataset: Dataset, rules: Rules) -> Column:
    """Return the type of the first row-level constraint violated, or null if there is none."""
    fails_not_null = any_of(null_failures(dataset).values())
    fails_check = any_of(check_failures(dataset, rules).values())
    return F.when(fails_not_null, "NOT_NULL").when(fails_check, "CHECK")


def with_employee_load_outcome(employees: DataFrame, rules: Rules) -> DataFrame:
    """Add the load ``outcome`` to each employee row. Only the first valid row per id is loaded."""
    violation = _first_row_violation(EMPLOYEES, rules)
    first_valid_rows = dedupe_first(
        employees.filter(violation.isNull()), ["emp_id"], "emp_row", []
    )
    loaded = first_valid_rows.select("emp_row", F.lit(LOADED).alias("outcome"))
    return employees.join(loaded, "emp_row", "left").withColumn(
        "outcome", F.coalesce(violation, "outcome", F.lit("PRIMARY_KEY"))
    )


def with_fact_load_outcome(
    dataset: Dataset, df: DataFrame, loaded_employees: DataFrame, rules: Rules
) -> DataFrame:
    """Add the load ``outcome`` to each sale or target, given the employees already loaded."""
    foreign_key_outcome = F.when(F.col("master_rows") > 0, LOADED).otherwise(
        "FOREIGN_KEY"
    )
    distributions = [get_key_distribution(dataset, df)]
    return with_master_rows(
        df, loaded_employees, distributions, num_in_memory_partitions(df)
    ).select(
        dataset.row_id,
        *dataset.columns,
        F.coalesce(_first_row_violation(dataset, rules), foreign_key_outcome).alias(
            "outcome"
        ),
    )
