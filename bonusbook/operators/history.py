"""Build the SCD Type 2 history of the employee master, tracking region and role over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.conditions import all_not_null
from bonusbook.operators.changes import EMPLOYEE_CHANGES, UPSERT
from bonusbook.operators.cleaning import dedupe_first
from bonusbook.plans.combine import union_all
from bonusbook.plans.ordering import with_previous, with_rank
from bonusbook.plans.skew import KeyDistribution
from bonusbook.plans.staging import staged


def _states(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each id's initial ``state`` (null timestamp) and its state at each change timestamp."""
    attributes = F.struct(*EMPLOYEE_CHANGES.values)
    valid_employees = employees.filter(all_not_null("emp_id"))
    snapshot = dedupe_first(
        valid_employees, ["emp_id"], "emp_row", EMPLOYEE_CHANGES.values
    )
    updates = changes.groupBy("emp_id", F.col("effective_at").alias("valid_from")).agg(
        F.max("change_id").alias("change_id"),
        F.max_by(F.when(F.col("change_type") == UPSERT, attributes), "change_id").alias(
            "state"
        ),
    )
    return union_all([snapshot.select("emp_id", attributes.alias("state")), updates])


def employee_history(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per contiguous period in which an employee exists with the same attributes.

    ``valid_from`` is null for the state in the master snapshot. ``valid_to`` is exclusive, and
    null for an open-ended period. Skewed ids are split across tasks.
    """
    valid_changes = changes.filter(EMPLOYEE_CHANGES.is_usable())
    distributions = [KeyDistribution(valid_changes, ["emp_id"], ["change_id"])]
    asc_order = [F.asc_nulls_first("valid_from")]
    desc_order = [F.desc_nulls_last("valid_from")]
    states = with_previous(
        _states(employees, valid_changes),
        "emp_id",
        asc_order,
        "state",
        "before",
        distributions,
    )
    transitions = staged(
        states.filter(~F.col("state").eqNullSafe(F.col("before"))).drop("before")
    )
    periods = with_previous(
        transitions, "emp_id", desc_order, "valid_from", "valid_to", distributions
    )
    versions = with_rank(
        periods.filter(all_not_null("state")),
        "emp_id",
        asc_order,
        "version",
        distributions,
    )
    return versions.select(
        "emp_id", "version", "state.*", "valid_from", "valid_to", "change_id"
    )
