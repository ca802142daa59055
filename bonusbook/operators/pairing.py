"""Join sales to targets and employees. String keys must match exactly and null keys never match.

``distributions`` describes the source tables whose hot keys propagate to the left side of the join.
``among`` optionally limits the right side to the targets or master rows that can match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.plans.joins import skew_aware_join
from bonusbook.plans.skew import KeyDistribution
from bonusbook.sources.datasets import EMPLOYEE_MONTH, EMPLOYEES, TARGETS
from bonusbook.sources.inputs import Inputs


def join_targets(
    sales: DataFrame,
    inputs: Inputs,
    distributions: Sequence[KeyDistribution] = (),
    how: str = "inner",
    among: DataFrame | None = None,
) -> DataFrame:
    """Join each sale to all targets for its employee and month."""
    targets = TARGETS.own_columns(inputs.targets if among is None else among)
    return skew_aware_join(
        sales,
        targets,
        EMPLOYEE_MONTH,
        how,
        left_loads=distributions,
        right_loads=[inputs.target_load],
    )


def join_employees(
    df: DataFrame,
    inputs: Inputs,
    distributions: Sequence[KeyDistribution] = (),
    how: str = "left",
    among: DataFrame | None = None,
) -> DataFrame:
    """Join each row to all employee master rows with the same ``emp_id``."""
    employees = EMPLOYEES.own_columns(inputs.employees if among is None else among)
    return skew_aware_join(
        df,
        employees,
        ["emp_id"],
        how,
        left_loads=distributions,
        right_loads=[inputs.employee_load],
    )


def with_master_rows(
    df: DataFrame,
    employees: DataFrame,
    distributions: Sequence[KeyDistribution] = (),
    num_tasks: int | None = None,
) -> DataFrame:
    """Add ``master_rows``, the employee master row count for each ``emp_id``, without fan-out."""
    master_counts = employees.groupBy("emp_id").agg(F.count("*").alias("master_rows"))
    joined = skew_aware_join(
        df, master_counts, ["emp_id"], "left", left_loads=distributions, tasks=num_tasks
    )
    return joined.fillna(0, "master_rows")
