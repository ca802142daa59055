"""Colocate each employee's sales and targets with a single shuffle.

Joining on employee and month takes one shuffle, and any per-employee operation takes another of
the same size. Partitioning by employee alone satisfies both, provided there are no hot keys.

A house account is a hot key, but deduplication keeps only its first sale per month. The sample
that detected the account also contains an early sale for each month, and no later sale can be the
first. Later sales are filtered out at the scan. The result is exact whichever rows were sampled.
"""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.conditions import all_not_null
from bonusbook.plans.combine import union_all
from bonusbook.plans.concurrency import run_concurrently
from bonusbook.plans.sizing import is_small, task_count, num_in_memory_partitions
from bonusbook.plans.skew import HeavyKey, KeyDistribution
from bonusbook.sources.datasets import EMPLOYEE_MONTH, SALES, TARGETS


def _get_heavy_month_keys(sales: KeyDistribution, hot_key: HeavyKey) -> list[HeavyKey]:
    return [key for key in sales.heavy_keys if key.values[:-1] == hot_key.values]


def _remains_skewed(sales: KeyDistribution, hot_key: HeavyKey) -> bool:
    """Check whether an id is still hot after pruning, e.g. because it has many distinct months."""
    # The number of rows before a month's first sampled row is roughly one sampling interval.
    retained_per_month = 1 / sales.sampled_share
    pruned_rows = sum(
        month.rows - retained_per_month
        for month in _get_heavy_month_keys(sales, hot_key)
    )
    return hot_key.rows - pruned_rows >= sales.hot_rows


def _is_after_first_sampled_sale(
    sales: DataFrame, heavy_keys: list[HeavyKey]
) -> Column:
    """Check whether a sale has one of ``heavy_keys`` and follows that key's earliest sampled sale."""
    min_ids = defaultdict(dict)
    for key in heavy_keys:
        emp_id, month = key.values
        if month is not None:
            min_ids[emp_id][month] = key.lowest_id.asDict(recursive=True)
    schema = (
        f"map<string, map<string, {sales.select(SALES.row_id).schema.simpleString()}>>"
    )
    first_sampled = F.from_json(F.lit(json.dumps(min_ids)), schema)[F.col("emp_id")][
        F.col("month")
    ]
    is_later = F.col("emp_id").isin(*min_ids) & (
        F.col(SALES.row_id) > first_sampled[SALES.row_id]
    )
    return is_later.eqNullSafe(True)


def _repartition_by_employee(df: DataFrame) -> DataFrame:
    """Repartition by ``emp_id``. Spark picks the count only if one partition per core is enough."""
    spark = df.sparkSession
    num_partitions = num_in_memory_partitions(df)
    if num_partitions <= min(spark.sparkContext.defaultParallelism, task_count(spark)):
        return df.repartition("emp_id")
    # With fewer partitions than the shuffled employee master, the join would reshuffle these rows.
    return df.repartition(max(num_partitions, task_count(spark)), "emp_id")


def colocate_by_employee(
    sales: KeyDistribution, targets: KeyDistribution
) -> DataFrame | None:
    """Union all targets with the candidate first sales of each month, partitioned by ``emp_id``.

    Rows with a null id or month are dropped. Return None if a hot key would remain after
    pruning, or if the sales table is too small to have been sampled.
    """
    if is_small(sales.rows):
        return None
    hot_sales_keys, hot_target_keys = run_concurrently(
        sales.rows.sparkSession,
        lambda: sales.hot_keys(["emp_id"]),
        lambda: targets.hot_keys(["emp_id"]),
    )
    if hot_target_keys or any(_remains_skewed(sales, key) for key in hot_sales_keys):
        return None

    candidates = SALES.own_columns(sales.rows)
    if heavy_keys := [
        month for key in hot_sales_keys for month in _get_heavy_month_keys(sales, key)
    ]:
        candidates = candidates.filter(
            ~_is_after_first_sampled_sale(candidates, heavy_keys)
        )
    sales_and_targets = union_all([candidates, TARGETS.own_columns(targets.rows)])
    return _repartition_by_employee(
        sales_and_targets.filter(all_not_null(*EMPLOYEE_MONTH))
    )
