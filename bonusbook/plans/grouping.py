"""Aggregation by high-cardinality keys, with nearly one distinct value per row."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from bonusbook.plans.sizing import is_small, num_in_memory_partitions
from bonusbook.plans.skew import KeyDistribution, Salt


def aggregate_by_key(
    distribution: KeyDistribution, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate`` to ``distribution.rows``. It must group by the same key or a finer one.

    Map-side aggregation would build a hash table of everything a task scans while barely reducing
    the row count, so rows are first repartitioned by key into fixed-size partitions. Rows with hot
    keys are repartitioned by row ID instead and partially aggregated before the final merge.
    """
    if is_small(distribution.rows):
        return aggregate(distribution.rows)
    num_partitions = num_in_memory_partitions(distribution.rows)
    salt = Salt.of(distribution.key, [distribution], nulls=True)
    non_hot_agg_df = aggregate(
        distribution.rows.filter(~salt.is_hot()).repartition(
            num_partitions, *distribution.key
        )
    )
    if not salt:
        return non_hot_agg_df
    hot_df = distribution.rows.filter(salt.is_hot()).repartition(
        num_partitions, *distribution.row_id
    )
    return non_hot_agg_df.unionByName(aggregate(hot_df))
