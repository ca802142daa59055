"""Deterministic, exact-size stratified sampling of the ledger."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bonusbook.functions.draws import uniform
from bonusbook.operators.ledger import ENTRY_ID
from bonusbook.plans.joins import join_group_aggregates
from bonusbook.plans.sizing import task_count
from bonusbook.plans.skew import KeyDistribution
from bonusbook.plans.staging import staged

AUDIT_SHARE = Decimal("0.02")
AUDIT_SEED = 1

_STRATUM = ("region", "role")
_BUCKETS_PER_TASK = 8


def audit_sample(
    entries: DataFrame, share: Decimal = AUDIT_SHARE, seed: int = AUDIT_SEED
) -> DataFrame:
    """Sample ``share`` of each region and role, rounded up, with ``weight`` for estimating totals.

    The rows with the lowest random values in each stratum are selected. Per-bucket row counts
    determine each bucket's quota, which avoids sorting an entire stratum. ``entries`` is read
    twice, so it should be materialized first.
    """
    share = Decimal(str(share))
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share}")
    num_buckets = _BUCKETS_PER_TASK * task_count(entries.sparkSession)
    randomized = entries.withColumn("draw", uniform(seed, "audit", *ENTRY_ID))
    bucketed = randomized.withColumn("band", F.floor(F.col("draw") * num_buckets))

    stratum_window = Window.partitionBy(*_STRATUM)
    bucket_offset = F.sum("count").over(stratum_window.orderBy("band")) - F.col("count")
    sample_size = F.ceil(F.col("stratum_rows") * share).cast("bigint")
    quotas = (
        bucketed.groupBy(*_STRATUM, "band")
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn("quota", sample_size - bucket_offset)
        .filter(F.col("quota") > 0)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_STRATUM, "band").orderBy("draw", *ENTRY_ID)
    )
    return (
        join_group_aggregates(
            KeyDistribution(bucketed, [*_STRATUM, "band"], ENTRY_ID), staged(quotas)
        )
        .withColumn("place", row_number)
        .filter(F.col("place") <= F.col("quota"))
        .select(
            *entries.columns,
            "stratum_rows",
            (F.col("stratum_rows") / sample_size).alias("weight"),
        )
    )
