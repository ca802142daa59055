"""Aggregations using small, mergeable sketches whose shuffle size does not grow with headcount."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bonusbook.functions.conditions import all_not_null

PERCENTILES = (10, 25, 50, 75, 90, 99)
HEAVY_HITTER_SHARE = Decimal("0.001")

# 2^14 registers give a standard error of 0.8% in about 8 kB.
_HLL_LOG_REGISTERS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_ID_BUCKETS = 2**14


def headcount_sketches(entries: DataFrame) -> DataFrame:
    """Compute a row count and HyperLogLog sketch of paid employees per non-null region and month."""
    # Hash the IDs first because the sketch ignores empty strings.
    employee_sketch = F.hll_sketch_agg(F.xxhash64("emp_id"), _HLL_LOG_REGISTERS)
    return (
        entries.filter(all_not_null("region"))
        .groupBy("region", "month")
        .agg(F.count("*").alias("n_rows"), employee_sketch.alias("employees"))
    )


def headcounts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate headcount by region and month, by region, by month and overall."""
    grains = F.lit(["region_month", "region", "month", "all"])
    estimates = sketches.cube("region", "month").agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("employees")).alias("headcount"),
    )
    return estimates.select("grain", "region", "month", "n_rows", "headcount")


def payout_quantiles(
    entries: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate payout percentiles per non-null role. Each is an observed payout."""
    fractions = [percentile / 100 for percentile in percentiles]
    by_role = (
        entries.filter(all_not_null("role"))
        .groupBy("role")
        .agg(
            F.count("*").alias("n_rows"),
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx("payout", fractions, _QUANTILE_ACCURACY).alias(
                "payout"
            ),
        )
    )
    quantiles = by_role.select(
        "role", "n_rows", F.inline(F.arrays_zip("percentile", "payout"))
    )
    return quantiles.select("role", "percentile", "n_rows", "payout")


def frequent_submitters(
    sales: DataFrame, min_share: Decimal = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return employee IDs with at least ``min_share`` of the raw rows, with exact counts.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket must
    also be frequent, so the second pass counts only the few IDs in frequent buckets.
    """
    bucketed_ids = sales.filter(all_not_null("emp_id")).select(
        "emp_id", F.pmod(F.xxhash64("emp_id"), F.lit(_ID_BUCKETS)).alias("bucket")
    )
    is_frequent = F.col("count") >= F.col("total_rows") * Decimal(str(min_share))
    frequent_buckets = (
        bucketed_ids.groupBy("bucket")
        .count()
        .withColumn("total_rows", F.sum("count").over(Window.partitionBy()))
        .filter(is_frequent)
        .drop("count")
    )
    candidates = bucketed_ids.join(F.broadcast(frequent_buckets), "bucket")
    heavy_hitters = (
        candidates.groupBy("emp_id", "total_rows").count().filter(is_frequent)
    )
    return heavy_hitters.select(
        "emp_id", F.col("count").alias("est_rows"), "total_rows"
    )
