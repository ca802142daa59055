"""Compute exact ranks within large groups, such as an entire role.

A window partitioned by role would put half of all employees in one task. Instead, payouts are split
into quantile buckets, each bucket is ranked independently, and the ranks are offset by the row
counts of the higher buckets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bonusbook.plans.joins import join_group_aggregates
from bonusbook.plans.sizing import task_count
from bonusbook.plans.skew import KeyDistribution
from bonusbook.plans.staging import staged
from bonusbook.sources.datasets import EMPLOYEE_COLUMNS

_BUCKETS_PER_TASK = 4
# Bucket boundaries are embedded in the query plan, so cap them to keep it small.
_MAX_BUCKETS = 10_000


def _bucket_boundaries(df: DataFrame, column: str, num_buckets: int) -> list[float]:
    """Return sorted boundaries that split ``column`` into about ``num_buckets`` quantile buckets."""
    probabilities = [bucket / num_buckets for bucket in range(1, num_buckets + 1)]
    return sorted(set(df.approxQuantile(column, probabilities, 0.1 / num_buckets))) or [
        0.0
    ]


def _bucket_index(value: Column, boundaries: list[float]) -> Column:
    """Return a bucket index monotonic in ``value``: odd on a boundary, even between boundaries."""
    boundary_array = F.expr(
        f"array({', '.join(f'{boundary:.2f}BD' for boundary in boundaries)})"
    )
    steps = F.lit([2**power for power in reversed(range(len(boundaries).bit_length()))])

    def binary_search(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) < value, index + step
        ).otherwise(index)

    def to_bucket(index: Column) -> Column:
        return 2 * index + F.get(boundary_array, index).eqNullSafe(value).cast("int")

    return F.aggregate(steps, F.lit(0), binary_search, to_bucket)


def _bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """Return the role size and row counts in higher and lower buckets, per role, region and bucket."""

    def count_preceding_rows(order: Column, *group_cols: str) -> Column:
        window = Window.partitionBy(*group_cols).orderBy(order)
        return F.zeroifnull(
            F.sum("n").over(window.rangeBetween(Window.unboundedPreceding, -1))
        )

    bucket_counts = bucketed.groupBy("role", "region", "band").agg(
        F.count("*").alias("n")
    )
    return bucket_counts.withColumns(
        {
            "role_size": F.sum("n").over(Window.partitionBy("role")),
            "higher": count_preceding_rows(F.desc("band"), "role"),
            "higher_in_region": count_preceding_rows(F.desc("band"), "role", "region"),
            "lower": count_preceding_rows(F.asc("band"), "role"),
        }
    )


def peer_ranks(employee_rows: DataFrame) -> DataFrame:
    """Rank each ``total_payout`` within its role, and within its region and role.

    Ties share a rank and leave a gap. ``share_below`` is the fraction of the role paid less.
    """
    payout = F.col("total_payout")
    df = staged(employee_rows.select(*EMPLOYEE_COLUMNS, payout))
    num_buckets = min(_BUCKETS_PER_TASK * task_count(df.sparkSession), _MAX_BUCKETS)
    bucketed = df.withColumn(
        "band",
        _bucket_index(payout, _bucket_boundaries(df, "total_payout", num_buckets)),
    )
    distribution = KeyDistribution(
        bucketed, ["role", "region", "band"], EMPLOYEE_COLUMNS
    )
    with_offsets = join_group_aggregates(
        distribution, staged(_bucket_offsets(bucketed))
    )

    # A very frequent payout becomes a bucket boundary. All rows on a boundary are tied, so their
    # bucket can be salted across partitions without changing their ranks.
    salt = F.when(
        F.col("band") % 2 == 1, F.pmod(F.hash(*EMPLOYEE_COLUMNS), F.lit(num_buckets))
    )
    salted = with_offsets.withColumn("share", salt).repartition("role", "band", "share")

    def rank_in_bucket(order: Column, *group_cols: str) -> Column:
        return F.rank().over(
            Window.partitionBy("role", "band", "share", *group_cols).orderBy(order)
        )

    role_rank = F.col("higher") + rank_in_bucket(payout.desc())
    region_role_rank = F.col("higher_in_region") + rank_in_bucket(
        payout.desc(), "region"
    )
    lower_paid_count = F.col("lower") + rank_in_bucket(payout.asc()) - 1
    return salted.select(
        *df.columns,
        "role_size",
        role_rank.alias("role_rank"),
        region_role_rank.alias("region_role_rank"),
        (lower_paid_count / F.col("role_size")).alias("share_below"),
    )
