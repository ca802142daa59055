"""Join strategies for large tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.plans.combine import union_all
from bonusbook.plans.sizing import estimated_bytes, is_small
from bonusbook.plans.skew import KeyDistribution, Salt

# A bitmap of 64 million bits. With ten million keys, about six in seven bits remain unset.
_BITMAP_WORDS = 2**20
_WORD_BITS = 64
# Prefiltering rescans the batch, so the table must be this many times larger to justify it.
_MIN_PREFILTER_RATIO = 4
# Numeric-only tables hold about this many times more rows per byte on disk than typical tables.
NUMERIC_ROW_WEIGHT = 8


def equi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, *, match_nulls: bool
) -> DataFrame:
    """Join on equal keys, using null-safe equality if ``match_nulls`` is set."""
    if not match_nulls:
        return left.join(right, list(on), how)
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    left_loads: Sequence[KeyDistribution] = (),
    right_loads: Sequence[KeyDistribution] = (),
    match_nulls: bool = False,
    weight: int = 1,
    tasks: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, choosing the strategy from the input sizes.

    A side with a small estimated size is broadcast. Otherwise both are shuffled: rows with hot
    keys are salted, and matching rows on the other side are replicated to every salt bucket.
    ``left_loads`` and ``right_loads`` are the key distributions used to detect hot keys; a side
    with unique keys needs none. ``weight`` multiplies each side's on-disk size for the broadcast
    check. ``tasks`` sets the partition count of a shuffle join.
    """
    if is_small(right, weight):
        return equi_join(left, F.broadcast(right), on, how, match_nulls=match_nulls)
    if how == "inner" and is_small(left, weight):
        return equi_join(F.broadcast(left), right, on, how, match_nulls=match_nulls)
    if weight > 1:
        # Force a sort-merge join: Spark is unaware of the weight and would broadcast too much data.
        right = right.hint("merge")

    left_salt = Salt.of(on, left_loads, nulls=match_nulls or how != "inner")
    right_salt = Salt.of(on, right_loads, nulls=match_nulls)
    if right_salt and how != "inner":
        # A single salt bucket cannot determine whether a replicated left row is unmatched overall.
        options = dict(
            left_loads=left_loads, match_nulls=match_nulls, weight=weight, tasks=tasks
        )
        right_keys_df = right.select(*on).distinct()
        if how != "left":
            return skew_aware_join(left, right_keys_df, on, how, **options)
        matched_df = skew_aware_join(
            left, right, on, right_loads=right_loads, **options
        )
        return union_all(
            [
                matched_df,
                skew_aware_join(left, right_keys_df, on, "left_anti", **options),
            ]
        )

    salt_columns = []
    if left_salt:
        left = left.withColumn("_left_share", left_salt.own_share())
        right = right.withColumn("_left_share", left_salt.every_share())
        salt_columns.append("_left_share")
    if right_salt:
        left = left.withColumn("_right_share", right_salt.every_share())
        right = right.withColumn("_right_share", right_salt.own_share())
        salt_columns.append("_right_share")
    if tasks:
        left, right = (
            side.repartition(tasks, *on, *salt_columns) for side in (left, right)
        )
    return equi_join(
        left, right, [*on, *salt_columns], how, match_nulls=match_nulls
    ).drop(*salt_columns)


def join_group_aggregates(
    distribution: KeyDistribution, aggregates_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join staged per-group aggregates back to each group's rows, using null-safe equality.

    A window partitioned by role or region would send a large fraction of the rows to one task.
    This avoids shuffling them, unless misspelled values create too many groups to broadcast.
    """
    return skew_aware_join(
        distribution.rows,
        aggregates_df,
        distribution.key,
        how,
        left_loads=[distribution],
        match_nulls=True,
    )


def is_worth_narrowing(table_df: DataFrame, batch_df: DataFrame) -> bool:
    """Return whether the table is large enough relative to the batch to justify prefiltering."""
    return estimated_bytes(batch_df) * _MIN_PREFILTER_RATIO <= estimated_bytes(table_df)


def _bitmap(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, Column]:
    """Hash the keys of ``df`` into a broadcast bitmap and return it with its join condition."""
    word_index = F.pmod(F.xxhash64(*key), F.lit(_BITMAP_WORDS))
    bit_index = F.pmod(F.hash(*key), F.lit(_WORD_BITS))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmap_df = df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return F.broadcast(bitmap_df), (word_index == F.col("_word")) & (
        F.bit_get("_bits", bit_index) == 1
    )


def prefilter_by_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows of ``table_df`` whose key is in ``batch_df``, with possible false positives.

    This avoids shuffling a large table for a small batch. The batch's keys are hashed into a
    fixed-size bitmap, and only the bitmap is broadcast.
    """
    if not is_worth_narrowing(table_df, batch_df):
        return table_df
    return table_df.join(*_bitmap(batch_df, key), "left_semi")


def bitmap_anti_join(
    table_df: DataFrame, excluded_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Perform an anti join, shuffling only the rows that match a bitmap of the excluded keys."""
    excluded_keys_df = excluded_df.select(*key).distinct()
    if is_small(table_df):
        return table_df.join(excluded_keys_df, list(key), "left_anti").select(
            table_df.columns
        )
    bitmap_df, is_set = _bitmap(excluded_df, key)
    false_positives_df = table_df.join(bitmap_df, is_set, "left_semi").join(
        excluded_keys_df, list(key), "left_anti"
    )
    return table_df.join(bitmap_df, is_set, "left_anti").unionByName(false_positives_df)
