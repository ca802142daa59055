"""Row numbering, ranking and lag over data that may not fit in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bonusbook.plans.sizing import is_small
from bonusbook.plans.skew import KeyDistribution, Salt
from bonusbook.plans.staging import staged

Order = Sequence[Column | str]


def _sort_in_single_partition(small_df: DataFrame, order: Order) -> DataFrame:
    """Sort a small DataFrame and add ``position``. Spark's IDs are consecutive in one partition."""
    position = (F.monotonically_increasing_id() + 1).cast("int")
    return (
        small_df.coalesce(1)
        .sortWithinPartitions(*order)
        .withColumn("position", position)
    )


def top_n(df: DataFrame, order: Order, count: int) -> DataFrame:
    """Return the top ``count`` rows with their ``position``. Each task emits only its own top N."""
    return _sort_in_single_partition(df.orderBy(*order).limit(count), order).select(
        "position", *df.columns
    )


def with_position(summary_df: DataFrame, order: Order) -> DataFrame:
    """Sort a summary and add a 1-based ``position`` column.

    Every misspelled region or month adds a row, so the summary is staged to check its size before
    it is sorted in a single partition. Staging is skipped if the source table is already small.
    """
    sized_df = summary_df if is_small(summary_df) else staged(summary_df)
    if is_small(sized_df):
        return _sort_in_single_partition(sized_df, order)
    numbered_df = with_row_number(sized_df, order, "position")
    return numbered_df.withColumn("position", F.col("position").cast("int")).orderBy(
        "position"
    )


def with_row_number(
    df: DataFrame, order: Order, output_column: str, *, compact: bool = False
) -> DataFrame:
    """Add consecutive 1-based row numbers to data of any size. ``order`` must have no ties."""
    return with_row_number_by_slice(
        df.orderBy(*order), F.spark_partition_id(), output_column, compact=compact
    )


def file_split() -> Column:
    """Return a row's input file split, as a slice ID for :func:`with_row_number_by_slice`."""
    return F.struct("_metadata.file_path", "_metadata.file_block_start")


def with_row_number_by_slice(
    df: DataFrame, slice_id: Column, output_column: str, *, compact: bool = False
) -> DataFrame:
    """Add 1-based row numbers to data already sorted into slices, each read by a single task.

    Each task numbers its own rows, and each slice is then offset by the row count of the preceding
    slices. The window and the broadcast process only one row per slice. The rows are staged, with
    ``compact`` passed on to :func:`staged`.
    """
    indexed_df = staged(
        df.withColumns(
            {"_slice": slice_id, "_serial": F.monotonically_increasing_id()}
        ),
        compact=compact,
    )
    cumulative_count = F.sum(F.count("*")).over(Window.orderBy("_slice"))
    offsets_df = indexed_df.groupBy("_slice").agg(
        (cumulative_count - F.max("_serial")).alias("_shift")
    )
    return indexed_df.join(F.broadcast(offsets_df), "_slice").select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_column)
    )


def with_previous(
    df: DataFrame,
    key: str,
    order: Order,
    value_column: str,
    output_column: str,
    distributions: Sequence[KeyDistribution],
) -> DataFrame:
    """Add ``output_column`` with the previous row's ``value_column`` within each non-null ``key``.

    Non-hot keys use a lag window. Rows with hot keys get distributed row numbers instead and are
    self-joined on the preceding row number.
    """
    previous_value = F.lag(value_column).over(Window.partitionBy(key).orderBy(*order))
    salt = Salt.of([key], distributions)
    if not salt:
        return df.withColumn(output_column, previous_value)
    numbered_df = with_row_number(df.filter(salt.is_hot()), [key, *order], "_place")
    lagged_df = numbered_df.select(
        key,
        (F.col("_place") + 1).alias("_place"),
        F.col(value_column).alias(output_column),
    )
    hot_df = numbered_df.join(lagged_df, [key, "_place"], "left").drop("_place")
    return (
        df.filter(~salt.is_hot())
        .withColumn(output_column, previous_value)
        .unionByName(hot_df)
    )


def with_rank(
    df: DataFrame,
    key: str,
    order: Order,
    output_column: str,
    distributions: Sequence[KeyDistribution],
) -> DataFrame:
    """Add ``output_column`` with the 1-based row number within each non-null ``key``.

    Rows with hot keys get distributed row numbers, which are then offset to start at 1 per key.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    salt = Salt.of([key], distributions)
    if not salt:
        return df.withColumn(output_column, row_number)
    numbered_df = with_row_number(df.filter(salt.is_hot()), [key, *order], "_place")
    offsets_df = numbered_df.groupBy(key).agg(F.min("_place").alias("_start"))
    hot_df = numbered_df.join(F.broadcast(offsets_df), key).select(
        *df.columns,
        (F.col("_place") - F.col("_start") + 1).cast("int").alias(output_column)
    )
    return (
        df.filter(~salt.is_hot())
        .withColumn(output_column, row_number)
        .unionByName(hot_df)
    )
