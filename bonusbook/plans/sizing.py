"""Table size estimates and partition counts."""

from pyspark.sql import DataFrame, SparkSession

from bonusbook.settings import SMALL_TABLE_BYTES, TASK_BYTES

_UNKNOWN_BYTES = 2**63 - 1


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, without running a job.

    For a table this is the total file size. The optimizer assumes that filters and aggregations
    remove no rows and that joins multiply them.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables of ``df``, ignoring any of unknown size."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def is_small(df: DataFrame, multiplier: int = 1) -> bool:
    """Return whether ``df``, scaled by ``multiplier``, fits a single task or a broadcast."""
    return estimated_bytes(df) * multiplier <= SMALL_TABLE_BYTES.of(df.sparkSession)


def task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_output_partitions(df: DataFrame) -> int:
    """Return the number of partitions, and hence files, for output about the size of ``df``."""
    spark = df.sparkSession
    partitions_by_size = estimated_bytes(df) // max(SMALL_TABLE_BYTES.of(spark), 1) + 1
    return min(
        max(partitions_by_size, spark.sparkContext.defaultParallelism),
        task_count(spark),
    )


def num_in_memory_partitions(df: DataFrame) -> int:
    """Return the partition count at which each task holds a fixed amount of ``df`` in memory.

    By default Spark sizes partitions by compressed bytes, although narrow rows take ten times as
    much space in memory, and it never exceeds the configured number of shuffle partitions.
    """
    spark = df.sparkSession
    min_partitions = min(spark.sparkContext.defaultParallelism, task_count(spark))
    return max(source_bytes(df) // TASK_BYTES.of(spark) + 1, min_partitions)
