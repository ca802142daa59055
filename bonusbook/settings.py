"""Performance settings read from the session config. They do not affect results."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that ``--conf`` or ``spark.conf.set`` can override."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


@contextmanager
def defaulted(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config, unless it is already set."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


# Tables up to this on-disk size are cheap to process in one task and may be broadcast.
SMALL_TABLE_BYTES = Setting("spark.bonusbook.smallTableBytes", 8 * 2**20)
# Target on-disk input size per task when sorting or grouping raw rows.
TASK_BYTES = Setting("spark.bonusbook.taskBytes", 8 * 2**20)
# Minimum row count for a hot key to be split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.bonusbook.hotKeyRows", 100_000)
# Report lists are written as gzipped JSON when the sales input exceeds this on-disk size.
PLAIN_REPORT_BYTES = Setting("spark.bonusbook.plainReportBytes", 8 * 2**20)
# Maximum micro-batch size when a stream processes a backlog.
STREAM_BATCH_BYTES = Setting("spark.bonusbook.streamBatchBytes", 256 * 2**30)
