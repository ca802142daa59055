"""Materialization and caching of intermediate results that several steps reuse."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from bonusbook.plans.combine import empty_dataframe
from bonusbook.sources import filesystem

STAGING_DIR_CONFIG_KEY = "spark.checkpoint.dir"
# Parquet v2 uses delta encoding, which suits ascending numbers and sorted strings.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}

_log = logging.getLogger(__name__)


def get_staging_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp one."""
    context = spark.sparkContext
    staging_dir = (
        spark.conf.get(STAGING_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if staging_dir:
        return staging_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {STAGING_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="bonusbook-"))
    return context.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the staging directory, for a job with no output directory."""
    path = f"{get_staging_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    _log.info("No output folder was given, so %s is used", path)
    return path


def staged(rows: DataFrame, *, compact: bool = False) -> DataFrame:
    """Materialize ``rows`` as Parquet in the staging directory and read the result back.

    The table survives executor loss, has a known size and supports column pruning. It is deleted
    when the application ends. ``compact`` enables stronger compression, which suits large tables
    that will not be broadcast.
    """
    spark = rows.sparkSession
    path = f"{filesystem.make_scratch_folder(spark, get_staging_dir(spark))}/rows"
    rows.write.options(**(COMPACT_PARQUET if compact else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitions(
    rows: DataFrame, partition_id: Column, num_partitions: int
) -> list[DataFrame]:
    """Stage ``rows`` in a single pass, as one compact table per 0-based ``partition_id``."""
    spark = rows.sparkSession
    base_path = f"{filesystem.make_scratch_folder(spark, get_staging_dir(spark))}/rows"
    writer = rows.withColumn("staged_part", partition_id).write.options(
        **COMPACT_PARQUET
    )
    writer.parquet(base_path, partitionBy="staged_part")
    paths = (f"{base_path}/staged_part={index}" for index in range(num_partitions))
    read_parquet = spark.read.schema(rows.schema).parquet
    return [
        (
            read_parquet(path)
            if filesystem.exists(spark, path)
            else empty_dataframe(spark, rows.schema)
        )
        for path in paths
    ]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
