"""Read and write binary files on shared storage from Spark tasks."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusbook.sources import filesystem

_MANIFEST = "_manifest"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), os.path.normpath(path)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its qualified path. It must be empty to avoid mixing runs."""
    if any(filesystem.list_names_descending(spark, f"{folder}/*")):
        raise FileExistsError(f"{folder} is not empty; write to a new folder.")
    filesystem.make_folder(spark, folder)
    return filesystem.qualify_path(spark, folder)


def task_file_name(suffix: str) -> str:
    """Return the current task's output file name. Names sort in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def published(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a hidden temporary file, then rename the file to ``name`` on success.

    A failed task leaves no visible file, and a retried task overwrites its earlier output.
    """
    arrow_fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.attempt-{TaskContext.get().taskAttemptId()}"
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    arrow_fs.move(temp_path, f"{path}/{name}")


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    arrow_fs, path = _resolve_filesystem(uri)
    return arrow_fs.open_input_file(path)


def write_manifest(files_df: DataFrame, folder: str) -> DataFrame:
    """Evaluate ``files_df`` and write it as the manifest, marking the folder as complete."""
    files_df.write.parquet(f"{folder}/{_MANIFEST}/files")
    return read_manifest(files_df.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a completed folder's manifest, with one row per file."""
    return spark.read.parquet(f"{folder}/{_MANIFEST}/files")


def repartition_by_file(files_df: DataFrame) -> DataFrame:
    """Deterministically assign each row of a file listing to its own partition.

    Round-robin repartitioning starts at a random offset per task, so some would get several files.
    """
    sorted_df = files_df.coalesce(1).sortWithinPartitions(*files_df.columns)
    indexed_df = sorted_df.withColumn(
        "task", F.monotonically_increasing_id().cast("int")
    )
    return indexed_df.repartitionById(max(files_df.count(), 1), "task").drop("task")
