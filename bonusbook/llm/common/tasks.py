"""Run Arrow and NumPy code in Spark tasks and materialize expensive intermediate results."""

import io
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import bonusbook
from bonusbook.plans.staging import get_staging_dir, staged
from bonusbook.settings import defaulted
from bonusbook.sources import filesystem

# Process texts in chunks of roughly this size to keep intermediate arrays small.
CHUNK_BYTES = 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, object]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was imported from an archive."""
    root = Path(bonusbook.__file__).parent
    if spark.sparkContext in _shipped_contexts or not root.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in root.rglob("*.py"):
            archive.write(source, source.relative_to(root.parent))
    path = f"{filesystem.make_scratch_folder(spark, get_staging_dir(spark))}/bonusbook-tasks.zip"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))
    _shipped_contexts.add(spark.sparkContext)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared staging folder and clean up its upstream shuffle files."""
    with defaulted(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return staged(df)


def text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield ``(row slice, UTF-8 texts)`` chunks without splitting a text. Nulls become empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    end_offsets = np.cumsum(pc.binary_length(encoded).to_numpy())
    start = 0
    while start < len(encoded):
        stop = int(
            np.searchsorted(end_offsets, end_offsets[start] + CHUNK_BYTES, side="right")
        )
        yield slice(start, stop), encoded[start:stop].to_pylist()
        start = stop


def to_column_batches(
    rows: Iterable[dict], size_fn: Callable[[dict], int]
) -> Iterator[Columns]:
    """Convert rows with identical keys into columnar batches of roughly ``CHUNK_BYTES`` each."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += size_fn(row)
        if buffered_bytes >= CHUNK_BYTES:
            yield {name: [record[name] for record in buffer] for name in row}
            buffer, buffered_bytes = [], 0
    if buffer:
        yield {name: [record[name] for record in buffer] for name in buffer[0]}


def map_texts(
    docs: DataFrame, func: Callable[..., Columns], schema: str, *extra_cols: Column
) -> Column:
    """Return one struct per document from ``func``, which maps texts to equal-length columns.

    ``func`` receives a list of texts, then the matching rows of ``extra_cols`` as Arrow arrays.
    """
    ship_library(docs.sparkSession)
    return_type = DataType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(return_type))

    def examine_texts(*columns: pa.Array) -> pa.Array:
        texts, *extra_arrays = columns
        chunks = text_chunks(texts)
        results = (
            func(chunk, *(array[rows] for array in extra_arrays))
            for rows, chunk in chunks
        )
        arrays = [
            pa.record_batch(result, schema=arrow_schema).to_struct_array()
            for result in results
        ]
        return pa.concat_arrays(arrays)

    return F.arrow_udf(examine_texts, return_type)(docs["text"], *extra_cols)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func``, which yields dicts of columns."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        return (
            pa.record_batch(columns, schema=arrow_schema) for columns in func(batches)
        )

    return df.mapInArrow(run, schema)


def map_buckets(
    df: DataFrame, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``bucket`` and apply ``func`` to each group. Callers must keep buckets small."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(bucket: pa.Table) -> pa.Table:
        return pa.table(func(bucket), schema=arrow_schema)

    return df.groupBy("bucket").applyInArrow(run, schema)
