"""An append-only Parquet table written in atomic, sequentially numbered batches."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from bonusbook.plans.combine import empty_dataframe
from bonusbook.plans.sizing import estimated_bytes
from bonusbook.sources import filesystem

_BATCH_PREFIX = "batch"
_SNAPSHOT_PREFIX = "snapshot"
# Number of folders in one tier that are compacted into a single folder in the next tier.
_COMPACTION_FAN_IN = 8
_COMPACTED_FILE_BYTES = 2**27
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _part_name(prefix: str, batch_id: int) -> str:
    return f"{prefix}-{batch_id:08d}"


def _compacted_part_name(start_id: int, end_id: int) -> str:
    return f"merged-{start_id:08d}-to-{end_id:08d}"


def _compaction_sizes(start_id: int, end_id: int) -> Iterator[int]:
    """Yield the batch count of each compaction that ends at ``end_id`` and fits in the range."""
    size = _COMPACTION_FAN_IN
    while (end_id + 1) % size == 0 and end_id + 1 - size >= start_id:
        yield size
        size *= _COMPACTION_FAN_IN


@dataclass(frozen=True)
class BatchLog:
    """A log with one folder per batch, committed once Spark writes its ``_SUCCESS`` marker.

    Partially written batches are invisible to readers and overwritten on retry, and appends are
    idempotent. A snapshot stores the full table as of a batch, letting readers skip all earlier
    folders. Committed folders are immutable.

    Tiered compaction merges every eight batches into one folder, every eight of those into
    another, and so on. Read and write amplification therefore grow only logarithmically.
    """

    spark: SparkSession
    folder: str
    schema: str

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch or snapshot, or -1 for a new log."""
        return max(self._last(_BATCH_PREFIX), self._last(_SNAPSHOT_PREFIX))

    def has(self, batch_id: int) -> bool:
        """Check whether a batch is committed."""
        return batch_id <= self.last_batch()

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write the log's columns from ``df`` as the next batch, unless already committed."""
        next_id = self.last_batch() + 1
        if batch_id > next_id:
            raise ValueError(
                f"Batch {next_id} of {self.folder} must come before batch {batch_id}."
            )
        if batch_id == next_id:
            self._write(_part_name(_BATCH_PREFIX, batch_id), df)
            if size := max(_compaction_sizes(0, batch_id), default=0):
                start_id = batch_id + 1 - size
                self._merge(
                    _compacted_part_name(start_id, batch_id),
                    self._cover(start_id, batch_id),
                )

    def restate(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as a full snapshot as of a batch, unless one is already committed."""
        if not self._is_finished(_part_name(_SNAPSHOT_PREFIX, batch_id)):
            self._write(_part_name(_SNAPSHOT_PREFIX, batch_id), df)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table as of committed batch ``through``, which defaults to the latest."""
        return self._read(self._parts(through))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read only the rows appended by a committed batch."""
        return self._read([_part_name(_BATCH_PREFIX, batch_id)])

    def read_since(self, start_id: int) -> DataFrame:
        """Read the rows appended by batch ``start_id`` and all later batches."""
        return self._read(self._cover(start_id, self.last_batch()))

    def _parts(self, through: int | None) -> list[str]:
        end_id = self.last_batch() if through is None else through
        snapshot_id = self._last(_SNAPSHOT_PREFIX, through=end_id)
        return (
            [_part_name(_SNAPSHOT_PREFIX, snapshot_id)] if snapshot_id >= 0 else []
        ) + self._cover(snapshot_id + 1, end_id)

    def _cover(self, start_id: int, end_id: int) -> list[str]:
        """Return the fewest committed folders that exactly cover the inclusive batch range."""
        parts = []
        while end_id >= start_id:
            sizes = _compaction_sizes(start_id, end_id)
            parts_by_size = {
                size: _compacted_part_name(end_id + 1 - size, end_id) for size in sizes
            }
            size = max(
                (
                    size
                    for size in parts_by_size
                    if self._is_finished(parts_by_size[size])
                ),
                default=1,
            )
            parts.append(parts_by_size.get(size, _part_name(_BATCH_PREFIX, end_id)))
            end_id -= size
        return parts

    def _is_finished(self, part: str) -> bool:
        return filesystem.exists(self.spark, f"{self.folder}/{part}/_SUCCESS")

    def _last(self, prefix: str, through: float = math.inf) -> int:
        for name in filesystem.list_names_descending(
            self.spark, f"{self.folder}/{prefix}-*"
        ):
            batch_id = int(name.removeprefix(f"{prefix}-"))
            if batch_id <= through and self._is_finished(name):
                return batch_id
        return -1

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _writer(self, part: str, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format("parquet").mode("overwrite")
        return writer.options(path=f"{self.folder}/{part}", **_SUCCESS_MARKER_OPTIONS)

    def _write(self, part: str, df: DataFrame) -> None:
        self._writer(part, df.select(self._columns)).save()

    def _merge(self, compacted_part: str, parts: list[str]) -> None:
        df = self._read(parts)
        self._write(
            compacted_part,
            df.coalesce(estimated_bytes(df) // _COMPACTED_FILE_BYTES + 1),
        )

    def _read(self, parts: list[str]) -> DataFrame:
        if parts:
            paths = (f"{self.folder}/{part}" for part in parts)
            return self.spark.read.schema(self.schema).parquet(*paths)
        return empty_dataframe(self.spark, StructType.fromDDL(self.schema))
