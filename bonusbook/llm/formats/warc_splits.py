"""Split large archives across tasks while producing the same records as a sequential read.

Files are split at fixed byte offsets, and each split owns the records that start within it. A
reader cannot simply search forward from the boundary, because a payload may embed a complete valid
record. Each split is therefore pre-scanned from its boundary to find its end offset. The resulting
trace is valid if it passed through the previous split's end offset; the few splits with invalid
traces are rescanned from that offset.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.llm.common import files
from bonusbook.llm.common.tasks import Batches, Columns, map_partitions, materialize
from bonusbook.llm.formats.warc_salvage import Gap, Record, scan_archive

_KEY = ["file", "cut"]
_TRACE_SCHEMA = "file string, cut long, passed array<long>, left_at long"


def iter_splits(batches: Batches) -> Iterator[dict]:
    """Iterate over the splits assigned to a task."""
    return chain.from_iterable(batch.to_pylist() for batch in batches)


@dataclass(frozen=True)
class ArchiveSplitter:
    """Splits archives every ``split_bytes``, limiting gzipped records to ``max_member_bytes``."""

    split_bytes: int
    max_member_bytes: int

    def stretches(self, listing: DataFrame) -> DataFrame:
        """Compute the splits for a listing with ``file`` and ``length`` columns.

        Each split has a nominal boundary (``cut``) and an actual read offset (``start``). A file's
        last split needs no pre-scan, so single-split files are not opened here.
        """
        zero = F.lit(0).cast("long")
        step = F.lit(self.split_bytes).cast("long")
        first_splits = listing.select("file", zero.alias("cut"), zero.alias("start"))
        boundaries = F.explode(F.sequence(zero, F.col("length") - step - 1, step))
        large_file_splits = listing.filter(F.col("length") > step).select(
            "file", boundaries.alias("cut")
        )
        pending = large_file_splits.withColumn("start", F.col("cut"))
        valid_traces = None
        later_splits = first_splits.limit(0)
        while not pending.isEmpty():
            new_traces = map_partitions(
                files.repartition_by_file(pending), self._trace, _TRACE_SCHEMA
            )
            traces = materialize(
                new_traces
                if valid_traces is None
                else new_traces.unionByName(valid_traces)
            )
            later_splits = traces.select(
                "file",
                (F.col("cut") + step).alias("cut"),
                F.col("left_at").alias("start"),
            )
            traces_with_start = traces.join(first_splits.union(later_splits), _KEY)
            is_valid = F.array_contains("passed", F.col("start"))
            valid_traces = traces_with_start.filter(is_valid).drop("start")
            pending = traces_with_start.filter(~is_valid).select(*first_splits.columns)
        return first_splits.union(later_splits)

    def scan(self, file: str, cut: int, start: int) -> Iterator[Record | Gap]:
        """Yield the records and gaps in one split."""
        with files.open_input_file(file) as source:
            byte_range = slice(start, cut + self.split_bytes)
            yield from scan_archive(source, self.max_member_bytes, byte_range)

    def _trace(self, batches: Batches) -> Iterator[Columns]:
        for split in iter_splits(batches):
            end_offsets = (entry.offset + entry.length for entry in self.scan(**split))
            first_end = next(end_offsets, split["start"])
            yield {
                "file": [split["file"]],
                "cut": [split["cut"]],
                "passed": [[split["start"], first_end]],
                "left_at": [max(end_offsets, default=first_end)],
            }
