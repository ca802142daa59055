"""Remove long repeated substrings from a corpus using a distributed merge sort of suffixes.

1. Use fingerprints to filter out anchors whose core occurs only once, as no repeat can contain them.
2. Sample the remaining suffixes to choose range boundaries and detect frequent cores.
3. Sort the suffixes within each task and shuffle them to their range partitions as front-coded runs.
4. Merge each range's runs with a loser tree. This produces a slice of the sparse suffix array and
   its longest common prefix (LCP) lengths, from which the repeated windows are derived.

See ``anchors`` for why sorting a fraction of the suffixes finds every repeat.
"""

import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.llm.common.arrays import GOLDEN_GAMMA, mix64, is_run_start
from bonusbook.llm.common.columns import (
    columns_except,
    total_span_length,
    text_digest,
    merge_spans,
    span,
    text_or_empty,
    replace_spans,
)
from bonusbook.llm.common.tasks import (
    Batches,
    Columns,
    map_buckets,
    map_partitions,
    materialize,
    text_chunks,
)
from bonusbook.llm.dedup import sieve
from bonusbook.llm.dedup.anchors import Anchoring, get_suffix_span
from bonusbook.llm.dedup.suffix_runs import Suffix, merge_runs, read_run, write_run

_SAMPLES_PER_RANGE = 32
# Only the sample is collected to the driver, at about 300 bytes per suffix.
_MAX_SAMPLES = 200_000


@dataclass(frozen=True)
class _RangePartitioner:
    """Assign suffixes to merge partitions. Splitters are cores, so equal cores are co-located.

    When the sample is too small to produce ranges that fit in memory, each range is hash-partitioned
    by core into ``shares`` subpartitions.
    """

    common_cores: frozenset[bytes]
    splitters: list[bytes]
    shares: int

    def __len__(self) -> int:
        return (len(self.splitters) + 1) * self.shares

    def of(self, core: bytes) -> int:
        return (
            bisect_right(self.splitters, core) * self.shares
            + zlib.crc32(core) % self.shares
        )


def _iter_suffixes(
    batches: Batches, anchoring: Anchoring, one_in: int = 1
) -> Iterator[Suffix]:
    for batch in batches:
        for rows, texts in text_chunks(batch["text"]):
            text_ids = batch["text_id"][rows].to_pylist()
            position_lists = batch["places"][rows]
            for text_id, text, position_list in zip(text_ids, texts, position_lists):
                positions = position_list.values.to_numpy()
                hashes = mix64(
                    positions.astype(np.uint64) * GOLDEN_GAMMA + np.uint64(text_id)
                )
                if len(sampled_positions := positions[hashes % one_in == 0]):
                    yield from anchoring.suffixes(text_id, text, sampled_positions)


def _sample_suffixes(
    batches: Batches, anchoring: Anchoring, one_in: int
) -> Iterator[Columns]:
    sample = {suffix[:2] for suffix in _iter_suffixes(batches, anchoring, one_in)}
    yield {
        "key": [key for key, _ in sample],
        "before": [before for _, before in sample],
    }


def _plan_ranges(
    candidates: DataFrame, anchoring: Anchoring, range_size: int
) -> _RangePartitioner:
    n_suffixes = candidates.agg(F.sum(F.size("places"))).first()[0] or 0
    stride = -(-range_size // _SAMPLES_PER_RANGE)
    n_subpartitions = n_suffixes // (stride * _MAX_SAMPLES) + 1
    sample_partition = partial(
        _sample_suffixes, anchoring=anchoring, one_in=stride * n_subpartitions
    )
    sampled_rows = map_partitions(
        candidates, sample_partition, "key binary, before binary"
    ).collect()
    sample = {Suffix(bytes(row.key), bytes(row.before), 0, 0) for row in sampled_rows}
    common_cores: set[bytes] = set()
    skew_threshold = max(_SAMPLES_PER_RANGE / n_subpartitions / 2, 1)
    for _ in anchoring.reaches[1:]:
        counts = Counter(anchoring.core(suffix.key) for suffix in sample)
        common_cores |= {
            core for core, count in counts.items() if count > skew_threshold
        }
        split_suffixes = (
            part
            for suffix in sample
            for part in anchoring.split_common(suffix, common_cores)
        )
        sample = {part._replace(position=0) for part in split_suffixes}
    cores = sorted(anchoring.core(suffix.key) for suffix in sample)
    return _RangePartitioner(
        frozenset(common_cores),
        cores[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE],
        n_subpartitions,
    )


def _coalesce_spans(spans: np.ndarray) -> np.ndarray:
    """Merge adjacent or overlapping (text id, start, end) spans within each text."""
    if not len(spans):
        return spans
    text_ids, starts, ends = spans[np.lexsort((spans[:, 1], spans[:, 0]))].T
    text_offsets = np.cumsum(is_run_start(text_ids)) << 32
    max_ends = np.maximum.accumulate(ends + text_offsets)
    run_starts = np.flatnonzero(
        np.append(True, (starts + text_offsets)[1:] > max_ends[:-1])
    )
    return np.array(
        [
            text_ids[run_starts],
            starts[run_starts],
            np.maximum.reduceat(ends, run_starts),
        ]
    ).T


def _build_sorted_runs(
    batches: Batches, anchoring: Anchoring, ranges: _RangePartitioner, run_size: int
) -> Iterator[Columns]:
    """Sort a task's suffixes, in blocks of ``run_size``, into one run per range.

    Identical suffixes within a block are marked as repeated immediately. Only one of them is
    shuffled, so a passage shared by many documents does not skew any range.
    """
    suffixes = _iter_suffixes(batches, anchoring)
    while block := list(islice(suffixes, run_size)):
        runs, first_seen, duplicate_spans = defaultdict(list), {}, []

        def deduplicate(suffix: Suffix) -> bool:
            first = first_seen.setdefault(suffix[:2], suffix)
            if first is not suffix:
                duplicate_spans.extend(
                    (get_suffix_span(first), get_suffix_span(suffix))
                )
            return first is suffix

        for suffix in filter(deduplicate, block):
            for part in filter(
                deduplicate, anchoring.split_common(suffix, ranges.common_cores)
            ):
                runs[ranges.of(anchoring.core(part.key))].append(part)
        spans = _coalesce_spans(
            np.array(duplicate_spans, np.int64).reshape(-1, 3)
        ).tobytes()
        yield {
            "bucket": [*runs, zlib.crc32(spans) % len(ranges)],
            "run": [*(write_run(sorted(run)) for run in runs.values()), None],
            "proved": [*(None for _ in runs), spans],
        }


def _merge_range(received: pa.Table, anchoring: Anchoring) -> Columns:
    packed_spans = b"".join(received["proved"].drop_null().to_pylist())
    spans = [np.frombuffer(packed_spans, np.int64).reshape(-1, 3)]
    if runs := [read_run(run) for run in received["run"].drop_null().to_pylist()]:
        spans.append(anchoring.repeated_spans(*zip(*merge_runs(runs))))
    return dict(
        zip(("text_id", "start", "end"), _coalesce_spans(np.concatenate(spans)).T)
    )


def _find_repeated_spans(
    texts: DataFrame, anchoring: Anchoring, range_size: int
) -> DataFrame:
    """Return each ``span`` of windows that also occur elsewhere, with its text's ``digest``."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    estimated_count = 2 * n_bytes // anchoring.reaches[0]
    positions = sieve.find_fingerprint_positions(
        texts, anchoring.fingerprints, estimated_count, want_repeated=True
    )
    candidates = materialize(
        texts.join(positions, sieve.owner_of(F.col("text")) == F.col("owner"))
        .select("text", "places")
        .distinct()
        .withColumn("digest", text_digest(F.col("text")))
        .withColumn("text_id", F.monotonically_increasing_id())
    )
    ranges = _plan_ranges(candidates, anchoring, range_size)
    sort = partial(
        _build_sorted_runs, anchoring=anchoring, ranges=ranges, run_size=2 * range_size
    )
    runs = map_partitions(candidates, sort, "bucket long, run binary, proved binary")
    merge = partial(_merge_range, anchoring=anchoring)
    spans = map_buckets(runs, merge, "text_id long, start long, end long")
    return spans.join(candidates.select("text_id", "digest"), "text_id").select(
        "digest", span(F.col("start"), F.col("end")).alias("span")
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return the ``digest`` and full-length ``span`` of each text that appears in multiple rows."""
    digest = text_digest(F.col("text")).alias("digest")
    text_lengths = texts.select(digest, F.octet_length("text").alias("n"))
    duplicates = text_lengths.groupBy("digest", "n").count().filter(F.col("count") > 1)
    return duplicates.select("digest", span(F.lit(0), F.col("n")).alias("span"))


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, range_size: int = 2**16
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. A match never crosses a document boundary, but its occurrences
    may be in the same document and may overlap. All occurrences are removed, including the first, so
    duplicate rows lose their entire text unless it is shorter than ``min_bytes``. Nothing is removed
    from null or empty texts.

    Adds ``n_bytes``, the maximal ``removed_spans``, ``n_removed`` and ``kept_bytes``, which may
    contain partial characters where a span splits one. ``range_size`` is the approximate number of
    suffixes merged in memory at once and does not affect the result.
    """
    texts = docs.select("text").filter(F.octet_length("text") >= min_bytes)
    repeats = _find_repeated_spans(texts, Anchoring(min_bytes), range_size).union(
        _find_exact_duplicates(texts)
    )
    removals = materialize(
        repeats.groupBy("digest").agg(
            merge_spans(F.collect_list("span")).alias("spans")
        )
    )
    text = text_or_empty(docs)
    spans = F.coalesce(removals["spans"], F.array())
    output_columns = {
        "n_bytes": F.octet_length(text).cast("long"),
        "removed_spans": spans,
        "n_removed": total_span_length(spans),
        "kept_bytes": replace_spans(text, spans).cast("binary"),
    }
    # Adaptive query execution splits partitions skewed by a heavily duplicated text.
    return docs.join(removals, text_digest(text) == removals["digest"], "left").select(
        *columns_except(docs, output_columns),
        *(column.alias(name) for name, column in output_columns.items()),
    )
