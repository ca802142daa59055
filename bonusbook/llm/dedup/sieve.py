"""A prefilter that classifies fingerprints as singletons or repeats across a corpus.

Most text is unique, so both substring and near-duplicate deduplication filter by fingerprint first
and run exact comparisons on the remaining candidates. The error is one-sided: a singleton may be
classified as repeated. Occurrences are packed into binary cells for the shuffle, as one row per
occurrence would be twice the size.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.llm.common.arrays import is_run_start, run_bounds
from bonusbook.llm.common.tasks import (
    Batches,
    Columns,
    map_buckets,
    map_partitions,
    text_chunks,
)

_BLOCK_OCCURRENCES = 2**19
_BUCKET_OCCURRENCES = 2**18
_LOCATION_DTYPE = np.dtype([("owner", "<i8"), ("place", "<i4")])
_OCCURRENCE_DTYPE = np.dtype([("mark", "<u4"), ("at", _LOCATION_DTYPE)])
# Sentinel position marking a fingerprint that is already known to be repeated.
_WITNESS = -1
_CELL_SCHEMA = "bucket long, is_known boolean, cell binary"

# Maps a batch of texts to each text's 64-bit fingerprints and their positions.
Fingerprinter = Callable[[list[bytes]], Iterable[tuple[np.ndarray, np.ndarray]]]


def owner_of(text: Column) -> Column:
    """Return the hash key that identifies a text in the prefilter's output."""
    return F.xxhash64(text)


def _pack_cells(records: np.ndarray, buckets: np.ndarray, is_known: bool) -> Columns:
    order = np.argsort(buckets, kind="stable")
    bounds = run_bounds(buckets[order])
    offsets = (bounds * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.take(order).tobytes())]
    return {
        "bucket": buckets[order[bounds[:-1]]].astype(np.int64),
        "is_known": np.full(len(bounds) - 1, is_known),
        "cell": pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers),
    }


def _unpack_cells(cells: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(cells["cell"].to_pylist()), dtype)


def _classify_occurrences(
    fingerprints: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classify occurrences by whether their fingerprint is repeated.

    Returns three index arrays: one occurrence per singleton fingerprint, one per repeated
    fingerprint, and all occurrences of repeated fingerprints, excluding sentinels.
    """
    order = np.argsort(fingerprints)
    places = places.take(order)
    is_first = is_run_start(fingerprints[order])
    is_new_location = ~is_first & is_run_start(places["owner"], places["place"])
    run_ids = np.cumsum(is_first)
    is_repeated_run = np.zeros(len(run_ids) + 1, bool)
    is_repeated_run[run_ids[is_new_location | (places["place"] == _WITNESS)]] = True
    is_repeated = is_repeated_run[run_ids]
    is_reported = (
        is_repeated & (is_first | is_new_location) & (places["place"] != _WITNESS)
    )
    return (
        order[is_first & ~is_repeated],
        order[is_first & is_repeated],
        order[is_reported],
    )


def _iter_fingerprint_blocks(
    batches: Batches, fingerprinter: Fingerprinter
) -> Iterator[list[np.ndarray]]:
    buffer, count = [], 0
    for batch in batches:
        owners = batch["owner"].to_numpy()
        for rows, texts in text_chunks(batch["text"]):
            fingerprints, positions = zip(*fingerprinter(texts))
            lengths = [len(hashes) for hashes in fingerprints]
            fingerprint_owners = np.repeat(owners[rows], lengths)
            buffer.append(
                [
                    np.concatenate(fingerprints),
                    fingerprint_owners,
                    np.concatenate(positions),
                ]
            )
            count += sum(lengths)
            if count >= _BLOCK_OCCURRENCES:
                yield [np.concatenate(column) for column in zip(*buffer)]
                buffer, count = [], 0
    if count:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _partition_fingerprints(
    batches: Batches, fingerprinter: Fingerprinter, n_buckets: int, want_repeated: bool
) -> Iterator[Columns]:
    """Emit each distinct fingerprint to its bucket once per block, regardless of its frequency."""
    for fingerprints, owners, positions in _iter_fingerprint_blocks(
        batches, fingerprinter
    ):
        block = np.empty(len(fingerprints), _OCCURRENCE_DTYPE)
        block["mark"], block["at"]["owner"], block["at"]["place"] = (
            fingerprints,
            owners,
            positions,
        )
        singletons, representatives, repeated = _classify_occurrences(
            fingerprints, block["at"]
        )
        if want_repeated:
            yield _pack_cells(block.take(repeated), owners[repeated] % n_buckets, True)
        block["at"]["place"][representatives] = _WITNESS
        distinct = np.concatenate([singletons, representatives])
        yield _pack_cells(
            block.take(distinct),
            (fingerprints[distinct] >> 32) * n_buckets >> 32,
            False,
        )


def _resolve_bucket(cells: pa.Table, n_buckets: int, want_repeated: bool) -> Columns:
    is_known = cells["is_known"].to_numpy()
    resolved = _unpack_cells(cells.filter(is_known), _OCCURRENCE_DTYPE)
    unresolved = _unpack_cells(cells.filter(~is_known), _OCCURRENCE_DTYPE)
    singletons, _, repeated = _classify_occurrences(
        unresolved["mark"], unresolved["at"]
    )
    locations = np.concatenate(
        [
            resolved["at"],
            unresolved["at"].take(repeated if want_repeated else singletons),
        ]
    )
    return _pack_cells(locations, locations["owner"] % n_buckets, True)


def _group_positions_by_owner(cells: pa.Table) -> Columns:
    locations = _unpack_cells(cells, _LOCATION_DTYPE)
    locations = locations.take(np.argsort(locations["owner"]))
    bounds = run_bounds(locations["owner"])
    position_lists = pa.ListArray.from_arrays(
        bounds.astype(np.int32), locations["place"].copy()
    )
    return {"owner": locations["owner"][bounds[:-1]], "places": position_lists}


def find_fingerprint_positions(
    texts: DataFrame,
    fingerprinter: Fingerprinter,
    estimated_count: int,
    *,
    want_repeated: bool
) -> DataFrame:
    """Return the positions (``places``) of each ``owner``'s repeated or singleton fingerprints.

    ``want_repeated`` selects which kind is returned. Exact duplicates of a text share one owner and
    do not count as repeats of each other. Each singleton's position is listed once.
    ``estimated_count`` is the approximate total number of fingerprints, used to size the buckets.
    """
    options = {
        "n_buckets": estimated_count // _BUCKET_OCCURRENCES + 1,
        "want_repeated": want_repeated,
    }
    keyed_texts = texts.select(owner_of(F.col("text")).alias("owner"), "text")
    assign_buckets = partial(
        _partition_fingerprints, fingerprinter=fingerprinter, **options
    )
    by_fingerprint = map_partitions(keyed_texts, assign_buckets, _CELL_SCHEMA)
    by_owner = map_buckets(
        by_fingerprint, partial(_resolve_bucket, **options), _CELL_SCHEMA
    )
    return map_buckets(
        by_owner, _group_positions_by_owner, "owner long, places array<int>"
    )
