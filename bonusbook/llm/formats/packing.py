"""Pack tokenised documents into training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so bins are planned from a length histogram, which has
at most ``capacity`` entries regardless of corpus size. Each piece is then assigned a global row
number, which determines its sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from bonusbook.llm.common.arrays import expand_ranges
from bonusbook.llm.common.columns import columns_except
from bonusbook.llm.common.tasks import (
    Batches,
    Columns,
    map_partitions,
    materialize,
    text_chunks,
)
from bonusbook.llm.common.tokenizer import SharedTokenizer
from bonusbook.llm.formats.token_files import ids_to_bytes
from bonusbook.plans.ordering import with_row_number

_SLOT_SCHEMA = "length long, first long, count long, first_sequence long, per_bin long, first_offset long"


def _split_batches(
    batches: Batches, tokenizer: SharedTokenizer, end_id: int, capacity: int
) -> Iterator[Columns]:
    for batch in batches:
        for rows, texts in text_chunks(batch["text"]):
            ids, n_tokens = tokenizer.encode(texts, end_id)
            n_pieces = -(-n_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(texts)), n_pieces)
            piece_indices = expand_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(
                n_tokens[doc_indices] - piece_indices * capacity, capacity
            )
            yield {
                "doc_id": batch["doc_id"][rows].take(doc_indices),
                "piece": piece_indices,
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": ids_to_bytes(ids, lengths),
            }


def split_documents(
    docs: DataFrame, tokenizer: SharedTokenizer, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise documents and split them into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers); other columns are ignored. Null or empty text yields one piece with only ``end_id``.
    Every row is treated as a document, even if its id is null or duplicated.
    """
    return map_partitions(
        docs.select(F.col("doc_id").cast("long"), "text"),
        partial(_split_batches, tokenizer=tokenizer, end_id=end_id, capacity=capacity),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def solve_subset_sum(histogram: Mapping[int, int], target: int) -> Counter[int]:
    """Return piece counts by length whose total is closest to ``target`` without exceeding it.

    Bit ``s`` of the bitset is set if some subset sums to ``s``. Lengths are added in ``histogram``
    order until the target is exactly reachable, so earlier lengths are preferred.
    """
    reachable, target_mask = 1, (2 << target) - 1
    history = []
    for length, count in histogram.items():
        if reachable >> target:
            break
        for _ in range(min(count, target // length)):
            history.append((length, reachable))
            reachable |= reachable << length & target_mask
    selected = Counter()
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> remaining & 1:
            selected[length] += 1
            remaining -= length
    return selected


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (piece counts by length) and the number of bins that use it.

    A pattern takes the longest remaining piece, as those are the hardest to place, and then the
    best-fitting subset of the rest. It is reused while enough pieces remain, as it still fits best.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        candidates = remaining | {longest: remaining[longest] - 1}
        pattern = Counter([longest]) + solve_subset_sum(candidates, capacity - longest)
        n_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= n_bins * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_bins


def _slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield slot assignments for ranges of pieces, numbered from 1 by ascending length."""
    next_piece, row_number = {}, 1
    for length in sorted(histogram):
        next_piece[length] = row_number
        row_number += histogram[length]
    sequence_id = 0
    for pattern, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, next_piece[length], n_bins * count, sequence_id, count, offset
            next_piece[length] += n_bins * count
            offset += length * count
        sequence_id += n_bins


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Only ``length`` is required, and it must be between 1 and ``capacity``. Pieces of equal length
    are ordered by row hash, which gives a pseudo-random order independent of partitioning.
    Duplicate rows are packed separately, and empty input produces no sequences.
    """
    row = F.struct(*columns_except(pieces, ["sequence_id", "offset"]))
    nested_cols = [
        field.name
        for field in pieces.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    keyed_pieces = materialize(
        pieces.select(
            row.alias("row"),
            pieces["length"].cast("long"),
            F.xxhash64(*columns_except(pieces, nested_cols)).alias("draw"),
            F.monotonically_increasing_id().alias("key"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(keyed_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )
    # Each pattern consumes most pieces of some length, so there are roughly O(capacity) patterns.
    slots = pieces.sparkSession.createDataFrame(
        list(_slots(histogram, capacity)), _SLOT_SCHEMA
    )
    index_in_slot = F.col("number") - F.col("first")
    assignments = (
        with_row_number(keyed_pieces.drop("row"), ["length", "draw", "key"], "number")
        .join(F.broadcast(slots), "length")
        .filter((index_in_slot >= 0) & (index_in_slot < F.col("count")))
        .select(
            "key",
            (F.col("first_sequence") + F.expr("(number - first) div per_bin")).alias(
                "sequence_id"
            ),
            (
                F.col("first_offset")
                + index_in_slot % F.col("per_bin") * F.col("length")
            ).alias("offset"),
        )
    )
    return keyed_pieces.join(assignments, "key").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``ids`` and its pieces' start ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )
