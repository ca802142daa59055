"""Sorted runs of suffixes: front coding for the shuffle, and a loser tree for the k-way merge.

The merge follows Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017). Each
node stores the length of its loser's longest common prefix (LCP) with the last output, so most
comparisons need only two LCP lengths and the rest examine only the bytes after the known prefix.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import zstandard

_ENTRY_DTYPE = np.dtype(
    [
        ("shared", "<u2"),
        ("tail", "<u2"),
        ("before", "<u2"),
        ("text_id", "<i8"),
        ("position", "<i4"),
    ]
)
_EXHAUSTED = -1


class Suffix(NamedTuple):
    """A suffix's truncated sort ``key``, its reversed left context (``before``) and its location."""

    key: bytes
    before: bytes
    text_id: int
    position: int


# Pairs of (LCP length with the previous key, suffix), in key order.
SortedRun = Iterator[tuple[int, Suffix]]


def common_prefix_lengths(sorted_strings: Sequence[bytes]) -> np.ndarray:
    """Return each string's LCP length with the previous string, or 0 for the first."""
    lengths = np.fromiter(map(len, sorted_strings), np.int64, len(sorted_strings))
    width = int(lengths.max()) + 1
    matrix = np.array(sorted_strings, f"S{width}").view(np.uint8).reshape(-1, width)
    mismatches = matrix[1:] != matrix[:-1]
    mismatches[:, -1] = True
    return np.append(
        0, np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    )


def write_run(sorted_suffixes: Sequence[Suffix]) -> bytes:
    """Front-code and compress sorted suffixes, omitting each key's LCP with the previous key."""
    keys, left_contexts, text_ids, positions = zip(*sorted_suffixes)
    entries = np.empty(len(keys), _ENTRY_DTYPE)
    entries["shared"] = lcp_lengths = common_prefix_lengths(keys)
    tails = [key[lcp:] for key, lcp in zip(keys, lcp_lengths.tolist())]
    entries["tail"], entries["before"] = list(map(len, tails)), list(
        map(len, left_contexts)
    )
    entries["text_id"], entries["position"] = text_ids, positions
    payload = b"".join(part for pair in zip(tails, left_contexts) for part in pair)
    return zstandard.compress(
        len(keys).to_bytes(4, "little") + entries.tobytes() + payload, 1
    )


def read_run(run: bytes) -> SortedRun:
    """Decode the suffixes of a run. Front coding already stores the LCP lengths the merge needs."""
    content = zstandard.decompress(run)
    entries = np.frombuffer(
        content, _ENTRY_DTYPE, int.from_bytes(content[:4], "little"), 4
    )
    key, cursor = b"", 4 + entries.nbytes
    for lcp, tail_length, context_length, text_id, position in entries.tolist():
        tail_end = cursor + tail_length
        key = key[:lcp] + content[cursor:tail_end]
        cursor = tail_end + context_length
        yield lcp, Suffix(key, content[tail_end:cursor], text_id, position)


def compare_beyond(known: int, one: bytes, other: bytes) -> tuple[bool, int]:
    """Return ``one <= other`` and their LCP length, assuming the first ``known`` bytes match."""
    end = min(len(one), len(other))
    difference = int.from_bytes(one[known:end], "big") ^ int.from_bytes(
        other[known:end], "big"
    )
    lcp = end - (difference.bit_length() + 7) // 8
    return one[lcp : lcp + 1] <= other[lcp : lcp + 1], lcp


def merge_runs(runs: Sequence[SortedRun]) -> SortedRun:
    """Merge sorted runs into one, including the LCP length of each pair of adjacent keys."""
    n_runs = len(runs)
    heads: list[Suffix | None] = [None] * n_runs
    losers: list[int | None] = [None] * n_runs
    loser_lcps = [0] * n_runs

    def advance_run(run: int) -> tuple[int, int]:
        """Advance a run and propagate its new head up the tree, stopping to fill an empty node."""
        lcp, heads[run] = next(runs[run], (_EXHAUSTED, None))
        node = (run + n_runs) >> 1
        while node:
            stored_run = losers[node]
            stored_lcp = loser_lcps[node]
            if stored_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if stored_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    stored_run,
                    stored_lcp,
                )
            elif stored_lcp == lcp != _EXHAUSTED:
                is_winner, loser_lcps[node] = compare_beyond(
                    lcp, heads[run].key, heads[stored_run].key
                )
                if not is_winner:
                    losers[node], run = run, stored_run
            node >>= 1
        return run, lcp

    winner, winner_lcp = 0, _EXHAUSTED
    for run_index in range(n_runs):
        winner, winner_lcp = advance_run(run_index)
    while winner_lcp != _EXHAUSTED:
        yield winner_lcp, heads[winner]
        winner, winner_lcp = advance_run(winner)
