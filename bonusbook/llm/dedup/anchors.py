"""Select the suffixes to sort for repeated-window detection and derive repeats from their order.

Each window of ``length`` bytes is anchored at its minimizer: the position, among its first
``reach``, whose next eight bytes have the smallest hash. Equal windows select equal anchors and
adjacent windows usually share one, so only the suffixes at anchors, about one in ``reach / 2``,
need to be sorted.

A suffix's sort key extends to the end of its last window, and the suffix also stores the preceding
bytes back to the start of its first. All its windows contain its *core*, the first
``length - reach + 1`` bytes. Only suffixes with the same core, which are adjacent in sort order,
can share a window. The first byte of a key encodes the level, which determines the reach. To limit
skew, suffixes with a frequent core are split into suffixes with a smaller reach, whose longer cores
distinguish them.
"""

from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

from bonusbook.llm.common.arrays import GOLDEN_GAMMA, sliding_uint64_view, run_bounds
from bonusbook.llm.dedup.suffix_runs import Suffix, common_prefix_lengths

_SLICE_WINDOWS = 2**16
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


@dataclass(frozen=True)
class Anchoring:
    """Minimizer-based anchor selection for windows of ``length`` bytes."""

    length: int

    def __post_init__(self):
        if not 16 <= self.length <= 2**15:
            raise ValueError("Repeats must be between 16 and 32768 bytes long.")

    @cached_property
    def reaches(self) -> tuple[int, int, int]:
        """The reach at each level. At the last level, every window has its own suffix."""
        return self.length // 2, round((self.length // 2) ** 0.5), 1

    def core(self, key: bytes) -> bytes:
        """Return the key prefix containing the level byte and the core."""
        return key[: self.length - self.reaches[key[0]] + 2]

    def anchors(self, text: bytes) -> np.ndarray:
        """Return a (position, first window start, last window end) row for each anchor."""
        ngrams = sliding_uint64_view(text)
        reach = self.reaches[0]
        n_windows = len(text) - self.length + 1
        chunks = []
        for offset in range(0, n_windows, _SLICE_WINDOWS):
            end = min(offset + _SLICE_WINDOWS, n_windows) + reach - 1
            ranks = ngrams[offset:end] * GOLDEN_GAMMA & ~_POSITION_MASK | np.arange(
                offset, end, dtype="u8"
            )
            minimizers = (_sliding_minimum(ranks, reach) & _POSITION_MASK).view(
                np.int64
            )
            bounds = run_bounds(minimizers)
            starts = offset + bounds[:-1]
            ends = bounds[1:] + (offset + self.length - 1)
            chunks.append(np.array([minimizers[bounds[:-1]], starts, ends]))
        return np.concatenate(chunks, axis=1).T

    def fingerprints(
        self, texts: list[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the core hashes and positions of each text's anchors."""
        core_size = self.length - self.reaches[0] + 1
        hash_fn = xxhash.xxh3_64_intdigest
        for text in texts:
            positions = self.anchors(text)[:, 0]
            hashes = [
                hash_fn(text[start : start + core_size]) for start in positions.tolist()
            ]
            yield np.array(hashes, np.uint64), positions

    def suffixes(
        self, text_id: int, text: bytes, positions: np.ndarray
    ) -> Iterator[Suffix]:
        """Yield the suffix at each anchor of ``text`` that is listed in ``positions``.

        Texts whose owner keys collide in the sieve receive each other's positions, which may be
        out of bounds.
        """
        anchors = self.anchors(text)
        is_selected = np.zeros(len(text), bool)
        is_selected[positions[positions < len(text)]] = True
        for position, start, end in anchors[is_selected[anchors[:, 0]]].tolist():
            yield Suffix(
                b"\0" + text[position:end],
                text[start:position][::-1],
                text_id,
                position,
            )

    def split_common(
        self, suffix: Suffix, common_cores: Container[bytes]
    ) -> list[Suffix]:
        """Recursively split a suffix with a frequent core into suffixes covering the same windows.

        A suffix at the last level, or whose core is not in ``common_cores``, is left unsplit.
        """
        level = suffix.key[0] + 1
        if level == len(self.reaches) or self.core(suffix.key) not in common_cores:
            return [suffix]
        content = suffix.before[::-1] + suffix.key[1:]
        anchor = len(suffix.before)
        reach = self.reaches[level]
        last_window = len(content) - self.length
        parts = []
        for position in range(anchor, -1, -reach):
            first = max(position - reach + 1, 0)
            last = min(position, last_window)
            if first <= last:
                key = bytes([level]) + content[position : last + self.length]
                location = suffix.text_id, suffix.position - anchor + position
                child = Suffix(key, content[first:position][::-1], *location)
                parts += self.split_common(child, common_cores)
        return parts

    def repeated_spans(
        self, lcp_lengths: Sequence[int], sorted_suffixes: Sequence[Suffix]
    ) -> np.ndarray:
        """Return (text id, start, end) rows covering the windows shared by two or more suffixes.

        Two suffixes share the window starting ``offset`` bytes before their anchors if that many
        bytes match backwards and the rest match forwards. Each condition holds exactly within an
        interval of the corresponding sort order where no longest common prefix (LCP) is shorter
        than the required length.
        """
        _, left_contexts, text_ids, positions = zip(*sorted_suffixes)
        count = len(sorted_suffixes)
        backward_order = sorted(range(count), key=left_contexts.__getitem__)
        backward_rank = np.argsort(backward_order)
        backward_lcp = common_prefix_lengths(
            [left_contexts[index] for index in backward_order]
        )
        forward_lcp = np.array(lcp_lengths) - 1
        min_offset = np.full(count, self.length)
        max_offset = np.full(count, -1)
        for offset in range(self.reaches[0]):
            interval_ids = np.cumsum(forward_lcp < self.length - offset) * (count + 1)
            interval_ids += np.cumsum(backward_lcp < offset)[backward_rank]
            order = np.argsort(interval_ids, kind="stable")
            matches = np.flatnonzero(np.diff(interval_ids[order]) == 0)
            repeated = order[np.concatenate([matches, matches + 1])]
            min_offset[repeated], max_offset[repeated] = (
                np.minimum(min_offset[repeated], offset),
                offset,
            )
        spans = [text_ids, positions - max_offset, positions - min_offset + self.length]
        return np.array(spans).T[max_offset >= 0]


def get_suffix_span(suffix: Suffix) -> tuple[int, int, int]:
    """Return the (text id, start, end) span covering all windows of a suffix."""
    start = suffix.position - len(suffix.before)
    end = suffix.position + len(suffix.key) - 1
    return suffix.text_id, start, end
