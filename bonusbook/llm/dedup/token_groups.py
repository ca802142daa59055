"""Groups of similar token sets, which form the rows of the token-group matrix.

A group stores the union of its members' tokens and a member-by-token bit matrix. A query's overlap
with the union is an upper bound on its overlap with any member, so members are compared only
against queries that pass that bound. See Li, Yu and Koudas, "LES3" (2021).
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from bonusbook.llm.common.arrays import distinct
from bonusbook.llm.common.tasks import Columns
from bonusbook.llm.common.words import WHITESPACE_TABLE, Words, window_hashes
from bonusbook.llm.dedup.links import label_components

MAX_MEMBERS = 512
_MAX_CELLS = 2**21
GROUP_SCHEMA = "tokens array<long>, bits binary, roots array<int>"


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit tokens.

    A non-empty text with fewer than ``size`` words produces a single shingle.
    """
    words = Words.of(texts, WHITESPACE_TABLE)
    hashes = words.hashes()
    offsets = words.bounds.tolist()
    shingles = window_hashes(hashes, size)
    for start, end in zip(offsets, offsets[1:]):
        if end - start >= size:
            yield distinct(shingles[start : end - size + 1])
        else:
            yield window_hashes(hashes[start:end], max(end - start, 1))


def _find_similar_pairs(
    left: np.ndarray,
    left_sizes: np.ndarray,
    right: np.ndarray,
    right_sizes: np.ndarray,
    percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs of two bit matrices with Jaccard similarity of at least ``percent``."""
    dtype = np.float32 if left.shape[1] < 2**24 else np.float64
    overlaps = (left.astype(dtype) @ right.astype(dtype).T).astype(np.int64)
    return np.nonzero(
        100 * overlaps >= percent * (left_sizes[:, None] + right_sizes - overlaps)
    )


@dataclass(frozen=True)
class Group:
    """A group of token sets stored as a bit matrix.

    A member's root is the first member of its connected component within the group.
    """

    tokens: np.ndarray
    bits: np.ndarray
    roots: np.ndarray

    @classmethod
    def split(cls, token_sets: Sequence[np.ndarray], percent: int) -> Iterator["Group"]:
        """Split non-empty token sets into one or more groups of bounded size, preserving order."""
        all_tokens = np.concatenate(token_sets).view(np.int64)
        tokens = distinct(all_tokens)
        sizes = np.array([len(token_set) for token_set in token_sets])
        if len(token_sets) > 1 and len(token_sets) * len(tokens) > _MAX_CELLS:
            yield from cls.split(token_sets[: len(token_sets) // 2], percent)
            yield from cls.split(token_sets[len(token_sets) // 2 :], percent)
            return
        bits = np.zeros((len(token_sets), len(tokens)), bool)
        bits[
            np.repeat(np.arange(len(token_sets)), sizes),
            np.searchsorted(tokens, all_tokens),
        ] = True
        edges = _find_similar_pairs(bits, sizes, bits, sizes, percent)
        yield cls(tokens, bits, label_components(len(token_sets), *edges))

    @classmethod
    def from_row(cls, row: Mapping[str, pa.Scalar]) -> "Group":
        """Deserialize a group from a row produced by ``to_row``."""
        tokens = row["tokens"].values.to_numpy()
        roots = row["roots"].values.to_numpy()
        packed = np.frombuffer(row["bits"].as_buffer(), np.uint8)
        bits = np.unpackbits(packed, count=len(roots) * len(tokens)).view(bool)
        return cls(tokens, bits.reshape(len(roots), -1), roots.astype(np.int64))

    def to_row(self) -> dict[str, object]:
        """Serialize the group to a row matching ``GROUP_SCHEMA``."""
        packed = np.packbits(self.bits).tobytes()
        roots = self.roots.astype(np.int32)
        return {"tokens": self.tokens, "bits": packed, "roots": roots}

    def prefix_tokens(self, frequencies: np.ndarray, percent: int) -> Columns:
        """Return each root's prefix-filter tokens, used to find candidate matches in other groups.

        ``frequencies`` counts the groups containing each token. With tokens ordered rarest first,
        two sets can be similar only if enough tokens remain in both from their first shared token
        onwards. The remaining count also bounds the size of a match: ``room`` is the largest match
        size that any member allows, and ``size`` is the size of the smallest member.
        """
        order = np.argsort(frequencies, kind="stable")
        bits = self.bits[:, order]
        sizes = self.bits.sum(axis=1, keepdims=True)
        remaining = sizes - np.cumsum(bits, axis=1) + 1
        prefix_mask = (
            bits & (100 * remaining >= percent * sizes) & (frequencies[order] > 1)
        )
        members, columns = np.nonzero(prefix_mask)
        member_sizes = sizes[members, 0]
        match_size_limits = (
            remaining[members, columns] * (100 + percent) // percent - member_sizes
        )
        keys, inverse = np.unique(
            self.roots[members] * len(order) + columns, return_inverse=True
        )
        min_size = np.full(len(keys), len(order))
        max_match_size = np.zeros(len(keys), np.int64)
        np.minimum.at(min_size, inverse, member_sizes)
        np.maximum.at(max_match_size, inverse, match_size_limits)
        roots, columns = np.divmod(keys, len(order))
        return {
            "token": self.tokens[order[columns]],
            "root": roots,
            "size": min_size,
            "room": max_match_size,
        }

    def links_to(self, other: "Group", percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the roots of all similar member pairs between this group and ``other``.

        Only members that pass the overlap bound are compared.
        """
        _, left_idx, right_idx = np.intersect1d(
            self.tokens, other.tokens, True, return_indices=True
        )
        left, left_sizes, left_roots = self._within_bound(left_idx, percent)
        right, right_sizes, right_roots = other._within_bound(right_idx, percent)
        left_rows, right_rows = _find_similar_pairs(
            left, left_sizes, right, right_sizes, percent
        )
        return left_roots[left_rows], right_roots[right_rows]

    def _within_bound(
        self, shared_idx: np.ndarray, percent: int
    ) -> tuple[np.ndarray, ...]:
        """Select members with at least ``percent`` of their tokens in another group's union."""
        bits = self.bits[:, shared_idx]
        sizes = self.bits.sum(axis=1)
        is_candidate = 100 * bits.sum(axis=1) >= percent * sizes
        return bits[is_candidate], sizes[is_candidate], self.roots[is_candidate]
