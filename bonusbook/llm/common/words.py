"""Vectorized word splitting, word hashing and n-gram hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import xxhash

from bonusbook.llm.common.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    sliding_uint64_view,
    mix64,
)

SPACE = ord(" ")
_PADDING = b" " * 8
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Longer words are hashed individually, which is faster than many vectorized passes over a few words.
_LONG_WORD_BYTES = 48


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Byte translation tables that lowercase A-Z and map word separators to spaces.
WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def concat_texts(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Join and pad texts with spaces. Also return their start offsets and a final end offset."""
    return (
        b" ".join([b"", *texts, _PADDING]),
        lengths_to_offsets([len(text) + 1 for text in texts]) + 1,
    )


def hash_spans(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span. ``buffer`` must extend seven bytes past every span."""
    view = sliding_uint64_view(buffer)
    lengths = ends - starts
    first_block = view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(lengths.astype(np.uint64) * GOLDEN_GAMMA ^ first_block)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        block = (
            view[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(buffer[starts[index] : ends[index]])
    return hashes


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash for each sliding window of ``size`` words."""
    window_count = max(len(hashes) - size + 1, 0)
    windows = hashes[:window_count].copy()
    for offset in range(1, size):
        windows *= GOLDEN_GAMMA
        windows += hashes[offset : offset + window_count]
    return mix64(windows)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    content: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], translation_table: bytes) -> "Words":
        """Split texts into words using ``WHITESPACE_TABLE`` or ``PUNCTUATION_TABLE``."""
        content, text_starts = concat_texts(texts)
        content = content.translate(translation_table)
        in_word = np.frombuffer(content, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            content, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.content, self.starts, self.ends)

    def phrase(self, start: int, size: int) -> tuple[bytes, ...]:
        """Return ``size`` consecutive words beginning at word index ``start``."""
        return tuple(
            self.content[self.starts[start] : self.ends[start + size - 1]].split()
        )
