"""Encode full texts as token IDs using a ``tokenizers`` tokenizer file.

The library takes about a microsecond per byte. For tokenizers that encode each word independently,
token IDs are cached per word and the library is called only on cache misses, with identical output.
"""

import hashlib
import json
import os
import re
import string
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from bonusbook.llm.common.arrays import lengths_to_offsets, expand_ranges
from bonusbook.llm.common.words import concat_texts, hash_spans

DEFAULT_FILE = "word_bpe_49k.json"

# Config for a tokenizer that lowercases, drops whitespace and independently encodes runs of
# letters, single digits and runs of other symbols.
_WORD_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}

# Byte class bitmasks. Such a tokenizer always splits between bytes whose classes share no bit.
_BLANK = 0
_ALPHANUMERIC = 1
_SIGN = 2
_UNKNOWN = 3
_CHAR_CLASSES = {
    **dict.fromkeys(string.whitespace, _BLANK),
    **dict.fromkeys(string.ascii_letters + string.digits, _ALPHANUMERIC),
    **dict.fromkeys(string.punctuation.replace("'", ""), _SIGN),
}
_BYTE_CLASS_TABLE = bytes(_CHAR_CLASSES.get(chr(byte), _UNKNOWN) for byte in range(256))
# The lowest UTF-8 lead byte of any combining mark.
_FIRST_COMBINING_MARK_BYTE = 0xCC
# Matches UTF-8 encoded a-z and U+00DF to U+00FF, excluding the division sign.
_LOWERCASE_PATTERN = re.compile(rb"[a-z]*(?:\xc3[\x9f-\xb6\xb8-\xbf][a-z]*)*")
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}

Encoded = tuple[np.ndarray, np.ndarray]


def _flatten_ids(id_lists: list[list[int]]) -> Encoded:
    lengths = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    return np.fromiter(chain.from_iterable(id_lists), np.uint32, lengths.sum()), lengths


class TextEncoder:
    """Encodes full texts with any tokenizer."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: list[bytes]) -> Encoded:
        """Return the concatenated token IDs and the token count per text."""
        return _flatten_ids([self._ids(text) for text in texts])

    def _ids(self, text: bytes) -> list[int]:
        return self.tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids


class _WordCache:
    """A fixed-size cache of token IDs keyed by word hash, with two candidate slots per word."""

    SLOT_BITS = 21
    ROOM = 2**23

    def __init__(self):
        self.keys = np.zeros(1 << self.SLOT_BITS, np.uint64)
        self.places = np.zeros(1 << self.SLOT_BITS, np.int64)
        self.ids = np.zeros(self.ROOM, np.uint32)
        self.used = 0

    def _slots(self, hashes: np.ndarray, probe: int) -> np.ndarray:
        return (hashes >> probe * self.SLOT_BITS).view(np.int64) & len(self.keys) - 1

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a pointer to each word's IDs, and the indices of misses (invalid pointers)."""
        slots = self._slots(hashes, 0)
        misses = np.flatnonzero(self.keys[slots] != hashes)
        slots[misses] = self._slots(hashes[misses], 1)
        return self.places[slots], misses[self.keys[slots[misses]] != hashes[misses]]

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Cache new words and return their pointers, packed as ``offset << 32 | length``."""
        end = self.used + len(ids)
        if end > len(self.ids):
            self.ids = np.resize(self.ids, end)
        self.ids[self.used : end] = ids
        pointers = (self.used + lengths_to_offsets(lengths)[:-1]) << 32 | lengths
        primary_slots = self._slots(hashes, 0)
        slots = np.where(
            self.keys[primary_slots] == 0, primary_slots, self._slots(hashes, 1)
        )
        self.keys[slots], self.places[slots], self.used = hashes, pointers, end
        return pointers

    def read(self, pointers: np.ndarray) -> Encoded:
        """Return the concatenated token IDs at ``pointers`` and the token count per pointer."""
        lengths = pointers & 0xFFFFFFFF
        return self.ids[expand_ranges(pointers >> 32, lengths)], lengths


class WordEncoder(TextEncoder):
    """Encodes texts word by word, caching each word's token IDs."""

    def __init__(self, definition: str):
        super().__init__(definition)
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [token.content.encode().lower() for token in added_tokens]
        self._merge = self.tokenizer.model.tokenize
        self._cache = _WordCache()

    def encode(self, texts: list[bytes]) -> Encoded:
        buffer, text_starts = concat_texts(texts)
        lowered = buffer.lower()
        if any(token in lowered for token in self._added_tokens):
            return self._encode_around_added_tokens(texts)
        buffer = self._with_marked_capitals(buffer, lowered)
        byte_classes = np.frombuffer(buffer.translate(_BYTE_CLASS_TABLE), np.uint8)
        boundaries = np.flatnonzero(byte_classes[1:] & byte_classes[:-1] == 0) + 1
        start_indices = np.flatnonzero(byte_classes[boundaries] != _BLANK)
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]
        ids, lengths = self._encode_words(buffer, starts, ends)
        return ids, np.diff(
            lengths_to_offsets(lengths)[np.searchsorted(starts, text_starts)]
        )

    def _encode_around_added_tokens(self, texts: list[bytes]) -> Encoded:
        """Bisect the batch to encode texts with added tokens unsplit, since those match first."""
        if len(texts) == 1:
            return super().encode(texts)
        halves = self.encode(texts[: len(texts) // 2]), self.encode(
            texts[len(texts) // 2 :]
        )
        ids, lengths = map(np.concatenate, zip(*halves))
        return ids, lengths

    @staticmethod
    def _with_marked_capitals(buffer: bytes, lowered: bytes) -> bytes:
        """Restore uppercase before possible combining marks, as case affects NFC composition."""
        original = np.frombuffer(buffer, np.uint8)
        result = np.frombuffer(lowered, np.uint8).copy()
        base_indices = np.flatnonzero(original >= _FIRST_COMBINING_MARK_BYTE) - 1
        result[base_indices] = original[base_indices]
        return result.tobytes()

    def _encode_words(
        self, buffer: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> Encoded:
        if self._cache.used >= self._cache.ROOM:
            self._cache = _WordCache()
        hashes = hash_spans(buffer, starts, ends)
        pointers, misses = self._cache.find(hashes)
        new_hashes, index, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        spans = zip(starts[misses[index]].tolist(), ends[misses[index]].tolist())
        encoded = _flatten_ids(
            [self._word_ids(buffer[start:end]) for start, end in spans]
        )
        pointers[misses] = self._cache.add(new_hashes, *encoded)[inverse]
        return self._cache.read(pointers)

    def _word_ids(self, word: bytes) -> list[int]:
        """Encode a word, skipping normalization and pre-tokenization if it is lowercase Latin."""
        if not _LOWERCASE_PATTERN.fullmatch(word):
            return self._ids(word)
        symbols = (
            word.decode()
            if word.isascii()
            else word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )
        return [token.id for token in self._merge(symbols)]


def create_encoder(definition: str) -> TextEncoder:
    """Create the fastest encoder that gives exact results for this JSON tokenizer definition."""
    config = json.loads(definition)
    supports_word_cache = (
        config["normalizer"] == _WORD_NORMALIZER
        and config["pre_tokenizer"] == _WORD_PRE_TOKENIZER
        and not any(token["normalized"] for token in config["added_tokens"])
    )
    return WordEncoder(definition) if supports_word_cache else TextEncoder(definition)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer broadcast to executors. Its file only needs to exist on the driver."""

    digest: str
    vocabulary: int
    definition: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "SharedTokenizer":
        """Load and broadcast a tokenizer file, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        definition = file.read_text(encoding="utf-8")
        vocab_size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        digest = hashlib.sha256(definition.encode()).hexdigest()
        return cls(digest, vocab_size, spark.sparkContext.broadcast(definition))

    def encode(self, texts: list[bytes], end_id: int) -> Encoded:
        """Return concatenated token IDs and per-text counts, appending ``end_id`` to each text."""
        ids, lengths = _get_worker_encoder(self).encode(texts)
        return (
            np.insert(ids, np.cumsum(lengths), end_id).astype("<u4", copy=False),
            lengths + 1,
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(tokenizer: SharedTokenizer) -> TextEncoder:
    return create_encoder(tokenizer.definition.value)
