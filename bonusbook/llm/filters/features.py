"""Sparse document-level features and size-limited training samples for classifiers."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.llm.common.arrays import (
    lengths_to_offsets,
    distinct,
    expand_ranges,
    run_bounds,
)
from bonusbook.llm.common.words import (
    PUNCTUATION_TABLE,
    Words,
    concat_texts,
    window_hashes,
)

WORD_BITS = 18
WORD_FEATURES = 1 << WORD_BITS
FEATURE_SCHEMA = "indices array<int>, values array<float>"

# Byte classes whose relative frequencies are used as structural features.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "#*$%&|<>",
    ".?",
    "!",
    ",;:",
    "\n",
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
N_STATISTICS = len(_BYTE_CLASSES) + 6


@dataclass(frozen=True)
class SparseRows:
    """A CSR sparse matrix. Row ``i`` holds the entries from ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "SparseRows":
        """Build a matrix from the ``FEATURE_SCHEMA`` columns of an Arrow table."""
        indices = table["indices"].combine_chunks()
        values = table["values"].combine_chunks()
        offsets = lengths_to_offsets(indices.value_lengths().to_numpy())
        return cls(offsets, indices.flatten().to_numpy(), values.flatten().to_numpy())

    def to_arrow(self) -> dict[str, pa.Array]:
        """Convert the rows to Arrow arrays matching ``FEATURE_SCHEMA``."""
        offsets = self.bounds.astype(np.int32)
        return {
            "indices": pa.ListArray.from_arrays(offsets, self.indices.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, self.values.astype(np.float32)),
        }

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        lengths = np.diff(self.bounds)[row_indices]
        entries = expand_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.indices[entries], self.values[entries]
        )

    def beside(self, indices: np.ndarray, values: np.ndarray) -> "SparseRows":
        """Append the entries in row ``i`` of the 2-D ``indices`` and ``values`` to row ``i``."""
        width = indices.shape[1]
        ends = np.repeat(self.bounds[1:], width)
        return SparseRows(
            self.bounds + width * np.arange(len(self.bounds)),
            np.insert(self.indices, ends, indices.ravel()),
            np.insert(self.values, ends, values.ravel()),
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum the given per-entry values by row."""
        return np.bincount(self.owners(), entry_values, minlength=len(self))


def term_counts(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> SparseRows:
    """Count each text's terms in each of the ``WORD_FEATURES`` hash buckets."""
    keys = np.sort(
        text_indices << WORD_BITS | (hashes >> 64 - WORD_BITS).view(np.int64)
    )
    runs = run_bounds(keys)
    keys = keys[runs[:-1]]
    offsets = np.searchsorted(keys, np.arange(n_texts + 1) << WORD_BITS)
    return SparseRows(
        offsets, keys & WORD_FEATURES - 1, np.diff(runs).astype(np.float32)
    )


def _byte_class_fractions(texts: list[bytes]) -> np.ndarray:
    content, starts = concat_texts(texts)
    class_ids = np.frombuffer(content.translate(_BYTE_CLASS_TABLE), np.uint8)
    positions = np.flatnonzero(class_ids)
    width = len(_BYTE_CLASSES) + 1
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(positions, starts))
    )
    counts = np.bincount(
        text_indices * width + class_ids[positions], minlength=len(texts) * width
    )
    return counts.reshape(-1, width)[:, 1:] / np.diff(starts)[:, None]


def extract_text_features(texts: list[bytes]) -> tuple[SparseRows, np.ndarray]:
    """Return each text's term counts and ``N_STATISTICS`` structural statistics in [0, 1]."""
    words = Words.of(texts, PUNCTUATION_TABLE)
    hashes = words.hashes()
    text_indices = words.owners()
    lengths = words.ends - words.starts
    counts = term_counts(text_indices, hashes, len(texts))
    n_words = np.maximum(words.counts(), 1)

    def average_by_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values, minlength=len(texts)) / n_words

    trigram_keys = text_indices[2:] << 40 | (window_hashes(hashes, 3) >> 24).view(
        np.int64
    )
    trigram_text_indices = (
        distinct(trigram_keys[text_indices[2:] == text_indices[:-2]]) >> 40
    )
    statistics = [
        np.log2(n_words) / 16,
        average_by_text(lengths) / 16,
        average_by_text(lengths <= 3),
        np.diff(counts.bounds) / n_words,
        np.sqrt(counts.row_sums(counts.values**2)) / n_words,
        np.bincount(trigram_text_indices, minlength=len(texts))
        / np.maximum(n_words - 2, 1),
    ]
    return counts, np.minimum(
        np.column_stack([*statistics, np.sqrt(_byte_class_fractions(texts))]), 1
    )


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on a training sample's labelled ``rows`` and total feature ``entries``."""

    rows: int = 20_000
    entries: int = 10_000_000


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], limits: SampleLimits
) -> DataFrame:
    """Sample the labelled documents with the lowest id hashes, each as a ``document`` struct.

    ``targets`` holds the binary value of each label column, or its mean if an id has several label
    rows. Label rows with a null id or label are dropped, and documents are deduplicated by id.
    """
    targets = F.array(*(F.avg(F.col(name).cast("double")) for name in label_cols))
    sampled_labels = (
        labels.dropna(subset=["doc_id", *label_cols])
        .groupBy("doc_id")
        .agg(targets.alias("targets"))
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(limits.rows)
    )
    return (
        docs.select("doc_id", F.struct("*").alias("document"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "targets")
        .agg(F.min_by("document", F.xxhash64("document.text")).alias("document"))
    )


def collect_sample(
    features_df: DataFrame, limits: SampleLimits
) -> tuple[SparseRows, np.ndarray]:
    """Collect materialized features and targets in ``draw`` order, up to ``limits.entries``."""
    sizes = sorted(features_df.select("draw", F.size("indices")).collect())
    max_rows = np.searchsorted(
        np.cumsum([size for _, size in sizes]), limits.entries, "right"
    )
    if max_rows < len(sizes):
        features_df = features_df.filter(F.col("draw") < sizes[max_rows][0])
    table = (
        features_df.select("draw", "targets", "indices", "values")
        .toArrow()
        .sort_by("draw")
    )
    return SparseRows.from_arrow(table), np.array(table["targets"].to_pylist())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
