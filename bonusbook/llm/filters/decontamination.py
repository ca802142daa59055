"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are hashed and broadcast, so the documents are never shuffled. Each
task hashes the n-grams of its own documents and verifies every hit against the actual words, so
hash collisions cannot cause false positives.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.llm.common.columns import (
    with_struct_fields,
    total_span_length,
    merge_spans,
    replace_spans,
)
from bonusbook.llm.common.tasks import Columns, map_texts, materialize
from bonusbook.llm.common.words import PUNCTUATION_TABLE, Words, window_hashes

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_HITS_SCHEMA = f"n_words long, item_ids array<string>, word_spans {_SPANS_TYPE}, byte_spans {_SPANS_TYPE}"
_HITS_ARRAY_TYPE = f"array<struct<{_HITS_SCHEMA}>>"


class _WindowSet:
    """Sorted hashes of the benchmark n-grams of one length, with a bitmap prefilter."""

    def __init__(self, hashes: np.ndarray, first_words: np.ndarray):
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.first_words = first_words[order].astype(np.int32)
        self._shift = 64 - (len(hashes).bit_length() + 3)
        self._bitmap = np.zeros(1 << 64 - self._shift, bool)
        self._bitmap[hashes >> self._shift] = True

    def probe(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Look up ``hashes`` and return each match's input position and range of index entries."""
        candidates = np.flatnonzero(
            self._bitmap[(hashes >> self._shift).view(np.int64)]
        )
        low = np.searchsorted(self.hashes, hashes[candidates], "left")
        high = np.searchsorted(self.hashes, hashes[candidates], "right")
        found = low < high
        return zip(
            candidates[found].tolist(), low[found].tolist(), high[found].tolist()
        )


class BenchmarkIndex:
    """An n-gram index of benchmark items. An item shorter than ``size`` words is one n-gram."""

    def __init__(self, item_ids: list[str | None], texts: list[str], size: int):
        self._item_ids = item_ids
        self._words = words = Words.of(
            [text.encode() for text in texts], PUNCTUATION_TABLE
        )
        hashes = words.hashes()
        item_indices = words.owners()
        sizes = np.minimum(words.counts(), size)[item_indices]
        in_bounds = np.arange(len(hashes)) + sizes <= words.bounds[item_indices + 1]
        self._sets = {}
        for ngram_size in np.unique(sizes).tolist():
            starts = np.flatnonzero(in_bounds & (sizes == ngram_size))
            self._sets[ngram_size] = _WindowSet(
                window_hashes(hashes, ngram_size)[starts], starts
            )

    def _items_by_phrase(self, size: int, low: int, high: int) -> dict[tuple, set]:
        starts = self._sets[size].first_words[low:high]
        items: dict[tuple, set] = {}
        for start, item_idx in zip(
            starts, np.searchsorted(self._words.bounds, starts, "right") - 1
        ):
            items.setdefault(self._words.phrase(start, size), set()).add(
                self._item_ids[item_idx]
            )
        return items

    def scan(self, texts: list[bytes]) -> Columns:
        """Return each text's word count, matching item ids, and hit spans in words and bytes."""
        words = Words.of(texts, PUNCTUATION_TABLE)
        hashes = words.hashes()
        text_indices = words.owners()
        is_hit = np.zeros(len(hashes), bool)
        item_ids = [set() for _ in texts]
        items_by_phrase = cache(self._items_by_phrase)
        for size, window_set in self._sets.items():
            for start, low, high in window_set.probe(window_hashes(hashes, size)):
                matched_ids = items_by_phrase(size, low, high).get(
                    words.phrase(start, size)
                )
                if (
                    matched_ids
                    and text_indices[start] == text_indices[start + size - 1]
                ):
                    is_hit[start : start + size] = True
                    item_ids[text_indices[start]] |= matched_ids
        return {
            "n_words": words.counts(),
            "item_ids": [list(ids - {None}) for ids in item_ids],
            **_find_hit_spans(words, text_indices, is_hit),
        }


def _find_hit_spans(
    words: Words, text_indices: np.ndarray, is_hit: np.ndarray
) -> Columns:
    """Return the word and byte spans of consecutive matched words in each text."""
    continues_span = np.zeros(len(is_hit) + 1, bool)
    continues_span[1:-1] = (
        is_hit[1:] & is_hit[:-1] & (text_indices[1:] == text_indices[:-1])
    )
    first_words = np.flatnonzero(is_hit & ~continues_span[:-1])
    last_words = np.flatnonzero(is_hit & ~continues_span[1:])
    word_spans = [[] for _ in words.counts()]
    byte_spans = [[] for _ in words.counts()]
    for first, last, text_idx in zip(
        first_words, last_words, text_indices[first_words]
    ):
        word_base = words.bounds[text_idx]
        byte_base = words.text_starts[text_idx]
        word_spans[text_idx].append((first - word_base, last + 1 - word_base))
        byte_spans[text_idx].append(
            (words.starts[first] - byte_base, words.ends[last] - byte_base)
        )
    return {"word_spans": word_spans, "byte_spans": byte_spans}


def _build_index_shards(
    benchmark: DataFrame, size: int, shard_bytes: int
) -> Iterator[BenchmarkIndex]:
    with_text = benchmark.dropna(subset="text")
    items = with_text.select(F.col("item_id").cast("string"), "text").distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = -(-n_bytes // shard_bytes)
    for shard in range(n_shards):
        rows = items.filter(
            F.pmod(F.hash("item_id", "text"), F.lit(n_shards)) == shard
        ).collect()
        yield BenchmarkIndex(
            [row.item_id for row in rows], [row.text for row in rows], size
        )


def _scan_with_index(rows: DataFrame, index: BenchmarkIndex) -> Column:
    broadcast_index = rows.sparkSession.sparkContext.broadcast(index)
    return map_texts(
        rows, lambda texts: broadcast_index.value.scan(texts), _HITS_SCHEMA
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 2**24,
) -> DataFrame:
    """Annotate documents with their overlap with a benchmark of ``item_id`` and ``text`` rows.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. The added
    columns are ``n_words``, ``n_hit`` (the number of words in matching n-grams), ``item_ids`` (as
    sorted strings), ``hit_spans`` (as UTF-8 byte offsets) and ``contaminated``.

    Null text in either input has no words. Duplicate items count once, and an item with a null id
    produces hits but is not listed. A benchmark with more than ``shard_bytes`` of text is broadcast
    in shards of about that size, each of which requires a pass over the documents.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.array().cast(_HITS_ARRAY_TYPE).alias("hits")
    )
    for shard, index in enumerate(
        _build_index_shards(benchmark, window_words, shard_bytes)
    ):
        rows = (materialize(rows) if shard else rows).withColumn(
            "text", F.col("row.text")
        )
        accumulated_hits = F.array_append("hits", _scan_with_index(rows, index))
        rows = with_struct_fields(rows, F.struct(accumulated_hits.alias("hits"))).drop(
            "text"
        )
    hits = rows["hits"]
    n_hit = total_span_length(merge_spans(F.flatten(hits["word_spans"])))
    result_cols = {
        "n_words": hits[0]["n_words"],
        "n_hit": n_hit,
        "item_ids": F.sort_array(F.array_distinct(F.flatten(hits["item_ids"]))),
        "hit_spans": merge_spans(F.flatten(hits["byte_spans"])),
        "contaminated": n_hit > 0,
    }
    input_cols = {
        name: rows["row"][name]
        for name in docs.columns
        if name.lower() not in result_cols
    }
    return rows.select(
        *(column.alias(name) for name, column in (input_cols | result_cols).items())
    )


def drop_contaminated(annotated_docs: DataFrame) -> DataFrame:
    """Drop the documents that ``find_contamination`` flagged as contaminated."""
    return annotated_docs.filter(~F.col("contaminated"))


def redact_contamination(
    annotated_docs: DataFrame, placeholder: str = "[removed]"
) -> DataFrame:
    """Replace each hit from ``find_contamination`` with ``placeholder``. Null text stays null.

    The default placeholder is a word, so the text on either side cannot join into a new match.
    """
    redacted = replace_spans(F.col("text"), F.col("hit_spans"), placeholder)
    return annotated_docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), redacted)
    )
