"""Quality rules: length and repetition heuristics, and a likelihood-ratio test.

Word unigrams and bigrams are hashed into buckets. One multinomial over the buckets is estimated
from trusted documents and another from the raw corpus. Each document is scored by the mean
log-likelihood ratio of its n-grams, trusted over raw, and the score threshold is calibrated on
held-out trusted documents. All text processing uses Spark SQL functions.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.llm.common.columns import (
    with_struct_fields,
    let,
    array_lit,
    text_or_empty,
    total,
)
from bonusbook.plans.sizing import is_small
from bonusbook.plans.staging import staged

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3
_N_PASSAGES = 16
_PASSAGE_WORDS = 5
_N_FOLDS = 5
_LOW_QUANTILE = 0.01
_MARGIN = 0.5
# Smaller samples underestimate the spread of scores, so the margin is scaled up proportionally.
_MIN_SCORE_COUNT = 40
# Log ratios are stored as integer millinats so that sums do not depend on evaluation order.
_MILLINATS_PER_NAT = 1000


def _words(text: Column) -> Column:
    """Split text on ASCII whitespace. A single-character split is twice as fast as a regex."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _ngram_buckets(previous: Column, word: Column, bucket_bits: int) -> list[Column]:
    """Return a word's unigram and bigram buckets. ``previous`` is null for the first word."""
    ngrams = F.hash(word), F.hash(F.coalesce(previous, F.lit(0)), word)
    return [F.shiftrightunsigned(ngram, 32 - bucket_bits) for ngram in ngrams]


def _count_duplicate_lines(text: Column) -> Column:
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return let(
        nonblank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _window_keys(hashes: Column) -> Column:
    def hash_window(word: Column, i: Column) -> Column:
        return F.xxhash64(
            word, *(F.get(hashes, i + offset) for offset in range(1, _REPEAT_WINDOW))
        )

    n_windows = F.greatest(F.size(hashes) - (_REPEAT_WINDOW - 1), F.lit(0))
    return F.transform(F.slice(hashes, 1, n_windows), hash_window)


def _candidate_windows(keys: Column) -> Column:
    """Return the ``key`` and ``start`` of each potentially repeated window, sorted by key.

    Primitives sort much faster than structs, so the keys are sorted on their own first and each
    duplicate sets a bit in a 64-bit mask. Only windows whose bit is set are paired with their start
    positions. This keeps every repeated window, along with a few false positives.
    """

    def hash_to_bit(key: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(key))

    def build_duplicate_mask(sorted_keys: Column) -> Column:
        repeats = F.filter(sorted_keys, lambda key, i: key == F.get(sorted_keys, i - 1))
        return F.aggregate(
            repeats, F.lit(0).cast("long"), lambda acc, k: acc.bitwiseOR(hash_to_bit(k))
        )

    def select_candidates(mask: Column) -> Column:
        def keep_if_candidate(key: Column, i: Column) -> Column:
            window = F.struct(key.alias("key"), i.alias("start"))
            return F.when(mask.bitwiseAND(hash_to_bit(key)) != 0, window)

        keys_to_scan = F.when(mask != 0, keys).otherwise(F.array())
        return F.array_compact(F.transform(keys_to_scan, keep_if_candidate))

    return F.sort_array(
        let(let(F.sort_array(keys), build_duplicate_mask), select_candidates)
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by windows that occur more than once."""

    def find_repeated_starts(windows: Column) -> Column:
        return let(
            windows["key"],
            lambda keys: F.filter(
                windows["start"],
                lambda _, i: (keys[i] == F.get(keys, i - 1))
                | (keys[i] == F.get(keys, i + 1)),
            ),
        )

    def count_newly_covered(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW)
            ),
        )

    windows = let(_window_keys(hashes), _candidate_windows)
    return total(
        let(F.sort_array(let(windows, find_repeated_starts)), count_newly_covered)
    )


def _mean_log_ratio(hashes: Column, ratio_table: Column, bucket_bits: int) -> Column:
    def score_word(i: Column) -> Column:
        unigram, bigram = _ngram_buckets(
            F.get(hashes, i - 1), F.get(hashes, i), bucket_bits
        )
        return F.get(ratio_table, unigram) + F.get(ratio_table, bigram)

    ratio_sum = total(F.sequence(F.lit(0), F.size(hashes) - 1), score_word)
    return F.when(
        F.size(hashes) > 0, ratio_sum / _MILLINATS_PER_NAT / (2 * F.size(hashes))
    ).otherwise(0.0)


@dataclass(frozen=True)
class NgramRatios:
    """Per-bucket log ratios of trusted to raw probability, in millinats.

    ``min_log_ratio`` is the lowest mean log ratio, in nats, expected of a clean text.
    """

    log_ratios: tuple[int, ...]
    min_log_ratio: float

    def mean_over(self, hashes: Column) -> Column:
        """Return the mean n-gram log ratio of the hashed words in nats, or 0 if there are none."""
        bucket_bits = len(self.log_ratios).bit_length() - 1
        return _mean_log_ratio(hashes, array_lit(self.log_ratios), bucket_bits)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet. A value equal to a threshold passes.

    If ``min_log_ratio`` is None, the threshold fitted with the n-gram ratios is used.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float | None = None

    def base_failed(self, n_words: Column, n_repeat_words: Column) -> Column:
        """Return whether a text with these counts is too short or too repetitive."""
        too_repetitive = 100 * n_repeat_words > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | too_repetitive


def filter_labelled_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that have at least one row in ``labels`` with a ``quality`` of 1."""
    good_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    return docs.join(
        F.broadcast(good_ids) if is_small(labels) else good_ids, "doc_id", "left_semi"
    )


def _passage_keys(hashes: Column) -> Column:
    """Fingerprint the passages that start at the lowest word hashes. An edit changes few keys."""

    def hash_passage(anchor: Column) -> Column:
        start = F.array_position(hashes, anchor).cast("int")
        return F.xxhash64(F.slice(hashes, start, _PASSAGE_WORDS))

    return F.transform(
        F.slice(F.sort_array(F.array_distinct(hashes)), 1, _N_PASSAGES), hash_passage
    )


def _deduplicate_texts(trusted: DataFrame, raw: DataFrame) -> DataFrame:
    """Remove exact and near duplicates, returning ``text``, ``text_id`` and ``is_trusted``.

    Texts are ranked by ``is_trusted`` and then by id, and a text is kept if it ranks highest for
    most of its passages. There are no pairwise comparisons, so large duplicate clusters cost no
    extra work.
    """
    texts = trusted.select("text", F.lit(True).alias("is_trusted"))
    texts = texts.union(raw.select("text", F.lit(False)))
    texts = texts.withColumn("text_id", F.xxhash64("text", "is_trusted"))
    fingerprints = (
        texts.withColumn(
            "keys", let(_hash_words(_words(text_or_empty(texts))), _passage_keys)
        )
        .groupBy("is_trusted", "text_id")
        .agg(F.first("keys").alias("keys"), (F.count("*") > 1).alias("is_repeated"))
    )
    rank = F.struct(
        "is_trusted", "text_id", "is_repeated", F.size("keys").alias("n_keys")
    )
    canonical_ids = staged(
        fingerprints.select(rank.alias("rank"), F.explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.max("rank").alias("highest"))
        .groupBy("highest")
        .count()
        .filter(2 * F.col("count") > F.col("highest.n_keys"))
        .select("highest.text_id", "highest.is_repeated")
    )

    def select_canonical(condition: Column) -> DataFrame:
        ids = canonical_ids.filter(condition).select("text_id")
        return texts.join(
            F.broadcast(ids) if is_small(canonical_ids) else ids, "text_id", "left_semi"
        )

    is_repeated = F.col("is_repeated")
    return select_canonical(~is_repeated).union(
        select_canonical(is_repeated).distinct()
    )


def _bucket_counts(
    docs: DataFrame, split_id: Column, n_splits: int, bucket_bits: int
) -> np.ndarray:
    """Count n-grams per bucket, returning one row of counts for each zero-based ``split_id``."""

    def pair_with_previous(hashes: Column) -> Column:
        previous = F.slice(
            F.array_prepend(hashes, F.lit(None).cast("long")), 1, F.size(hashes)
        )
        return F.struct(previous.alias("previous"), hashes.alias("word"))

    texts = docs.select("text", split_id.alias("part"))
    tokenized = with_struct_fields(
        texts, let(_hash_words(_words(text_or_empty(texts))), pair_with_previous)
    )
    pairs = tokenized.select("part", F.inline(F.arrays_zip("previous", "word")))
    buckets = F.explode(
        F.array(*_ngram_buckets(F.col("previous"), F.col("word"), bucket_bits))
    )
    flat_idx = (F.col("part") * 2**bucket_bits + F.col("bucket")).alias("cell")
    count_table = (
        pairs.select("part", buckets.alias("bucket"))
        .groupBy(flat_idx)
        .count()
        .toArrow()
    )
    counts = np.zeros(n_splits * 2**bucket_bits, np.int64)
    counts[count_table["cell"].to_numpy()] = count_table["count"].to_numpy()
    return counts.reshape(n_splits, -1)


def _log_ratios(
    trusted_counts: np.ndarray, total_counts: np.ndarray, prior_count: float
) -> np.ndarray:
    expected_counts = total_counts * (trusted_counts.sum() / max(total_counts.sum(), 1))
    ratios = (trusted_counts + prior_count) / (expected_counts + prior_count)
    return np.rint(_MILLINATS_PER_NAT * np.log(ratios)).astype(np.int32)


def _held_out_score_histogram(
    docs: DataFrame, tables: list[np.ndarray], bucket_bits: int, rules: QualityRules
) -> dict[int, int]:
    """Count texts by score in millinats, scoring each with the log-ratio table of its ``fold``.

    Texts that already fail the length or repetition rules are excluded.
    """
    tables_df = docs.sparkSession.createDataFrame(
        pa.table({"fold": range(_N_FOLDS), "table": tables})
    )

    def compute_metrics(hashes: Column) -> Column:
        failed = rules.base_failed(
            F.size(hashes).cast("long"), _count_repeated_words(hashes)
        )
        score = F.floor(
            _MILLINATS_PER_NAT * _mean_log_ratio(hashes, F.col("table"), bucket_bits)
        )
        return F.struct(failed.alias("failed"), score.alias("score"))

    joined = docs.join(F.broadcast(tables_df), "fold")
    scored = with_struct_fields(
        joined, let(_hash_words(_words(text_or_empty(joined))), compute_metrics)
    )
    return dict(scored.filter(~F.col("failed")).groupBy("score").count().collect())


def _estimate_score_threshold(histogram: dict[int, int]) -> float:
    """Return a low score quantile minus a margin proportional to its distance from the median.

    The quantile alone would reject a fixed fraction of any clean corpus. Scores with no spread give
    no evidence of how low a clean text can score, so the threshold is then ``-inf``.
    """
    if not histogram:
        return -math.inf
    scores, counts = zip(*sorted(histogram.items()))
    ranks = sum(counts) * np.array([_LOW_QUANTILE, 0.5])
    low, median = (
        scores[i] for i in np.searchsorted(np.cumsum(counts), ranks, side="right")
    )
    margin = _MARGIN * max(1, _MIN_SCORE_COUNT / sum(counts)) * (median - low)
    return (low - margin) / _MILLINATS_PER_NAT if margin else -math.inf


def fit_ngram_ratios(
    trusted: DataFrame,
    raw: DataFrame,
    bucket_bits: int = 16,
    prior_count: float = 5.0,
    rules: QualityRules = QualityRules(),
) -> NgramRatios:
    """Estimate both multinomials and the score threshold. Only counts are collected to the driver.

    Exact and near duplicates count once, so duplicating a text does not change its score. If any
    duplicate is trusted, the text counts in both multinomials, and otherwise only in the raw one.

    A bucket's ratio is its trusted count divided by the count expected from the raw corpus, both
    smoothed by adding ``prior_count``. With no evidence, such as an empty input, the ratio is 1.

    Each fold of the trusted texts is then held out and scored like unlabelled clean text, counting
    only towards the raw corpus. The threshold is estimated from the texts that pass the length and
    repetition checks in ``rules``.
    """
    deduplicated = _deduplicate_texts(trusted, raw)
    fold = F.pmod("text_id", F.lit(_N_FOLDS)).cast("int")
    split_id = F.when(F.col("is_trusted"), fold).otherwise(_N_FOLDS)
    counts = _bucket_counts(deduplicated, split_id, _N_FOLDS + 1, bucket_bits)
    trusted_counts = counts[:_N_FOLDS].sum(axis=0)
    total_counts = counts.sum(axis=0)
    tables = [
        _log_ratios(trusted_counts - held_out, total_counts, prior_count)
        for held_out in counts[:_N_FOLDS]
    ]
    trusted_folds = deduplicated.filter("is_trusted").select("text", fold.alias("fold"))
    threshold = _estimate_score_threshold(
        _held_out_score_histogram(trusted_folds, tables, bucket_bits, rules)
    )
    return NgramRatios(
        tuple(_log_ratios(trusted_counts, total_counts, prior_count).tolist()),
        threshold,
    )


def apply_quality_rules(
    docs: DataFrame, ratios: NgramRatios, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add count metrics, the mean ``log_ratio`` and a ``kept`` flag to each document.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by repeated trigrams). ``base_failed`` flags texts that are
    too short or too repetitive, including null and empty texts.
    """
    text = text_or_empty(docs)

    def compute_metrics(words: Column, hashes: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(hashes),
        }
        count_cols = (count.cast("long").alias(name) for name, count in counts.items())
        return F.struct(*count_cols, ratios.mean_over(hashes).alias("log_ratio"))

    metrics_df = with_struct_fields(
        docs,
        let(
            _words(text),
            lambda words: let(_hash_words(words), partial(compute_metrics, words)),
        ),
    )
    base_failed = rules.base_failed(F.col("n_words"), F.col("n_repeat_words"))
    threshold = (
        ratios.min_log_ratio if rules.min_log_ratio is None else rules.min_log_ratio
    )
    passes_rules = ~base_failed & (F.col("log_ratio") >= threshold)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_rules})
