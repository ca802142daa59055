"""Secret detection and redaction using three regex patterns and a randomness model.

Two character-level Markov chains are fitted on labelled samples, one on random strings and one on
ordinary identifiers. Any long segment of key-like characters that is much more likely under the
first is also a secret, even inside a path or after a name. Detection uses only Spark SQL functions.
"""

import math
import string
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.llm.common.columns import (
    with_struct_fields,
    let,
    array_lit,
    merge_spans,
    prefix_sums,
    span,
    text_or_empty,
    total,
    replace_spans,
)

# This order breaks ties between spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")
PATTERN_KINDS = SECRET_KINDS[:3]

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = "[0-9a-f]{32,}"

_ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_KEY_CHAR_PATTERN = "[A-Za-z0-9+/_=-]"
_N_ASCII_CODES = 128
_START_STATE = 0
_PRIOR_COUNT = 10
# Log ratios are stored as integer millinats, so sums do not depend on summation order.
_MILLINATS_PER_NAT = 1000

LengthFn = Callable[[Column], Column]


def _transitions(token: Column) -> Column:
    """Encode each (previous, current) character pair of a non-empty ASCII string as an integer."""
    return let(
        F.transform(F.split(token, ""), lambda character: F.ascii(character)),
        lambda codes: F.transform(
            codes,
            lambda code, i: F.coalesce(F.get(codes, i - 1), F.lit(_START_STATE))
            * _N_ASCII_CODES
            + code,
        ),
    )


def _find_max_scoring_segments(
    transitions: Column, log_ratios: Column, threshold: float
) -> Column:
    """Return ``start``, ``end`` and ``score`` of locally maximal segments reaching ``threshold``.

    This is a maximum-subarray scan that scores each segment as a standalone string. It also
    restarts when the score drops by ``threshold``, so a strong segment cannot mask a later one.
    """
    zero = F.lit(0).cast("long")

    def make_segment(start: Column, end: Column, score: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), score.alias("score"))

    def make_state(current: Column, best: Column, segments: Column) -> Column:
        return F.struct(
            current.alias("current"), best.alias("best"), segments.alias("found")
        )

    def flush_best(acc: Column) -> Column:
        best, segments = acc["best"], acc["found"]
        return F.when(
            best["score"] >= threshold, F.concat(segments, F.array(best))
        ).otherwise(segments)

    def update_state(acc: Column, transition: Column) -> Column:
        current, best = acc["current"], acc["best"]
        restart_score = log_ratios[
            _START_STATE * _N_ASCII_CODES + transition % _N_ASCII_CODES
        ]
        extended_score = current["score"] + log_ratios[transition]
        restarted = make_segment(current["end"], current["end"] + 1, restart_score)
        extended = make_segment(current["start"], current["end"] + 1, extended_score)
        should_restart = extended_score <= F.greatest(
            restart_score, best["score"] - threshold
        )
        new_best = F.when(extended_score > best["score"], extended).otherwise(best)
        continued = make_state(extended, new_best, acc["found"])
        return F.when(
            should_restart, make_state(restarted, restarted, flush_best(acc))
        ).otherwise(continued)

    empty = make_segment(zero, zero, zero)
    return F.aggregate(
        transitions,
        make_state(empty, empty, F.array_repeat(empty, 0)),
        update_state,
        flush_best,
    )


def _expand_to_separators(token: Column, segments: Column) -> Column:
    """Expand a token's segments to the nearest separators so that keys are not truncated."""

    def expand_segment(text: Column, segment: Column) -> Column:
        prefix = F.substring_index(F.left(text, segment["start"] + 1), "/", -1)
        suffix = F.substring_index(F.substr(text, segment["end"]), "/", 1)
        return span(
            segment["start"] + 1 - F.length(prefix),
            segment["end"] - 1 + F.length(suffix),
        )

    normalised = F.translate(token, "_=-", "///")
    return merge_spans(
        let(
            normalised,
            lambda text: F.transform(segments, partial(expand_segment, text)),
        )
    )


def _trailing_span(secret: Column) -> Column:
    """Return a one-span array for a secret that ends its match, relative to the match end."""
    return F.array(span(-F.length(secret), F.lit(0)))


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random to ordinary text, in millinats.

    A token of ``min_chars`` or more is a secret if its log ratio reaches both ``min_nats`` in total
    and ``min_nats_per_char``. In any other token, each segment that reaches both marks a secret.
    """

    log_ratios: tuple[int, ...]
    min_chars: int = 16
    min_nats: float = 12.0
    min_nats_per_char: float = 0.4

    def looks_random(self, token: Column) -> Column:
        """Return whether a token of key-like characters is classified as random."""
        log_ratios = array_lit(self.log_ratios)
        score = total(_transitions(token), lambda transition: log_ratios[transition])
        return self._suffices(score, F.length(token))

    def secrets_in(self, token: Column) -> Column:
        """Return the disjoint secret spans in a token, with offsets relative to its end."""
        segments = _find_max_scoring_segments(
            _transitions(token),
            array_lit(self.log_ratios),
            self.min_nats * _MILLINATS_PER_NAT,
        )
        random_segments = F.filter(
            segments, lambda s: self._suffices(s["score"], s["end"] - s["start"])
        )
        key_spans = F.filter(
            _expand_to_separators(token, random_segments),
            lambda key: key["end"] - key["start"] >= self.min_chars,
        )
        n_chars = F.octet_length(token)
        relative_spans = F.transform(
            key_spans, lambda key: span(key["start"] - n_chars, key["end"] - n_chars)
        )
        return F.when(self.looks_random(token), _trailing_span(token)).otherwise(
            relative_spans
        )

    def _suffices(self, score: Column, n_chars: Column) -> Column:
        threshold = F.greatest(n_chars * self.min_nats_per_char, F.lit(self.min_nats))
        return score / _MILLINATS_PER_NAT >= threshold


def _transition_probabilities(
    counts: Counter[int], smoothing: float
) -> dict[int, float]:
    """Estimate transition probabilities, mixing in a uniform distribution of weight ``smoothing``.

    After a rare character, the estimate backs off to the overall character frequencies.
    """
    codes = _ALPHABET.encode()
    bigram_counts = {
        prev: [counts[prev * _N_ASCII_CODES + code] for code in codes]
        for prev in (_START_STATE, *codes)
    }
    unigram_counts = np.sum(list(bigram_counts.values()), axis=0) + 1
    probabilities = {}
    for previous, observed in bigram_counts.items():
        smoothed = observed + _PRIOR_COUNT * unigram_counts / unigram_counts.sum()
        row_probs = (1 - smoothing) * smoothed / smoothed.sum() + smoothing / len(codes)
        probabilities |= {
            previous * _N_ASCII_CODES + code: prob
            for code, prob in zip(codes, row_probs)
        }
    return probabilities


def fit_randomness_model(
    samples: DataFrame, smoothing: float = 0.05
) -> RandomnessModel:
    """Fit both Markov chains on all rows where ``sample`` and ``is_random`` are non-null.

    Only character bigram counts are collected to the driver. ``smoothing`` caps the influence of
    one rare bigram. With no samples the chains are identical, and nothing is classified as random.
    """
    tokens = samples.select(
        F.col("is_random").cast("boolean"),
        F.explode(
            F.regexp_extract_all("sample", F.lit(f"{_KEY_CHAR_PATTERN}+"), 0)
        ).alias("run"),
    )
    transitions = tokens.dropna().select(
        "is_random", F.explode(_transitions(F.col("run"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][transition] = count
    random_probs = _transition_probabilities(counts[True], smoothing)
    ordinary_probs = _transition_probabilities(counts[False], smoothing)
    ratios = (
        random_probs.get(i, 1) / ordinary_probs.get(i, 1)
        for i in range(_N_ASCII_CODES * _N_ASCII_CODES)
    )
    return RandomnessModel(
        tuple(round(_MILLINATS_PER_NAT * math.log(ratio)) for ratio in ratios)
    )


def samples_from_corpus(docs: DataFrame) -> DataFrame:
    """Generate a few synthetic labelled samples from each document of an unlabelled corpus.

    Random samples are the document's digests in common key encodings. Ordinary samples are words
    drawn from the whole document, alone or joined into typical identifiers, and plain numbers.
    """
    text = text_or_empty(docs)
    digest = F.sha2(text, 256)
    base64 = F.base64(F.unhex(F.sha2(text, 384)))
    random_samples = F.array(
        F.left(digest, F.lit(40)),
        F.upper(F.right(digest, F.lit(24))),
        F.left(base64, F.lit(44)),
        F.translate(F.base64(F.unhex(F.sha2(text, 224))), "+/", "-_"),
        F.upper(F.regexp_replace(F.right(base64, F.lit(20)), "[+/]", "")),
    )

    def build_ordinary_samples(words: Column, seed: Column) -> Column:
        def pick_word(salt: int) -> Column:
            n_words = F.greatest(F.size(words), F.lit(1))
            return F.get(words, F.pmod(F.hash(seed, F.lit(salt)), n_words))

        number = F.pmod(seed, F.lit(10**18)).cast("string")
        return F.array(
            *(pick_word(salt) for salt in range(6)),
            F.concat(
                pick_word(6),
                F.lit("_"),
                pick_word(7),
                F.lit("_"),
                F.right(number, F.lit(2)),
            ),
            F.concat(
                pick_word(8),
                F.lit("-"),
                pick_word(9),
                F.lit("/"),
                pick_word(10),
                F.lit("="),
                pick_word(11),
            ),
            F.concat(
                pick_word(12),
                F.initcap(pick_word(13)),
                F.initcap(pick_word(14)),
                F.left(number, F.lit(1)),
            ),
            F.concat(F.initcap(pick_word(15)), pick_word(16), F.initcap(pick_word(17))),
            F.upper(F.concat(pick_word(18), F.lit("_"), pick_word(19), pick_word(20))),
            F.regexp_replace(number, "([0-9]{6})(?=[0-9])", "$1-"),
            number,
        )

    words = F.regexp_extract_all(
        text, F.lit(r"(?<![A-Za-z0-9])[a-z]{3,}(?![A-Za-z0-9])"), 0
    )
    ordinary_samples = let(
        words,
        lambda matches: let(
            F.xxhash64(text), lambda seed: build_ordinary_samples(matches, seed)
        ),
    )
    samples_by_label = F.explode(
        F.create_map(F.lit(True), random_samples, F.lit(False), ordinary_samples)
    )
    labelled = docs.select(samples_by_label.alias("is_random", "samples"))
    return labelled.select(F.explode("samples").alias("sample"), "is_random").dropna()


def _find_secret_spans(
    text: Column,
    kind: str,
    pattern: str,
    span_fn: Callable[[Column], Column],
    length_fn: LengthFn,
) -> Column:
    """Find the secret spans of one kind. ``span_fn`` returns spans relative to a match's end.

    Spark does not return match offsets, so they are computed as prefix sums of the lengths of the
    matches and the gaps between them. This is skipped for the many texts without a secret.
    """

    def resolve_offsets(matches: Column, relative_spans: Column) -> Column:
        def to_absolute_span(match_end: Column, secret: Column) -> Column:
            rank = F.lit(SECRET_KINDS.index(kind))
            start = match_end + secret["start"]
            end = match_end + secret["end"]
            return F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"))

        def resolve_match_spans(spans: Column, match_end: Column) -> Column:
            return F.transform(spans, partial(to_absolute_span, match_end))

        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        absolute_spans = F.flatten(
            F.zip_with(relative_spans, prefix_sums(lengths), resolve_match_spans)
        )
        return F.when(
            F.exists(relative_spans, lambda spans: F.size(spans) > 0), absolute_spans
        ).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: let(
            F.transform(matches, span_fn), partial(resolve_offsets, matches)
        ),
    )


def _find_all_secret_spans(
    text: Column,
    model: RandomnessModel,
    length_fn: LengthFn,
    whole_assignments: bool = False,
) -> Column:
    """Return sorted spans of all kinds, dropping ``random`` spans that duplicate a regex span."""

    def get_assignment_spans(match: Column) -> Column:
        value = F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)
        spans = _trailing_span(match if whole_assignments else value)
        return F.when(F.length(value) >= _MIN_ASSIGNED_CHARS, spans).otherwise(
            F.array()
        )

    def as_random(span: Column) -> Column:
        return span.withField("rank", F.lit(SECRET_KINDS.index("random")))

    def with_kind(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span["rank"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    pattern_spans = F.concat(
        _find_secret_spans(
            text, "assign", _ASSIGNMENT_PATTERN, get_assignment_spans, length_fn
        ),
        _find_secret_spans(
            text, "access", _ACCESS_KEY_PATTERN, _trailing_span, length_fn
        ),
        _find_secret_spans(text, "hex", _HEX_PATTERN, _trailing_span, length_fn),
    )
    candidate_pattern = f"{_KEY_CHAR_PATTERN}{{{model.min_chars},}}"
    model_spans = _find_secret_spans(
        text, "random", candidate_pattern, model.secrets_in, length_fn
    )

    def is_first_occurrence(spans: Column, i: Column) -> Column:
        # Spans of the same kind never overlap, so any duplicate is among the previous three.
        duplicate_checks = [
            as_random(F.get(spans, i - lag)).eqNullSafe(spans[i]) for lag in (1, 2, 3)
        ]
        return ~F.array_contains(F.array(*duplicate_checks), True)

    return let(
        F.sort_array(F.concat(pattern_spans, model_spans)),
        lambda spans: F.transform(
            F.filter(spans, lambda _, i: is_first_occurrence(spans, i)), with_kind
        ),
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, *, whole_assignments: bool = False
) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start`` and ``end``, sorted by start and then kind.

    Offsets are zero-based code point positions, and the end is exclusive. The kinds are ``assign``
    (a value of 8 or more characters assigned to a password, secret, token or API key), ``access``
    (an AKIA key id), ``hex`` (32 or more digits) and ``random``. Spans of different kinds may
    overlap. Null or empty text yields an empty array. With ``whole_assignments``, an ``assign``
    span starts at the name instead of the value.
    """
    spans = _find_all_secret_spans(
        text_or_empty(docs), model, F.length, whole_assignments
    )
    return with_struct_fields(docs, F.struct(spans.alias("secrets")))


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, replacement: str = "[SECRET]"
) -> DataFrame:
    """Replace each merged secret span in ``text`` with ``replacement``. Null text stays null."""
    text = docs["text"]
    spans_col = f"spans_{uuid.uuid4().hex}"
    # A single expression for detection and redaction would nest too deeply for Spark's analyzer.
    docs_with_spans = with_struct_fields(
        docs,
        F.struct(_find_all_secret_spans(text, model, F.octet_length).alias(spans_col)),
    )
    redacted = replace_spans(text, merge_spans(F.col(spans_col)), replacement)
    return with_struct_fields(
        docs_with_spans, F.struct(F.when(text.isNotNull(), redacted).alias("text"))
    ).drop(spans_col)
