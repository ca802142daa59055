"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import groupby

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_BARE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def _ascii_lower(text):
    return (text or "").encode().lower().decode()


def _ngrams(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def text_counts(text):
    """Count words, their code points, symbols, duplicate lines and words in repeated trigrams."""
    text = text or ""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    ngram_counts = Counter(_ngrams(words, 3))
    repeated_positions = {
        i + k
        for i, ngram in enumerate(_ngrams(words, 3))
        if ngram_counts[ngram] > 1
        for k in range(3)
    }
    n_symbols = sum(text.count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def repeated_spans(texts, length):
    """Return the maximal byte spans covered by repeated substrings in each text."""
    contents = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        c[i : i + length] for c in contents for i in range(len(c) - length + 1)
    )
    results = []
    for content in contents:
        spans = []
        for start in range(len(content) - length + 1):
            if substring_counts[content[start : start + length]] > 1:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + length))
        results.append(spans)
    return results


def benchmark_hits(texts, items, ngram_size):
    """Return each text's word count, matched word count and ids of matching (id, text) items."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := _BARE_WORD.findall(_ascii_lower(text)):
            for ngram in _ngrams(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    sizes = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for text in texts:
        words = _BARE_WORD.findall(_ascii_lower(text))
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start, ngram in enumerate(_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (len(words), len(matched_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


def shingles(text, size):
    words = _WORD.findall(_ascii_lower(text))
    return set(map(" ".join, _ngrams(words, min(size, len(words))))) if words else set()


def near_duplicate_components(texts, shingle_size, percent):
    """Label each text with the smallest index in its connected component of near-duplicates."""
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    labels = list(range(len(texts)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right)
            if overlap and 100 * overlap >= percent * (
                len(left) + len(right) - overlap
            ):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def pattern_secrets(text, whole_assignments=False):
    """Return (kind, start, end) for matches of the three patterns, ordered by start, then kind."""
    text, group = text or "", 0 if whole_assignments else 2
    matches = [
        ("assign", *m.span(group)) for m in _ASSIGNMENT.finditer(text) if len(m[2]) >= 8
    ]
    matches += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    matches += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(matches, key=lambda secret: secret[1])


def redact(text, spans, placeholder):
    """Replace each contiguous run of characters covered by the spans with the placeholder."""
    redacted_positions = {i for start, end in spans for i in range(start, end)}
    runs = groupby(enumerate(text), key=lambda pair: pair[0] in redacted_positions)
    return "".join(
        placeholder if is_redacted else "".join(c for _, c in run)
        for is_redacted, run in runs
    )
