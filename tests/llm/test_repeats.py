"""Tests for the suffix merge sort and repeated substring removal."""

import os
import random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from bonusbook.llm.dedup import repeats, sieve, suffix_runs
from bonusbook.llm.dedup.anchors import Anchoring
from bonusbook.llm.dedup.suffix_runs import Suffix, merge_runs, read_run, write_run
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    sort_by_input_order,
    make_edge_case_documents,
    generate_text,
)


def _merge_suffix_runs(suffixes, n_runs):
    runs = (sorted(suffixes[offset::n_runs]) for offset in range(n_runs))
    return list(merge_runs([read_run(write_run(run)) for run in runs if run]))


@pytest.mark.parametrize("n_runs", [1, 2, 3, 7, 16, 45])
def test_merge_returns_sorted_suffixes_with_common_prefix_lengths(n_runs):
    rng = random.Random(n_runs)
    keys = [bytes(rng.choices(b"\0a\xff", k=rng.randint(0, 9))) for _ in range(400)]
    suffixes = [
        Suffix(key, key[::-1], 2**40, position) for position, key in enumerate(keys)
    ]
    lcp_lengths, merged = zip(*_merge_suffix_runs(suffixes, n_runs))
    assert sorted(merged) == sorted(suffixes)
    assert [suffix.key for suffix in merged] == sorted(keys)
    adjacent_pairs = zip([b"", *sorted(keys)], sorted(keys))
    assert list(lcp_lengths) == [
        len(os.path.commonprefix(pair)) for pair in adjacent_pairs
    ]


def test_merge_does_not_recompare_known_prefixes():
    suffixes = [Suffix(b"x" * 500 + b"%04d" % i, b"", 0, i) for i in range(1000)]
    original_compare = suffix_runs.compare_beyond
    matched_lengths = []

    def counting_compare(known_lcp, left, right):
        left_first, lcp = original_compare(known_lcp, left, right)
        matched_lengths.append(lcp - known_lcp)
        return left_first, lcp

    with mock.patch.object(suffix_runs, "compare_beyond", counting_compare):
        _merge_suffix_runs(suffixes, 8)
    assert sum(matched_lengths) <= 7 * 500 + 4 * len(suffixes)


@pytest.mark.parametrize("seed", range(40))
def test_spans_from_sorted_anchors_match_brute_force(seed):
    """A small alphabet and spliced fragments give matches of every length near the threshold."""
    rng, texts = random.Random(seed), ["ab"]
    anchoring = Anchoring(rng.choice([16, 17, 25, 40]))
    for _ in range(12):
        tails = (rng.choice(texts)[rng.randint(0, 30) :] for _ in range(5))
        fragments = (tail[: rng.randint(5, 60)] for tail in tails)
        texts.append(
            "".join(
                fragment + "".join(rng.choices("ab\0", k=4)) for fragment in fragments
            )
        )
    suffixes = [
        suffix
        for doc_index, text in enumerate(texts)
        if len(text) >= anchoring.length
        for suffix in anchoring.suffixes(doc_index, text.encode(), np.arange(len(text)))
    ]
    for _ in range(seed % 3):
        common_cores = {anchoring.core(suffix.key) for suffix in suffixes[::2]}
        suffixes = [
            part
            for suffix in suffixes
            for part in anchoring.split_common(suffix, common_cores)
        ]

    spans = repeats._coalesce_spans(
        anchoring.repeated_spans(*zip(*_merge_suffix_runs(suffixes, 5)))
    ).tolist()
    expected = brute_force.repeated_spans(texts, anchoring.length)
    assert spans == [
        [doc_index, *span]
        for doc_index, doc_spans in enumerate(expected)
        for span in doc_spans
    ]


def _make_corpus():
    passage = generate_text(1, 70)
    original = generate_text(2, 400)
    at_threshold = generate_text(3, 99)[:200]
    too_short = generate_text(4, 99)[:199]
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, seed % 40)}. {passage} {generate_text(-seed, 30)}"
            for seed in range(100, 220)
        ),
        *(replace_random_words(original, seed, seed) for seed in range(8)),
        *(f"{sep}{at_threshold}{sep}{too_short}{sep}" for sep in "<é"),
        *["short copy", generate_text(5, 80)] * 2,
        *(
            "z" * 200,
            "y" * 201,
            "→é" * 500,
            generate_text(6, 40)[:150],
            generate_text(6, 80)[150:],
            generate_text(6, 80),
        ),
        generate_text(7, 30_000) + generate_text(7, 14_000)[-1000:] + original,
    ]


@pytest.mark.parametrize(
    ("session", "range_size", "max_samples"),
    [
        ("spark", 2**16, 1000),
        ("spark_at_scale", 64, 10_000),
        ("spark_at_scale", 64, 300),
    ],
)
def test_repeats_are_removed_regardless_of_partitioning(
    request, session, range_size, max_samples
):
    texts = _make_corpus()
    docs = make_edge_case_documents(request.getfixturevalue(session), texts)
    with mock.patch.object(repeats, "_MAX_SAMPLES", max_samples):
        rows = sort_by_input_order(
            repeats.remove_repeated_substrings(docs, range_size=range_size)
        )

    assert len(rows) == len(texts)
    for row, text, spans in zip(rows, texts, brute_force.repeated_spans(texts, 200)):
        content = bytearray((text or "").encode())
        assert (row.n_bytes, row.removed_spans, row.spans) == (
            len(content),
            spans,
            "theirs",
        )
        for start, end in reversed(spans):
            del content[start:end]
        assert (row.kept_bytes, row.n_removed) == (content, row.n_bytes - len(content))


def test_repeats_are_removed_per_text_despite_hash_collisions(spark):
    passage = generate_text(1, 70)
    texts = [f"{generate_text(2, 900)} {passage}", passage, generate_text(3, 60)]
    with mock.patch.object(sieve, "owner_of", lambda text: F.xxhash64(text) * 0):
        rows = sort_by_input_order(
            repeats.remove_repeated_substrings(documents(spark, texts))
        )
    assert [row.removed_spans for row in rows] == list(
        brute_force.repeated_spans(texts, 200)
    )


def test_empty_input_returns_no_repeats(spark):
    assert repeats.remove_repeated_substrings(documents(spark, [])).isEmpty()
