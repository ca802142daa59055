"""Tests for near-duplicate detection using a Jaccard similarity join over a token-group matrix."""

import random
from collections import defaultdict
from unittest import mock

import pytest

from bonusbook.llm.dedup import near_copies
from bonusbook.llm.dedup.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from bonusbook.settings import SMALL_TABLE_BYTES
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    sort_by_input_order,
    make_edge_case_documents,
    make_edge_case_ids,
    generate_text,
)
from tests.support.events import recorded


def _make_corpus():
    """Build near-threshold clusters, a chain with disjoint ends, and texts sharing a passage."""
    rng = random.Random(0)
    distinct_words = [f"w{i}" for i in range(400)]
    long_text = generate_text(9, 40_000)
    small_vocab = distinct_words[:14]
    return [
        *EDGE_CASE_TEXTS * 2,
        "one two",
        *(
            replace_random_words(generate_text(seed % 4, 150), seed, seed % 7)
            for seed in range(60)
        ),
        *(" ".join(distinct_words[start : start + 82]) for start in range(100, 260, 4)),
        *(" ".join(distinct_words[:length]) for length in (10, 11, 12, 14, 20, 22, 24)),
        *(
            f"{generate_text(5, 100)} {generate_text(seed, seed % 15)}"
            for seed in range(100, 140)
        ),
        *(" ".join(rng.sample(small_vocab, rng.randint(4, 8))) for _ in range(60)),
        *(long_text, replace_random_words(long_text, 1, 300), long_text[:100_000]),
    ]


def _components(texts, similarity):
    members = defaultdict(list)
    labels = brute_force.near_duplicate_components(
        texts, similarity.shingle_words, similarity.percent
    )
    for index, label in enumerate(labels):
        members[label].append(index)
    return list(members.values())


def _min_id(ids, indices):
    return min(
        (ids[index] for index in indices if ids[index] is not None), default=None
    )


@pytest.mark.parametrize(
    ("session", "similarity"),
    [
        ("spark", SimilarityConfig(3, 90)),
        ("spark_at_scale", SimilarityConfig(5, 80, group_size=3)),
        ("spark", SimilarityConfig(1, 70, group_size=1)),
    ],
)
def test_connected_components_match_brute_force(request, session, similarity):
    texts = _make_corpus()
    docs = make_edge_case_documents(request.getfixturevalue(session), texts)
    rows = sort_by_input_order(find_near_duplicates(docs, similarity))
    ids = make_edge_case_ids(len(texts))
    sizes = [
        len(brute_force.shingles(text, similarity.shingle_words)) for text in texts
    ]
    assert [(row.n_shingles, row.digest) for row in rows] == [
        (size, "theirs") for size in sizes
    ]
    for indices in _components(texts, similarity):
        assert {rows[index].component_id for index in indices} == {
            _min_id(ids, indices)
        }


def test_deduplication_keeps_one_row_per_component(spark):
    texts = _make_corpus()
    docs = make_edge_case_documents(spark, texts)
    ids = make_edge_case_ids(len(texts))
    deduped_df = drop_near_duplicates(docs.union(docs.filter("place > 20")))
    assert deduped_df.columns == docs.columns
    rows = deduped_df.collect()
    for indices in _components(texts, SimilarityConfig()):
        assert [row.doc_id for row in rows if row.place in indices] == [
            _min_id(ids, indices)
        ]


def test_large_cluster_avoids_all_pairs_group_comparison(spark):
    texts = [
        replace_random_words(generate_text(1, 300), seed, seed % 4)
        for seed in range(1200)
    ]
    with mock.patch.object(
        near_copies, "_links", wraps=near_copies._links
    ) as links_spy:
        components_df = find_near_duplicates(
            documents(spark, texts), SimilarityConfig(3, 90, group_size=4)
        )
    assert components_df.select("component_id").distinct().collect() == [(0,)]
    assert (
        sum(call.args[0].count() for call in links_spy.call_args_list)
        < 2 * len(texts) / 4
    )


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_size_estimates_alone_do_not_trigger_broadcast(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES.name, "0")
    texts = [
        replace_random_words(generate_text(seed % 2, 300), seed, 1)
        for seed in range(12)
    ]
    with recorded(session, tmp_path) as activity:
        rows = drop_near_duplicates(
            documents(session, texts), SimilarityConfig(group_size=3)
        ).collect()
    assert sorted(row.doc_id for row in rows) == [0, 1]
    assert "BroadcastExchange" not in {node["nodeName"] for node in activity.steps()}
