"""Tests for the factorisation machine and classifier chain. All toxic text is synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bonusbook.llm.filters import quality_classifier, toxicity
from bonusbook.llm.filters.features import SampleLimits, SparseRows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_by_input_order,
    make_edge_case_documents,
    generate_text,
)

TEXTS = [*EDGE_CASE_TEXTS, generate_text(0, 150_000), "one"]


def test_forward_pass_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=9)
    factors = rng.normal(size=(9, 4))
    model = quality_classifier.FactorisationMachine(0.3, weights, factors)
    rows = SparseRows(
        np.array([0, 1, 6]), np.array([2, 0, 3, 4, 7, 8]), rng.normal(size=6)
    )
    for logit, row_slice in zip(model.forward(rows)[0], (slice(0, 1), slice(1, 6))):
        entries = list(zip(rows.indices[row_slice], rows.values[row_slice]))
        linear = sum(model.weights[i] * x for i, x in entries)
        pairs = combinations(entries, 2)
        pairwise = sum(
            model.factors[i] @ model.factors[j] * x * y for (i, x), (j, y) in pairs
        )
        assert logit == pytest.approx(0.3 + linear + pairwise)


def test_quality_model_learns_text_metadata_interactions(spark):
    """Uppercase text is high quality only in headlines, an XOR that no linear model can express."""
    texts = [
        generate_text(i, 40).upper() if i % 2 else generate_text(i, 40)
        for i in range(800)
    ]
    docs = documents(spark, texts).withColumn("headline", F.expr("doc_id % 4 < 2"))
    labels = docs.selectExpr("doc_id", "int(headline = (doc_id % 2 = 1)) AS quality")
    train_labels = labels.filter("doc_id < 600")
    model = quality_classifier.fit_quality_model(
        docs, train_labels, metadata=["headline"]
    )
    held_out = quality_classifier.score_quality(docs.filter("doc_id >= 600"), model)
    assert held_out.join(labels, "doc_id").filter("predicted = quality").count() >= 195


def test_classifiers_fit_and_score_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, TEXTS).withColumn(
        "n_chars", F.length("text")
    )
    labels = [(None, 1), (0, None), (1, 0), (1, 1), (2, 1), (6, 0), (7, 0), (99, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    model = quality_classifier.fit_quality_model(
        docs, labels, metadata=["n_chars", "draw"]
    )
    rows = sort_by_input_order(quality_classifier.score_quality(docs, model))
    assert len(rows) == len(TEXTS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert rows[-1].score == rows[TEXTS.index("one")].score

    chain = toxicity.fit_chain_from_toxic_labels(
        docs, labels.withColumnRenamed("quality", "toxic")
    )
    rows = sort_by_input_order(toxicity.score_toxicity(docs, chain))
    assert [0 <= row.p_toxic <= 1 and row.draw for row in rows] == ["theirs"] * len(
        TEXTS
    )
    assert [(row.p_toxic, row.flagged) for row in rows[:3]] == [(0, False)] * 3


def test_empty_training_set_gives_neutral_quality_and_no_toxicity_flags(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, ["some text"])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = quality_classifier.fit_quality_model(empty_docs, labels)
    chain = toxicity.fit_chain_from_toxic_labels(empty_docs, labels)
    assert quality_classifier.score_quality(docs, model).first().score == 0.5
    assert not toxicity.score_toxicity(docs, chain).first().flagged
    assert quality_classifier.score_quality(empty_docs, model).isEmpty()
    assert toxicity.score_toxicity(empty_docs, chain).isEmpty()


@pytest.mark.parametrize("bound", [SampleLimits(rows=7), SampleLimits(entries=15)])
def test_training_respects_sample_limits(spark, monkeypatch, bound):
    docs = documents(spark, ["two words"] * 50)
    monkeypatch.setattr(toxicity, "train", lambda counts, *_: len(counts))
    labels = docs.selectExpr("doc_id", "1 AS toxic")
    assert toxicity.fit_chain(docs.union(docs), labels, ["toxic"], bound) == 7


def test_chain_predicts_each_category_on_held_out_documents(spark):
    rng = random.Random(0)
    targets = [(int(rng.random() < 0.2), int(rng.random() < 0.1)) for _ in range(900)]
    texts = [
        f"{generate_text(i, 60)}{' you numbskull' * insult}{' watch yourself' * threat}"
        for i, (insult, threat) in enumerate(targets)
    ]
    labels = [(i, *target, max(target)) for i, target in enumerate(targets[:600])]
    labels = spark.createDataFrame(
        labels, "doc_id long, insult int, threat int, toxic int"
    )
    docs = documents(spark, texts)
    chain = toxicity.fit_chain(docs, labels, ["insult", "threat", "toxic"])

    rows = sort_by_input_order(
        toxicity.score_toxicity(docs.filter("doc_id >= 600"), chain)
    )
    predictions = [
        (row.p_insult > 0.5, row.p_threat > 0.5, row.flagged) for row in rows
    ]
    assert predictions == [(*target, max(target)) for target in targets[600:]]
    assert (chain.links["toxic"].side_weights[-2:] > 1).all()


def test_chain_generalises_to_unseen_word_variants():
    labels = (np.arange(400) % 5 == 0).astype(float)
    texts = [
        f"{generate_text(i, 60)} {f'numbskull{i}' * int(label)}"
        for i, label in enumerate(labels)
    ]
    counts = toxicity._word_counts([text.encode() for text in texts])
    train_idx, test_idx = np.split(np.arange(400), [300])
    chain = toxicity.train(
        counts.take(train_idx), {"toxic": labels[train_idx]}, toxicity.TrainingConfig()
    )
    assert (
        (chain.probabilities(counts.take(test_idx))["toxic"] > 0.5) == labels[test_idx]
    ).all()


def test_out_of_fold_prediction_does_not_leak_own_label():
    word_features, side_features = toxicity._inputs(
        toxicity._word_counts([b"same"] * 40)
    )
    labels = (np.arange(40) % 3 == 0).astype(float)
    before = toxicity.predict_out_of_fold(
        word_features, side_features, labels, toxicity.TrainingConfig()
    )
    labels[0] = 0
    after = toxicity.predict_out_of_fold(
        word_features, side_features, labels, toxicity.TrainingConfig()
    )
    assert before[0] == after[0]
    assert before[1] > after[1]
