"""A classifier chain for multi-label toxicity classification.

Each category has a logistic regression model over hashed words and stems, text length and the
probabilities of the preceding categories. Training uses out-of-fold probabilities, so that later
models learn how reliable the earlier ones are on unseen documents. See Read, Pfahringer, Holmes
and Frank, "Classifier Chains for Multi-label Classification" (2011).
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.llm.common.columns import with_struct_fields
from bonusbook.llm.common.tasks import Columns, map_texts, materialize
from bonusbook.llm.common.words import PUNCTUATION_TABLE, Words, hash_spans
from bonusbook.llm.filters import features
from bonusbook.llm.filters.features import (
    WORD_FEATURES,
    SampleLimits,
    SparseRows,
    sigmoid,
)

# Common abusive English words, used only to categorise labelled examples and never for scoring.
INSULT_WORDS = (
    "clown",
    "dumb",
    "fool",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "stupid",
)
CONTEMPT_WORDS = (
    "disgusting",
    "filth",
    "garbage",
    "pathetic",
    "scum",
    "trash",
    "vermin",
    "worthless",
)
CATEGORIES = ("insult", "contempt", "veiled", "toxic")
# Truncation is a language-agnostic stemmer that lets the model generalise to unseen word forms.
_STEM_BYTES = 6


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting each category model.

    A word is selected as a feature only if its odds ratio for the category exceeds
    ``min_odds_ratio`` and its frequency there is ``min_evidence`` standard deviations above chance.
    This prevents overfitting to a language or to individual documents.
    """

    folds: int = 4
    min_odds_ratio: float = 4.0
    min_evidence: float = 3.5
    steps: int = 300
    rate: float = 0.1
    penalty: float = 0.05


@dataclass(frozen=True)
class CategoryModel:
    """A logistic regression model for one category."""

    word_weights: np.ndarray
    side_weights: np.ndarray

    def probabilities(self, word_features: SparseRows, side: np.ndarray) -> np.ndarray:
        """Score each row. ``side`` holds the intercept, length and earlier categories' scores."""
        word_logits = word_features.row_sums(
            self.word_weights[word_features.indices] * word_features.values
        )
        return sigmoid(word_logits + side @ self.side_weights)


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in prediction order."""

    links: dict[str, CategoryModel]

    def probabilities(self, counts: SparseRows) -> dict[str, np.ndarray]:
        """Predict each category's probability from per-text word counts."""
        word_features, side = _inputs(counts)
        predictions = {}
        for category, model in self.links.items():
            predictions[category] = model.probabilities(word_features, side)
            side = np.column_stack([side, predictions[category]])
        return predictions


def _word_counts(texts: list[bytes]) -> SparseRows:
    """Count the words in each text, along with the stems of longer words."""
    words = Words.of(texts, PUNCTUATION_TABLE)
    row_indices = words.owners()
    is_long = words.ends - words.starts > _STEM_BYTES
    stems = hash_spans(
        words.content, words.starts[is_long], words.starts[is_long] + _STEM_BYTES
    )
    terms = np.append(words.hashes(), stems)
    return features.term_counts(
        np.append(row_indices, row_indices[is_long]), terms, len(texts)
    )


def _inputs(counts: SparseRows) -> tuple[SparseRows, np.ndarray]:
    """Build features from damped counts, downweighting long texts as chance hits are likelier."""
    length_factor = 1 + counts.row_sums(counts.values) / 100
    values = (
        np.sqrt(counts.values)
        * (length_factor**-0.25).astype(np.float32)[counts.owners()]
    )
    return replace(counts, values=values), np.column_stack(
        [np.ones(len(counts)), np.log(length_factor)]
    )


def _select_word_features(
    word_features: SparseRows, targets: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return a mask of buckets overrepresented in positive rows, using a likelihood-ratio test."""
    entry_targets = np.repeat(targets, np.diff(word_features.bounds))
    overall = np.bincount(word_features.indices, minlength=WORD_FEATURES)
    positive = np.bincount(
        word_features.indices, entry_targets, minlength=WORD_FEATURES
    )
    expected = overall * entry_targets.sum() / max(len(entry_targets), 1)
    deviance = sum(
        2 * n_observed * np.log((n_observed + 1e-9) / (n_expected + 1e-9))
        for n_observed, n_expected in (
            (positive, expected),
            (overall - positive, overall - expected),
        )
    )
    odds = positive * (overall - expected)
    baseline_odds = expected * (overall - positive)
    return (odds > config.min_odds_ratio * baseline_odds) & (
        deviance >= config.min_evidence**2
    )


def fit_category_model(
    word_features: SparseRows,
    side: np.ndarray,
    targets: np.ndarray,
    config: TrainingConfig,
) -> CategoryModel:
    """Minimise L2-regularised log loss with Adam, over the selected words and the side features."""
    is_selected = _select_word_features(word_features, targets, config)
    entries = np.flatnonzero(is_selected[word_features.indices])
    row_indices = np.searchsorted(word_features.bounds, entries, "right") - 1
    values = word_features.values[entries]
    col_indices = (np.cumsum(is_selected) - 1)[word_features.indices[entries]]
    n_words = int(is_selected.sum())
    weights, first_moment, second_moment = np.zeros((3, n_words + side.shape[1]))
    weights[n_words] = np.log(
        (targets.sum() + 0.5) / (len(targets) - targets.sum() + 1)
    )
    for step in range(1, config.steps + 1 if len(targets) else 0):
        logits = side @ weights[n_words:]
        logits += np.bincount(
            row_indices, weights[col_indices] * values, minlength=len(targets)
        )
        errors = sigmoid(logits) - targets
        word_gradient = np.bincount(
            col_indices, errors[row_indices] * values, minlength=n_words
        )
        gradient = (
            np.concatenate([word_gradient, errors @ side]) + config.penalty * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        weights -= config.rate * first_moment / (1 - 0.9**step) / scale
    word_weights = np.zeros(WORD_FEATURES, np.float32)
    word_weights[is_selected] = weights[:n_words]
    return CategoryModel(word_weights, weights[n_words:])


def predict_out_of_fold(
    word_features: SparseRows,
    side: np.ndarray,
    targets: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds."""
    folds = np.arange(len(targets)) % config.folds
    predictions = np.zeros(len(targets))
    for fold in range(config.folds):
        holdout_rows = np.flatnonzero(folds == fold)
        train_rows = np.flatnonzero(folds != fold)
        model = fit_category_model(
            word_features.take(train_rows),
            side[train_rows],
            targets[train_rows],
            config,
        )
        predictions[holdout_rows] = model.probabilities(
            word_features.take(holdout_rows), side[holdout_rows]
        )
    return predictions


def train(
    counts: SparseRows, targets: dict[str, np.ndarray], config: TrainingConfig
) -> ClassifierChain:
    """Fit the categories in order, each on the out-of-fold probabilities of those before it."""
    word_features, side = _inputs(counts)
    models = {}
    for category, labels in targets.items():
        models[category] = fit_category_model(word_features, side, labels, config)
        if len(models) < len(targets):
            side = np.column_stack(
                [side, predict_out_of_fold(word_features, side, labels, config)]
            )
    return ClassifierChain(models)


def _fit(
    sample: DataFrame,
    categories: Sequence[str],
    limits: SampleLimits,
    config: TrainingConfig,
) -> ClassifierChain:
    texts = sample.select("draw", "targets", "document.text")
    counts_col = map_texts(
        texts, lambda batch: _word_counts(batch).to_arrow(), features.FEATURE_SCHEMA
    )
    counts, labels = features.collect_sample(
        materialize(with_struct_fields(texts, counts_col).drop("text")), limits
    )
    return train(
        counts, dict(zip(categories, labels.reshape(-1, len(categories)).T)), config
    )


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limits: SampleLimits = SampleLimits(),
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit a chain to the binary ``categories`` columns of ``labels``, sampling up to ``limits``.

    Put the overall label last so that it can use all the others as features. A category with no
    positive examples is never predicted.
    """
    sample = features.sample_labelled_docs(docs, labels, categories, limits)
    return _fit(sample, categories, limits, config)


def fit_chain_from_toxic_labels(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit a chain for ``CATEGORIES`` when only the ``toxic`` label is annotated.

    A toxic example is labelled ``insult`` or ``contempt`` if it contains a keyword from the
    corresponding list, and ``veiled`` if it contains none from either.
    """

    def contains_any(keywords: Iterable[str]):
        pattern = rf"(?i)\b(?:{'|'.join(keywords)})\b"
        return F.coalesce(F.col("document.text").rlike(pattern), F.lit(False)).cast(
            "double"
        )

    sample = features.sample_labelled_docs(docs, labels, ["toxic"], limits).withColumns(
        {"insult": contains_any(INSULT_WORDS), "contempt": contains_any(CONTEMPT_WORDS)}
    )
    indicators = F.array(
        "insult", "contempt", 1 - F.greatest("insult", "contempt"), F.lit(1.0)
    )
    targets = F.transform(indicators, lambda indicator: indicator * F.col("targets")[0])
    return _fit(sample.withColumn("targets", targets), CATEGORIES, limits, config)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add ``p_CATEGORY`` for each category, and ``flagged`` if the last reaches ``threshold``.

    Null text and text without words score 0 in every category. The chain has a fixed size of one
    megabyte per category and is broadcast to the executors.
    """
    broadcast_chain = docs.sparkSession.sparkContext.broadcast(chain)

    def score_batch(texts: list[bytes]) -> Columns:
        counts = _word_counts(texts)
        has_words = np.diff(counts.bounds) > 0
        predictions = broadcast_chain.value.probabilities(counts)
        scores = {f"p_{name}": probs * has_words for name, probs in predictions.items()}
        return scores | {"flagged": list(scores.values())[-1] >= threshold}

    schema = ", ".join(
        [*(f"`p_{name}` double" for name in chain.links), "flagged boolean"]
    )
    return with_struct_fields(docs, map_texts(docs, score_batch, schema))
