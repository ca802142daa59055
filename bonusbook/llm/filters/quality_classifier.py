"""A factorisation machine that scores quality from word, structural and metadata features.

Each feature has a linear weight and a latent vector, and each pairwise interaction is the dot
product of two vectors. The sum over pairs is half the difference between the squared sum and the
sum of squares, so scoring a document is linear in its number of features. See Rendle,
"Factorization Machines" (2010).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from bonusbook.llm.common.columns import with_struct_fields
from bonusbook.llm.common.tasks import Columns, map_texts, materialize
from bonusbook.llm.filters import features
from bonusbook.llm.filters.features import SampleLimits, SparseRows, sigmoid

_N_KNOTS = 17
_METADATA_BUCKETS = 2**12
_METADATA_OFFSET = features.WORD_FEATURES + features.N_STATISTICS * _N_KNOTS
N_FEATURES = _METADATA_OFFSET + _METADATA_BUCKETS


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch Adagrad training on the log loss.

    ``inertia`` is the initial value of each feature's squared-gradient accumulator. It prevents
    large updates for rare words, which would make the model overfit to individual documents.
    """

    rank: int = 8
    epochs: int = 4
    min_steps: int = 200
    batch_rows: int = 128
    weight_rate: float = 0.1
    factor_rate: float = 0.03
    penalty: float = 1e-4
    inertia: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """A fitted model and the metadata columns it expects."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, each entry's scaled latent vector, and the vector sums by row.

        Every row must be non-empty.
        """
        vectors = self.factors.take(rows.indices, axis=0) * rows.values[:, None]
        sums = np.add.reduceat(vectors, rows.bounds[:-1])
        terms = (
            self.weights[rows.indices] * rows.values
            - np.einsum("ij,ij->i", vectors, vectors) / 2
        )
        return (
            self.bias + rows.row_sums(terms) + (sums**2).sum(axis=1) / 2,
            vectors,
            sums,
        )


def _build_feature_rows(texts: list[bytes], metadata: pa.Array) -> SparseRows:
    """Build the sparse feature matrix for a batch of texts.

    Words are weighted by the square root of their relative frequency, each statistic is linearly
    interpolated between two knots, and metadata is one-hot encoded.
    """
    counts, statistics = features.extract_text_features(texts)
    term_frequencies = counts.values / counts.row_sums(counts.values)[counts.owners()]
    scaled = statistics * (_N_KNOTS - 1)
    lower_knots = np.minimum(scaled.astype(np.int64), _N_KNOTS - 2)
    knot_indices = (
        features.WORD_FEATURES
        + _N_KNOTS * np.arange(features.N_STATISTICS)
        + lower_knots
    )
    buckets = metadata.flatten().to_numpy().reshape(len(texts), -1)
    return replace(counts, values=np.sqrt(term_frequencies).astype(np.float32)).beside(
        np.hstack([knot_indices, knot_indices + 1, _METADATA_OFFSET + buckets]),
        np.hstack(
            [lower_knots + 1 - scaled, scaled - lower_knots, np.ones(buckets.shape)]
        ),
    )


def _map_features(
    docs: DataFrame,
    metadata: Sequence[str],
    func: Callable[[SparseRows], Columns],
    schema: str,
) -> Column:
    """Apply ``func`` to each batch of feature rows.

    Numeric metadata is binned on a log2 scale, and null is treated as its own category.
    """

    def hash_to_bucket(name: str) -> Column:
        value = docs[name]
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.signum(value) * F.floor(F.log2(F.abs(value.cast("double")) + 1))
        return F.pmod(F.hash(F.lit(name), value), F.lit(_METADATA_BUCKETS))

    buckets = F.array(*map(hash_to_bucket, metadata)).cast("array<int>")
    return map_texts(
        docs, lambda *batch: func(_build_feature_rows(*batch)), schema, buckets
    )


def train(
    rows: SparseRows, targets: np.ndarray, config: TrainingConfig
) -> FactorisationMachine:
    """Fit a factorisation machine to non-empty rows. With no training rows, every score is 0.5."""
    rng = np.random.default_rng(config.seed)
    factors = np.zeros((N_FEATURES, config.rank), np.float32)
    seen_features = np.flatnonzero(np.bincount(rows.indices, minlength=N_FEATURES))
    factors[seen_features] = rng.normal(0, 0.02, (len(seen_features), config.rank))
    bias = float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1)))
    model = FactorisationMachine(bias, np.zeros(N_FEATURES, np.float32), factors)
    # Learning rates and Adagrad accumulators have one column for the weight and one per factor.
    learning_rates = np.array([config.weight_rate, *[config.factor_rate] * config.rank])
    accumulators = np.full(
        (N_FEATURES, len(learning_rates)), config.inertia, np.float32
    )
    n_steps = max(config.epochs * len(rows) // config.batch_rows, config.min_steps)
    for _ in range(n_steps if len(rows) else 0):
        batch_indices = rng.choice(
            len(rows), min(config.batch_rows, len(rows)), replace=False
        )
        active_features, gradient = _gradient(
            model, rows.take(batch_indices), targets[batch_indices]
        )
        params = np.column_stack(
            [model.weights[active_features], model.factors[active_features]]
        )
        gradient += config.penalty * params
        accumulators[active_features] = sum_squares = (
            accumulators[active_features] + gradient**2
        )
        params -= learning_rates * gradient / np.sqrt(sum_squares)
        model.weights[active_features], model.factors[active_features] = (
            params[:, 0],
            params[:, 1:],
        )
    return model


def _gradient(
    model: FactorisationMachine, batch: SparseRows, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's active features and the mean loss gradient for their weights and factors."""
    logits, vectors, sums = model.forward(batch)
    row_indices = batch.owners()
    grads = ((sigmoid(logits) - targets) / len(batch)).astype(np.float32)[
        row_indices
    ] * batch.values
    terms = [grads, *(grads * (sums[row_indices] - vectors).T)]
    is_active = np.zeros(N_FEATURES, bool)
    is_active[batch.indices] = True
    columns = (np.cumsum(is_active) - 1)[batch.indices]
    return np.flatnonzero(is_active), np.column_stack(
        [np.bincount(columns, t) for t in terms]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    limits: SampleLimits = SampleLimits(),
    config: TrainingConfig = TrainingConfig(),
) -> FactorisationMachine:
    """Train a binary classifier on a sample of the labelled documents, capped by ``limits``.

    Features are extracted on the executors from the full text and the named ``metadata`` columns.
    """
    sample = features.sample_labelled_docs(docs, labels, [label_col], limits)
    fields = [
        F.col("document")[name].alias(name)
        for name in dict.fromkeys(["text", *metadata])
    ]
    flat_df = sample.select(F.struct("draw", "targets").alias("labelled as"), *fields)
    features_col = _map_features(
        flat_df, metadata, SparseRows.to_arrow, features.FEATURE_SCHEMA
    )
    features_df = materialize(
        flat_df.select("`labelled as`.*", F.inline(F.array(features_col)))
    )
    rows, targets = features.collect_sample(features_df, limits)
    return replace(train(rows, targets.ravel(), config), metadata=tuple(metadata))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``).

    Null or empty text is scored on structural and metadata features alone. The model is broadcast
    and has a fixed size of about 10 MB.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(rows: SparseRows) -> Columns:
        scores = sigmoid(broadcast_model.value.forward(rows)[0])
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    schema = "score double, predicted int"
    return with_struct_fields(
        docs, _map_features(docs, model.metadata, predict, schema)
    )
