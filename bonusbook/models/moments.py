"""Fit small linear models from a Gram matrix computed in a single pass over the data."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps column names to weights.
Weights = dict[str, float]


def gram_matrix(df: DataFrame, columns: Sequence[str]) -> tuple[int, np.ndarray]:
    """Return the row count and the Gram matrix (sums of pairwise products) of ``columns``."""
    upper_indices = np.triu_indices(len(columns))
    product_exprs = [
        f"sum({columns[i]} * {columns[j]})" for i, j in zip(*upper_indices, strict=True)
    ]
    count, *sums = df.selectExpr("count(*)", *product_exprs).first()
    matrix = np.zeros((len(columns), len(columns)))
    matrix[upper_indices] = matrix.T[upper_indices] = sums if count else 0.0
    return count, matrix


def ridge_fit(
    df: DataFrame, prior: Weights, label_column: str
) -> tuple[Weights, float]:
    """Fit a ridge regression on the columns in ``prior`` and return its weights and RMSE.

    Weights are regularized towards the prior, which only matters when there are few rows.
    """
    count, sums = gram_matrix(df, [*prior, label_column])
    xtx = sums[:-1, :-1]
    xty = sums[:-1, -1]
    yty = sums[-1, -1]
    weights = np.linalg.solve(xtx + np.eye(len(prior)), xty + list(prior.values()))
    squared_error = yty - 2 * weights @ xty + weights @ xtx @ weights
    rmse = float(np.sqrt(max(squared_error, 0.0) / max(count, 1)))
    return dict(zip(prior, weights.tolist(), strict=True)), rmse


def weighted_sum(weights: Weights) -> Column:
    """Return the weighted sum of the named columns."""
    return F.expr(
        " + ".join(f"{float(weight)!r}D * {name}" for name, weight in weights.items())
    )


def logistic(score: Column) -> Column:
    """Convert a log-odds score to a probability."""
    return 1 / (1 + F.exp(-score))
