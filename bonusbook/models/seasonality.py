"""Seasonal factors for the model: sales = target x employee effect x monthly factor.

Given the factors, each employee effect follows from that employee's annual data, so only twelve
parameters need estimating. Newton's method solves for the log factors with one aggregation per
iteration. Unlike alternating between effects and factors, it converges quickly even when some
months share only a few employees with the rest.
"""

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.money import total
from bonusbook.functions.months import month_name
from bonusbook.models.moments import gram_matrix
from bonusbook.models.profiles import is_usable, yearly_profiles
from bonusbook.plans.staging import staged
from bonusbook.rules import MONTHS

# Convergence is quadratic near the solution, so the final error is far below the last step size.
CONVERGENCE_TOLERANCE = 1e-5
MOST_STEPS = 60

_log = logging.getLogger(__name__)


def _month_overlap_matrix(profiles: DataFrame, factors: np.ndarray) -> np.ndarray:
    """For each pair of months, sum annual sales times both months' shares over all employees.

    A share is the fraction of an employee's annual sales that the factors assign to a month.
    Shares sum to 1, so each row of the matrix sums to that month's fitted sales.
    """
    weights = F.zip_with(
        "target",
        F.lit(factors.tolist()),
        lambda target, factor: F.zeroifnull(target) * factor,
    )
    annual_weight = F.aggregate("weights", F.lit(0.0), lambda acc, weight: acc + weight)
    shares = (
        profiles.filter(F.col("annual_sales") > 0)
        .withColumn("weights", weights)
        .withColumn("scale", F.sqrt("annual_sales") / annual_weight)
        .selectExpr(
            *(f"weights[{idx}] * scale AS {month}" for idx, month in enumerate(MONTHS))
        )
    )
    return gram_matrix(shares, MONTHS)[1]


def _newton_step(overlaps: np.ndarray, actual: np.ndarray) -> np.ndarray:
    """Return the log-factor update that fits every month's sales to first order."""
    off_diagonal = overlaps - np.diag(overlaps.diagonal())
    jacobian = np.diag(off_diagonal.sum(axis=1)) - off_diagonal
    # Scale each equation by its month's sales so that a very large month does not dominate.
    fitted = overlaps.sum(axis=1)
    scale = np.maximum(actual, fitted)
    return np.linalg.lstsq(
        jacobian / scale[:, None], (actual - fitted) / scale, rcond=1e-13
    )[0]


def _has_unique_solution(profiles: DataFrame, has_sales: np.ndarray) -> bool:
    """Check whether the months with sales form a strongly connected graph.

    Each employee adds an edge from every month with positive sales to every month with a positive
    target. Without strong connectivity, the factors are underdetermined or diverge.
    """
    edges = (
        profiles.select(F.posexplode("sales").alias("source", "amount"), "target")
        .filter(F.col("amount") > 0)
        .select("source", F.posexplode("target").alias("sink", "quota"))
        .filter(F.col("quota") > 0)
    )
    adjacency = np.eye(len(MONTHS), dtype=bool)
    for source, sink in edges.select("source", "sink").distinct().collect():
        adjacency[source, sink] = True
    return bool(
        np.linalg.matrix_power(
            adjacency[np.ix_(has_sales, has_sales)], len(MONTHS)
        ).all()
    )


def _fit(profiles: DataFrame, actual: np.ndarray) -> np.ndarray:
    """Fit factors that sum to 1 and make each month's fitted sales match ``actual``."""
    has_sales = actual > 0
    factors = has_sales / has_sales.sum()
    for _ in range(MOST_STEPS):
        step = _newton_step(
            _month_overlap_matrix(profiles, factors)[np.ix_(has_sales, has_sales)],
            actual[has_sales],
        )
        step_size = np.ptp(step)
        # This damping guarantees that every step improves the fit (Sun and Tran-Dinh, 2019).
        factors[has_sales] *= np.exp(
            step * (np.log1p(step_size) / step_size if step_size else 1)
        )
        factors /= factors.sum()
        if step_size < CONVERGENCE_TOLERANCE:
            return factors
    if _has_unique_solution(profiles, has_sales):
        raise RuntimeError(
            f"The seasonal factors did not settle in {MOST_STEPS} steps."
        )
    _log.warning(
        "The sales allow no single exact fit, so the seasonal factors only come close."
    )
    return factors


def seasonal_factors(employee_months: DataFrame) -> DataFrame:
    """Return the employee count, totals and seasonal ``factor`` for each month with usable data.

    ``employee_months`` holds the first sale and target per employee and month. The factors average
    1. Raises ``RuntimeError`` if a unique solution exists but the fit does not converge.
    """
    profiles = yearly_profiles(
        employee_months.filter(is_usable()),
        F.sum(F.col("sales").cast("double")).alias("annual_sales"),
        sales=F.col("sales"),
        target=F.col("target"),
    )
    exploded = profiles.select(
        F.posexplode(F.arrays_zip("sales", "target")).alias("slot", "month")
    )
    totals = staged(
        exploded.filter(F.col("month.sales").isNotNull())
        .groupBy((F.col("slot") + 1).alias("month_no"))
        .agg(
            F.count("*").alias("n_employees"),
            total("month.sales").alias("total_sales"),
            total("month.target").alias("total_target"),
        )
    )
    sales_by_month = dict(totals.select("month_no", "total_sales").collect())
    actual = np.array(
        [float(sales_by_month.get(idx + 1, 0)) for idx in range(len(MONTHS))]
    )
    factors = (
        _fit(profiles, actual) * len(sales_by_month)
        if actual.any()
        else np.ones(len(MONTHS))
    )
    return totals.orderBy("month_no").select(
        month_name().alias("month"),
        "n_employees",
        "total_sales",
        "total_target",
        F.element_at(F.lit(factors.tolist()), F.col("month_no")).alias("factor"),
    )
