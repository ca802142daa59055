"""Predict an employee's monthly attainment from their other months.

The prediction is the monthly average plus a learned linear combination of three kinds of feature.
Each averages the employee's deviations from the monthly averages: over the whole year, over nearby
months, or over months at the same position in other quarters. Features are leave-one-out: they
exclude the month being predicted.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.models.moments import ridge_fit, weighted_sum
from bonusbook.models.profiles import MONTH_NUMBERS

QUARTER = 3

# Without training data, an employee is predicted to stay at their yearly level.
_PRIOR_WEIGHTS = {"level": 1.0, "nearby": 0.0, "rhythm": 0.0, "closing_rhythm": 0.0}
# Weight of each month offset in the ``nearby`` feature.
_NEARBY_MONTH_WEIGHTS = {-2: 0.5, -1: 1.0, 1: 1.0, 2: 0.5}
_QUARTERLY_OFFSET_WEIGHTS = dict.fromkeys((-9, -6, -3, 3, 6, 9), 1.0)
# Pseudo-count, in months, that shrinks each mean towards the level and the level towards zero.
_SHRINKAGE = 0.5


def _monthly_averages(profiles: DataFrame) -> tuple[float, ...]:
    """Return mean attainment per month, imputing gaps from the same position in other quarters."""
    averages = profiles.selectExpr(
        *(f"avg(attainment[{n - 1}])" for n in MONTH_NUMBERS)
    ).first()

    def estimate_average(index: int) -> float:
        for candidates in (
            [averages[index]],
            averages[index % QUARTER :: QUARTER],
            averages,
        ):
            if observed := [average for average in candidates if average is not None]:
                return fmean(observed)
        return 1.0

    return tuple(map(estimate_average, range(len(averages))))


def _with_deviations(profiles: DataFrame, averages: tuple[float, ...]) -> DataFrame:
    deviation_exprs = [
        f"get(attainment, {index}) - {average!r}D"
        for index, average in enumerate(averages)
    ]
    return profiles.selectExpr(
        "*",
        f"array({', '.join(deviation_exprs)}) AS deviations",
        " + ".join(f"nvl({expr}, 0)" for expr in deviation_exprs) + " AS deviation_sum",
        " + ".join(f"nvl2({expr}, 1, 0)" for expr in deviation_exprs)
        + " AS months_seen",
    )


def _weighted_deviation_from_level(weights: dict[int, float]) -> Column:
    """Return the weighted mean deviation from the yearly level at the given month offsets."""
    expr_weights = {
        f"get(deviations, month_no - 1 + {offset})": w for offset, w in weights.items()
    }
    weighted_total = " + ".join(
        f"nvl({weight}D * ({expr} - level), 0)" for expr, weight in expr_weights.items()
    )
    observed_weight = " + ".join(
        f"nvl2({expr}, {weight}D, 0)" for expr, weight in expr_weights.items()
    )
    return F.expr(f"({weighted_total}) / ({observed_weight} + {_SHRINKAGE}D)")


def _with_features(months: DataFrame) -> DataFrame:
    current_deviation = F.get("deviations", F.col("month_no") - 1)
    n_other_months = F.col("months_seen") - current_deviation.isNotNull().cast("int")
    level = (F.col("deviation_sum") - F.zeroifnull(current_deviation)) / (
        n_other_months + _SHRINKAGE
    )
    is_quarter_end = F.col("month_no") % QUARTER == 0
    return (
        months.withColumn("level", F.zeroifnull(level))
        .withColumn("nearby", _weighted_deviation_from_level(_NEARBY_MONTH_WEIGHTS))
        .withColumn("rhythm", _weighted_deviation_from_level(_QUARTERLY_OFFSET_WEIGHTS))
        .withColumn(
            "closing_rhythm", F.when(is_quarter_end, F.col("rhythm")).otherwise(0.0)
        )
    )


@dataclass(frozen=True)
class AttainmentModel:
    """A model fitted on yearly profiles with an ``attainment`` array.

    Attributes:
        averages: the mean attainment of each month.
        weights: the coefficient of each feature.
        error: the root mean squared error on the training data.
    """

    averages: tuple[float, ...]
    weights: dict[str, float]
    error: float

    @classmethod
    def for_gaps(cls, profiles: DataFrame) -> AttainmentModel:
        """Fit an imputation model by predicting each observed month from all other months."""
        averages = _monthly_averages(profiles)
        months = _with_deviations(profiles, averages).select(
            "*", F.posexplode("deviations").alias("index", "label")
        )
        return cls._fit(averages, months.withColumn("month_no", F.col("index") + 1))

    @classmethod
    def for_coming_month(cls, profiles: DataFrame, month_no: int) -> AttainmentModel:
        """Fit a forecasting model by predicting the month one quarter earlier from its history."""
        averages = _monthly_averages(profiles)
        label_month = month_no - QUARTER
        training_profiles = profiles.select(
            F.lit(label_month).alias("month_no"),
            (F.element_at("attainment", label_month) - averages[label_month - 1]).alias(
                "label"
            ),
            F.slice("attainment", 1, label_month - 1).alias("attainment"),
        )
        return cls._fit(averages, _with_deviations(training_profiles, averages))

    @classmethod
    def _fit(cls, averages: tuple[float, ...], months: DataFrame) -> AttainmentModel:
        examples = _with_features(months.filter(F.col("label").isNotNull()))
        return cls(averages, *ridge_fit(examples, _PRIOR_WEIGHTS, "label"))

    def histories(self, profiles: DataFrame) -> DataFrame:
        """Replace ``attainment`` with the history columns required by :meth:`predict`."""
        return _with_deviations(profiles, self.averages).drop("attainment")

    def predict(self, months: DataFrame) -> DataFrame:
        """Add ``expected_attainment`` to rows with ``month_no`` and history columns.

        Predictions are never null or negative. Rows without history get the monthly average, and
        rows without a valid month fall back to a whole-year estimate.
        """
        monthly_average = F.get(F.lit(list(self.averages)), F.col("month_no") - 1)
        expected = F.coalesce(
            monthly_average, F.lit(fmean(self.averages))
        ) + weighted_sum(self.weights)
        return _with_features(months).select(
            *months.columns,
            F.greatest(expected, F.lit(0.0)).alias("expected_attainment"),
        )


def log_residual(actual: Column) -> Column:
    """Return the log ratio of ``actual`` to ``expected_attainment``, smoothed to handle zeros."""
    smoothing = 0.02
    return F.log((actual + smoothing) / (F.col("expected_attainment") + smoothing))
