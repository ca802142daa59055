"""Predicates for nullable columns."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def is_null_or_not_in(column: str, valid_values: Sequence[str]) -> Column:
    """Return true where the value is null or not in ``valid_values``."""
    return F.col(column).isNull() | ~F.col(column).isin(*valid_values)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))
