"""Conversions between month names and month numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bonusbook.rules import MONTHS


def month_names() -> Column:
    """Return the twelve month names as an array literal."""
    return F.lit(list(MONTHS))


def month_number(column: str = "month") -> Column:
    """Map Jan-Dec to 1-12 and any other value to null."""
    return F.nullif(
        F.array_position(month_names(), F.col(column)).cast("int"), F.lit(0)
    )


def month_name(column: str = "month_no") -> Column:
    """Map a month number (1-12) to its name."""
    return F.element_at(month_names(), F.col(column))
