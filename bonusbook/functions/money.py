"""Exact decimal arithmetic that keeps totals independent of partitioning."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(4,1)"
CENT = Decimal("0.01")

# ``F.bround`` rounds half to even; ``F.round`` rounds half away from zero.
RoundingFn = Callable[[Column, int], Column]


def money_lit(amount: Decimal | int | None) -> Column:
    """Create a ``MONEY_TYPE`` literal, which may be null."""
    return F.lit(amount).cast(MONEY_TYPE)


def pct_to_fraction(pct: Decimal) -> Column:
    """Convert a percentage to an exact fractional literal."""
    return F.lit(pct * CENT)


def round_to_cents(amount: Column, rounding: RoundingFn = F.bround) -> Column:
    """Round an exact amount to cents."""
    return rounding(amount, 2).cast(MONEY_TYPE)


def to_cents(amount: Column | str) -> Column:
    """Convert a decimal amount to integer cents."""
    return ((F.col(amount) if isinstance(amount, str) else amount) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * CENT).cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none.

    The sum uses integer cents because Spark would widen a decimal sum beyond 64 bits, making
    aggregation slower and shuffles larger.
    """
    return from_cents(F.sum(to_cents(amount)))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.zeroifnull(sum_money(amount))


def safe_divide(
    numerator: Column, denominator: Column, scale: int, rounding: RoundingFn = F.bround
) -> Column:
    """Divide amounts or counts, rounding to ``scale`` places. Division by zero returns null."""
    # Spark divides these types at scale 20, but reduces the scale to as low as 6 for wider ones.
    return rounding(
        F.try_divide(numerator.cast(MONEY_TYPE), denominator.cast(MONEY_TYPE)), scale
    )


def percent(part: Column, whole: Column, rounding: RoundingFn = F.bround) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded to one decimal place."""
    return (safe_divide(part, whole, 3, rounding) * 100).cast("double")


def ceil_divide(numerator: Column, denominator: Column) -> Column:
    """Apply ceiling division to two amounts with cent precision, without intermediate rounding.

    The numerator must be non-negative and the denominator must be positive.
    """
    return F.call_function("div", numerator + denominator - CENT, denominator)
