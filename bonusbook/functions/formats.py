"""Human-readable formatting for decimal values."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from bonusbook.functions.money import RoundingFn

# Placeholders for null strings and null amounts, respectively.
EN_DASH = "–"
EM_DASH = "—"


def _currency_prefix(amount: Column) -> Column:
    return F.when(amount < 0, "$-").otherwise("$")


def dollars(amount: Column, rounding: RoundingFn = F.round) -> Column:
    """Format as whole dollars with thousands separators, such as ``$1,235`` or ``$-40``."""
    return F.concat(
        _currency_prefix(amount), F.format_number(rounding(F.abs(amount), 0), 0)
    )


def compact_dollars(amount: Column) -> Column:
    """Format millions as ``$1.2M``, thousands as ``$1.2K`` and smaller amounts as whole dollars."""
    abs_amount = F.abs(amount)

    def format_scaled(unit: int, suffix: str) -> Column:
        digits = F.round(abs_amount / unit, 1).cast("string")
        return F.concat(_currency_prefix(amount), digits, F.lit(suffix))

    return (
        F.when(abs_amount >= 1_000_000, format_scaled(1_000_000, "M"))
        .when(abs_amount >= 1_000, format_scaled(1_000, "K"))
        .otherwise(dollars(amount))
    )


def with_plus_sign(value: Column, text: Column) -> Column:
    """Prefix ``text`` with a plus sign unless ``value`` is negative."""
    return F.concat(F.when(value < 0, "").otherwise("+"), text)


def format_fixed(value: Column, scale: int) -> Column:
    """Format a number with exactly ``scale`` decimal places and no thousands separators."""
    return value.cast(f"decimal(38,{scale})").cast("string")


def format_trimmed(value: Column, scale: int) -> Column:
    """Format a number to ``scale`` decimal places (at least 1) and strip trailing zeros."""
    return F.regexp_replace(format_fixed(value, scale), r"\.?0+$", "")


def with_percent_sign(text: Column) -> Column:
    """Append ``%`` to ``text``, preserving nulls."""
    return F.concat(text, F.lit("%"))


def dash_if_null(text: Column | str, dash: str = EN_DASH) -> Column:
    """Replace nulls in ``text`` with a dash."""
    return F.coalesce(text, F.lit(dash))


def format_setting(setting: Decimal) -> str:
    """Format a setting for messages, without an exponent or trailing zeros."""
    return format(setting.normalize(), "f")
