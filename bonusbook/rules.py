"""Bonus plan rules: valid values, rates and alert thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass, field, fields
from decimal import Decimal
from typing import Any, NamedTuple

# Valid regions, roles and month names. Matching is exact and case-sensitive.
REGIONS = ("North", "South", "East", "West")
ROLES = ("SDR", "AE", "Manager")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
# Monthly target range per role, in dollars: inclusive lower bound, exclusive upper bound.
TARGET_RANGES = ("SDR:20000:35000", "AE:40000:70000", "Manager:80000:120000")

_ALLOWED_PEER_COLUMNS = ("region", "role", "month")


class TargetRange(NamedTuple):
    """A role's monthly target range ``[low, high)`` for test data, in dollars."""

    role: str
    low: int
    high: int

    @classmethod
    def of(cls, given: str | Sequence) -> "TargetRange":
        """Parse a range from a three-item sequence or a ``ROLE:LOW:HIGH`` string."""
        parts = given.rsplit(":", 2) if isinstance(given, str) else given
        if len(parts) != 3 or not 0 < int(parts[1]) < int(parts[2]):
            raise ValueError(
                f"expected ROLE:LOW:HIGH with 0 < LOW < HIGH, got {given!r}"
            )
        return cls(parts[0], int(parts[1]), int(parts[2]))


def _decimal_field(default: str, description: str) -> Decimal:
    return field(default=Decimal(default), metadata={"meaning": description})


def _tuple_field(default: tuple[str, ...], description: str) -> Any:
    return field(default=default, metadata={"meaning": description})


def _parse_decimal(name: str, given: object) -> Decimal:
    value = Decimal(str(given))
    if not value.is_finite() or value < 0:
        raise ValueError(f"{name} must be zero or more, got {value}")
    if name.endswith("_pct") and (value >= 1000 or value != round(value, 1)):
        raise ValueError(f"{name} must be below 1000 in steps of 0.1, got {value}")
    return value


def _parse_values(name: str, given: Sequence) -> tuple:
    if isinstance(given, str) or not given:
        raise ValueError(f"{name} must be a list of one value or more, got {given!r}")
    return tuple(
        dict.fromkeys(map(TargetRange.of, given) if name == "target_ranges" else given)
    )


@dataclass(frozen=True)
class Rules:
    """Business rules for a run. Numbers and numeric strings are converted to decimals."""

    above_pct: Decimal = _decimal_field(
        "10", "percent of the whole amount paid when it exceeds the target"
    )
    base_pct: Decimal = _decimal_field("5", "percent paid otherwise")
    expected_pct: Decimal = _decimal_field(
        "5", "percent of the target that is expected to be paid"
    )
    zscore_limit: Decimal = _decimal_field(
        "2.5", "standard deviations beyond which a payout is an outlier"
    )
    spike_limit: Decimal = _decimal_field(
        "1.5", "relative rise beyond which a payout is a spike"
    )
    regions: Sequence[str] = _tuple_field(REGIONS, "the valid regions")
    roles: Sequence[str] = _tuple_field(ROLES, "the valid roles")
    peer_columns: Sequence[str] = _tuple_field(
        ("role",), "what the payouts scored together share"
    )
    target_ranges: Sequence[TargetRange] = _tuple_field(
        TARGET_RANGES, "ROLE:LOW:HIGH for test data"
    )

    def __post_init__(self) -> None:
        for rule in fields(self):
            parse = _parse_decimal if rule.type is Decimal else _parse_values
            object.__setattr__(
                self, rule.name, parse(rule.name, getattr(self, rule.name))
            )
        if not set(self.peer_columns) <= set(_ALLOWED_PEER_COLUMNS):
            raise ValueError(
                f"peer_columns must be among {_ALLOWED_PEER_COLUMNS}: {self.peer_columns}"
            )


DEFAULT_RULES = Rules()
