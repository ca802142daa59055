"""Find sales that are unpaid only because of a malformed join key (employee id or month)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.conditions import all_not_null
from bonusbook.functions.months import month_name
from bonusbook.operators.cleaning import clean_sales, first_sales_and_targets, first_row
from bonusbook.operators.pricing import with_bonus
from bonusbook.rules import MONTHS, Rules
from bonusbook.sources.datasets import EMPLOYEE_MONTH, SALES
from bonusbook.sources.inputs import Inputs

# The tables cover a single year, so the suffix in a month such as Mar-25 must match it.
PLAN_YEAR = 2025

_FULL_MONTH_NAMES = (
    *("January", "February", "March", "April", "May", "June"),
    *("July", "August", "September", "October", "November", "December"),
)
# Lowercase Latin letters mapped to their accented forms and Cyrillic and Greek homoglyphs.
_HOMOGLYPHS = {
    "a": "àáâäаα",
    "c": "çс",
    "e": "èéêëеε",
    "m": "мμ",
    "o": "òóôöоο",
    "p": "рρ",
    "u": "ùúûü",
    "y": "у",
}


def _normalize_text(column: str) -> Column:
    """Trim and lowercase a string column, mapping accented letters and homoglyphs to ASCII."""
    replacements = "".join(
        letter * len(variants) for letter, variants in _HOMOGLYPHS.items()
    )
    return F.translate(
        F.lower(F.trim(column)), "".join(_HOMOGLYPHS.values()), replacements
    )


def _normalize_emp_id() -> Column:
    """Normalize ``emp_id`` to uppercase, adding the ``E`` prefix to digit-only ids."""
    return F.upper(F.regexp_replace(_normalize_text("emp_id"), r"\A(?=[0-9]+\z)", "e"))


def _normalize_month(plan_year: int) -> Column:
    """Normalize a month such as ``JAN``, ``Sept.``, ``Mar-25`` or ``09``; null if no full match."""
    suffix_pattern = rf"\.?(?:[-/ ](?:{plan_year}|{plan_year % 100:02d}))?\z"
    month_aliases = {"sept": "Sep"}
    for number, (name, full_name) in enumerate(
        zip(MONTHS, _FULL_MONTH_NAMES, strict=True), start=1
    ):
        aliases = (name.lower(), full_name.lower(), f"{number}", f"{number:02d}")
        month_aliases |= dict.fromkeys(aliases, name)
    month_lookup = F.map_from_arrays(
        F.lit(list(month_aliases)), F.lit(list(month_aliases.values()))
    )
    return F.try_element_at(
        month_lookup, F.regexp_replace(_normalize_text("month"), suffix_pattern, "")
    )


def _filter_malformed_keys(df: DataFrame) -> DataFrame:
    is_malformed_id = ~F.col("emp_id").rlike(r"\AE[0-9]+\z") & (
        F.col("emp_id") != _normalize_emp_id()
    )
    return df.filter(is_malformed_id | ~F.col("month").isin(*MONTHS))


def key_repairs(inputs: Inputs, rules: Rules, plan_year: int = PLAN_YEAR) -> DataFrame:
    """Return unpaid sales that become payable once their keys are normalized, with the bonus owed.

    A repair is only proposed for a month that has a target, no sale under the canonical key and
    no payout under any variant, so applying all repairs never pays a month twice. Only the first
    sale and the first target are used.
    """
    normalized_keys = {
        "meant_emp_id": _normalize_emp_id(),
        "meant_month": _normalize_month(plan_year),
    }
    malformed_targets = (
        _filter_malformed_keys(inputs.targets).groupBy(*EMPLOYEE_MONTH).count()
    )
    unpaid_months = (
        clean_sales(_filter_malformed_keys(inputs.sales))
        .join(malformed_targets, list(EMPLOYEE_MONTH), "left")
        .withColumns(normalized_keys)
        .groupBy(*normalized_keys)
        .agg(
            *first_row(SALES.row_id, *SALES.columns),
            F.count("count").alias("paid_spellings"),
        )
        .filter(F.col("paid_spellings") == 0)
    )
    unmatched_targets = (
        first_sales_and_targets(inputs.sales, inputs.targets)
        .filter(~all_not_null("sale_id"))
        .select(
            F.col("emp_id").alias("meant_emp_id"),
            month_name().alias("meant_month"),
            "target",
        )
    )
    return with_bonus(
        unpaid_months.join(unmatched_targets, list(normalized_keys)), rules
    ).select(
        SALES.row_id,
        *EMPLOYEE_MONTH,
        *normalized_keys,
        "sales",
        "target",
        F.col("payout").alias("owed"),
    )
