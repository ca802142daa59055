"""Four anomaly detectors and their combined feed of flags.

Flags contain ``FLAG_COLUMNS`` and their source row ids. ``history`` is the ledger as returned by
:func:`payout_history`.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.conditions import all_not_null
from bonusbook.functions.formats import dollars, format_fixed, format_setting
from bonusbook.functions.money import money_lit, total
from bonusbook.operators import ledger, scores
from bonusbook.operators.ledger import ENTRY_ID
from bonusbook.operators.pairing import join_employees
from bonusbook.operators.validation import is_negative_sale
from bonusbook.plans.combine import explode_matches, union_all
from bonusbook.plans.staging import materialize_partitions
from bonusbook.rules import Rules
from bonusbook.sources.datasets import EMPLOYEE_COLUMNS
from bonusbook.sources.inputs import Inputs


@dataclass(frozen=True)
class AnomalyType:
    """An anomaly type's code, severity, display label and summary column name."""

    code: str
    severity: str
    label: str
    count_name: str


PAYOUT_OUTLIER = AnomalyType(
    "PAYOUT_OUTLIER", "HIGH", "Payout Outlier", "payout_outliers"
)
MOM_SPIKE = AnomalyType("MOM_SPIKE", "MEDIUM", "MoM Spike", "mom_spikes")
MISSING_VALUE = AnomalyType("MISSING_VALUE", "LOW", "Missing Value", "missing_values")
NEGATIVE_SALE = AnomalyType("NEGATIVE_SALE", "HIGH", "Negative Sale", "negative_sales")
ANOMALY_TYPES = (PAYOUT_OUTLIER, MOM_SPIKE, MISSING_VALUE, NEGATIVE_SALE)

SEVERITIES = ("HIGH", "MEDIUM", "LOW")
ANY_SEVERITY = "ALL"

FLAGGED_VALUES = (*EMPLOYEE_COLUMNS, "month", "sales", "target", "payout")
FLAG_COLUMNS = (*FLAGGED_VALUES, "anomaly_type", "anomaly_detail", "severity")


class _Detector(NamedTuple):
    kind: AnomalyType
    condition: Column
    detail: Column


def _concat_text(*parts: Column | str) -> Column:
    return F.concat(*map(F.lit, parts))


def _outlier_detector(rules: Rules) -> _Detector:
    zscore = format_fixed(F.bround(F.col("zscore").cast("decimal(18,3)"), 2), 2)
    detail = _concat_text(
        "Z-score = ", zscore, f" (threshold ±{format_setting(rules.zscore_limit)})"
    )
    return _Detector(PAYOUT_OUTLIER, scores.is_outlier(rules), detail)


def _spike_detector(rules: Rules) -> _Detector:
    increase_pct = format_fixed(scores.payout_change() * 100, 1)
    threshold_pct = format_setting(rules.spike_limit * 100)
    detail = _concat_text(
        "Month-over-Month jump = +", increase_pct, f"% (threshold +{threshold_pct}%)"
    )
    return _Detector(MOM_SPIKE, scores.is_spike(rules), detail)


def _missing_amount_detector() -> _Detector:
    return _Detector(
        MISSING_VALUE, F.col("sales").isNull(), F.lit("Sales value is NULL/missing")
    )


def _negative_amount_detector() -> _Detector:
    detail = _concat_text("Invalid sales = ", dollars(F.col("sales"), F.bround))
    return _Detector(NEGATIVE_SALE, is_negative_sale(), detail)


def _apply_detectors(df: DataFrame, *detectors: _Detector) -> DataFrame:
    """Run the detectors in a single pass over the rows."""
    conditions = {detector.kind.code: detector.condition for detector in detectors}
    code = F.col("anomaly_type")
    detail = F.coalesce(
        *(F.when(code == detector.kind.code, detector.detail) for detector in detectors)
    )
    severity = F.coalesce(
        *(F.when(code == kind.code, kind.severity) for kind, _, _ in detectors)
    )
    flags = explode_matches(df, conditions, "anomaly_type")
    annotated_flags = flags.withColumns(
        {"anomaly_detail": detail, "severity": severity}
    )
    return annotated_flags.select(*ENTRY_ID, *FLAG_COLUMNS)


def payout_history(inputs: Inputs, rules: Rules) -> DataFrame:
    """Select the ledger columns the detectors need and add ``prev_payout``."""
    entries = ledger.entries(inputs, rules).select(*ENTRY_ID, *FLAGGED_VALUES)
    return scores.with_previous_payout(entries, inputs)


def payout_outliers(entries: DataFrame, rules: Rules) -> DataFrame:
    """Flag payouts that are z-score outliers in their peer group. ``entries`` should be staged."""
    return _apply_detectors(
        scores.with_zscore(entries, rules), _outlier_detector(rules)
    )


def mom_spikes(history: DataFrame, rules: Rules) -> DataFrame:
    """Flag payout spikes relative to the employee's previous paid month."""
    return _apply_detectors(history, _spike_detector(rules))


def flag_invalid_amounts(inputs: Inputs) -> DataFrame:
    """Flag every raw sale with a null or negative amount, including duplicates."""
    sales = join_employees(inputs.sales, inputs, [inputs.sales_load])
    unpaid_defaults = {
        "target_id": F.lit(None).cast("bigint"),
        "target": money_lit(None),
        "payout": money_lit(0),
    }
    return _apply_detectors(
        sales.withColumns(unpaid_defaults),
        _missing_amount_detector(),
        _negative_amount_detector(),
    )


def all_flags(history: DataFrame, inputs: Inputs, rules: Rules) -> DataFrame:
    """Union the flags of all four detectors without deduplicating. ``history`` should be staged."""
    payout_flags = _apply_detectors(
        scores.with_zscore(history, rules),
        _outlier_detector(rules),
        _spike_detector(rules),
    )
    return payout_flags.unionByName(flag_invalid_amounts(inputs))


def build_anomaly_feed(flags: DataFrame) -> DataFrame:
    """Order the flags by type for display, staging one partition per type instead of sorting."""
    codes = F.lit([kind.code for kind in ANOMALY_TYPES])
    type_index = F.array_position(codes, F.col("anomaly_type")) - 1
    return union_all(
        materialize_partitions(
            flags.select(*FLAG_COLUMNS), type_index, len(ANOMALY_TYPES)
        )
    )


def filter_by_severity(flags: DataFrame, severity: str) -> DataFrame:
    """Return the flags with the given severity, or all flags for ``ALL``."""
    if severity not in (*SEVERITIES, ANY_SEVERITY):
        raise ValueError(
            f"severity must be one of {SEVERITIES} or {ANY_SEVERITY}: {severity!r}"
        )
    return (
        flags
        if severity == ANY_SEVERITY
        else flags.filter(F.col("severity") == severity)
    )


def _count_by_severity(severity: str) -> Column:
    return F.count_if(F.col("severity") == severity)


def summary(flags: DataFrame) -> DataFrame:
    """Count flags overall, by type and by severity (in the ``severity_breakdown`` struct)."""
    type_counts = (
        F.count_if(F.col("anomaly_type") == kind.code).alias(kind.count_name)
        for kind in ANOMALY_TYPES
    )
    severity_counts = F.struct(
        *(_count_by_severity(severity).alias(severity) for severity in SEVERITIES)
    )
    return flags.agg(
        F.count("*").alias("total_anomalies"),
        *type_counts,
        severity_counts.alias("severity_breakdown"),
    )


def flat_summary(nested_summary: DataFrame) -> DataFrame:
    """Flatten the :func:`summary` severity breakdown into one column per severity."""
    counts = {
        f"{name.lower()}_count": F.col("severity_breakdown")[name]
        for name in SEVERITIES
    }
    return nested_summary.withColumns(counts).drop("severity_breakdown")


def watchlist(flags: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per flagged employee id, with flag counts and annual payout and variance."""
    worst_severity = F.coalesce(
        *(F.when(_count_by_severity(severity) > 0, severity) for severity in SEVERITIES)
    )
    flagged_employees = (
        flags.filter(all_not_null("emp_id"))
        .groupBy("emp_id")
        .agg(
            worst_severity.alias("worst_severity"),
            *(
                _count_by_severity(severity).alias(f"{severity.lower()}_count")
                for severity in SEVERITIES
            ),
            F.count_distinct("month").alias("flagged_months"),
        )
    )
    annual_totals = entries.groupBy("emp_id").agg(
        total("payout").alias("total_payout"), total("variance").alias("total_variance")
    )
    return flagged_employees.join(annual_totals, "emp_id", "left").fillna(
        0, ["total_payout", "total_variance"]
    )
