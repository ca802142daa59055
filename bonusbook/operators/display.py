"""Format report sections as display strings for export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.formats import (
    EM_DASH,
    compact_dollars,
    dollars,
    format_fixed,
    dash_if_null,
    with_plus_sign,
    format_trimmed,
    with_percent_sign,
)
from bonusbook.operators.anomalies import ANOMALY_TYPES
from bonusbook.rules import MONTHS
from bonusbook.sources.datasets import EMPLOYEE_COLUMNS


def _format_percent(name: str) -> Column:
    return with_percent_sign(format_trimmed(F.col(name), 1))


def employee_table(by_employee: DataFrame) -> DataFrame:
    """Format each employee's annual totals in whole dollars."""
    amount_cols = ("total_sales", "total_target", "total_payout")
    months_hit = F.concat(
        F.col("months_above").cast("string"), F.lit(f"/{len(MONTHS)}")
    )
    return by_employee.select(
        *EMPLOYEE_COLUMNS,
        *(dollars(F.col(name)).alias(name) for name in amount_cols),
        _format_percent("avg_bonus_pct").alias("bonus_pct"),
        months_hit.alias("months_hit"),
    )


def role_cards(by_role: DataFrame) -> DataFrame:
    """Format the per-role cards: headcount, abbreviated bonus cost and mean rate."""
    return by_role.withColumns(
        {
            "total_payout": compact_dollars(F.col("total_payout")),
            "avg_bonus_pct": _format_percent("avg_bonus_pct"),
        }
    )


def reconciliation_table(by_employee: DataFrame) -> DataFrame:
    """Format the per-employee reconciliation with signed variances."""
    variance = F.col("total_variance")
    variance_pct = with_plus_sign(
        F.col("variance_pct"), _format_percent("variance_pct")
    )
    return by_employee.select(
        *EMPLOYEE_COLUMNS,
        dollars(F.col("total_actual_payout")).alias("actual_payout"),
        dollars(F.col("total_expected_payout")).alias("expected_payout"),
        with_plus_sign(variance, dollars(variance)).alias("variance"),
        dash_if_null(variance_pct).alias("variance_pct"),
        "status",
    )


def anomaly_table(anomalies: DataFrame) -> DataFrame:
    """Format anomalies with readable labels and dashes for missing values."""
    code = F.col("anomaly_type")
    label = F.coalesce(
        *(F.when(code == kind.code, kind.label) for kind in ANOMALY_TYPES), code
    )
    return anomalies.select(
        "severity",
        label.alias("type_label"),
        *(dash_if_null(name).alias(name) for name in ("emp_id", "name")),
        *(
            dash_if_null(F.nullif(name, F.lit(""))).alias(name)
            for name in ("region", "role")
        ),
        dash_if_null("month").alias("month"),
        *(
            dash_if_null(dollars(F.col(name)), EM_DASH).alias(name)
            for name in ("sales", "payout")
        ),
        "anomaly_detail",
    )


def dashboard_cards(metrics: DataFrame) -> DataFrame:
    """Format the dashboard cards from a single row combining all four report summaries."""

    def format_compact(name: str) -> Column:
        return compact_dollars(F.col(name)).alias(name)

    def format_fixed_percent(name: str) -> Column:
        return with_percent_sign(format_fixed(F.col(name), 1)).alias(name)

    variance = F.col("grand_variance")
    return metrics.select(
        format_compact("grand_total_payout"),
        format_fixed_percent("avg_bonus_pct"),
        format_fixed_percent("pct_above_target"),
        "total_employees",
        format_compact("grand_actual_payout"),
        format_compact("grand_expected_payout"),
        with_plus_sign(variance, compact_dollars(variance)).alias("grand_variance"),
        F.format_string("%d / %d", "overpaid_count", "underpaid_count").alias(
            "overpaid_underpaid"
        ),
        "total_anomalies",
        "payout_outliers",
        "mom_spikes",
        (F.col("missing_values") + F.col("negative_sales")).alias("quality_issues"),
        "overall_status",
    )
