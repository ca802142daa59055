"""Anomaly detection queries for payouts and sales."""

from pyspark.sql import DataFrame, SparkSession

from bonusbook.operators import anomalies, display, ledger, pricing, scorecard, scores
from bonusbook.operators.anomalies import FLAG_COLUMNS, FLAGGED_VALUES
from bonusbook.operators.ledger import ENTRY_ID
from bonusbook.plans.staging import staged
from bonusbook.rules import DEFAULT_RULES, Rules
from bonusbook.sources.inputs import Inputs, read_inputs
from bonusbook.sources.tables import read_table


def _staged_payouts(inputs: Inputs, rules: Rules) -> DataFrame:
    entries_df = ledger.entries(inputs, rules)
    columns = dict.fromkeys(["emp_id", "role", "month", "payout", *rules.peer_columns])
    return staged(entries_df.select(*ENTRY_ID, *columns))


def group_zscore(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each payout's z-score within its peer group, which defaults to the role."""
    return scores.with_zscore(
        _staged_payouts(read_inputs(spark, data_dir), rules), rules
    )


def period_change(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each payout's relative change from the employee's previous paid month."""
    return scores.period_changes(
        anomalies.payout_history(read_inputs(spark, data_dir), rules)
    )


def payout_outliers(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag payouts that are too many standard deviations from their role's mean."""
    entries_df = ledger.entries(read_inputs(spark, data_dir), rules).select(
        *ENTRY_ID, *FLAGGED_VALUES
    )
    return anomalies.payout_outliers(staged(entries_df), rules).select(*FLAG_COLUMNS)


def mom_spikes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag payouts that spike relative to the employee's previous paid month."""
    history_df = anomalies.payout_history(read_inputs(spark, data_dir), rules)
    return anomalies.mom_spikes(history_df, rules).select(*FLAG_COLUMNS)


def quality_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw sales whose amount is missing or negative."""
    return anomalies.flag_invalid_amounts(read_inputs(spark, data_dir)).select(
        *FLAG_COLUMNS
    )


def anomaly_feed(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Combine all flags into one feed: outliers, spikes, missing amounts and negative amounts."""
    inputs = read_inputs(spark, data_dir)
    history_df = staged(anomalies.payout_history(inputs, rules))
    return anomalies.build_anomaly_feed(anomalies.all_flags(history_df, inputs, rules))


def display_anomaly_table(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Format the anomaly feed as text for export."""
    return display.anomaly_table(anomaly_feed(spark, data_dir, rules))


def anomaly_watchlist(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return flagged employees with their flag counts, annual payout and variance."""
    inputs = read_inputs(spark, data_dir)
    history_df = staged(anomalies.payout_history(inputs, rules))
    flags_df = anomalies.all_flags(history_df, inputs, rules)
    return anomalies.watchlist(flags_df, pricing.with_variance(history_df, rules))


def clipped_outliers(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find outliers masked by larger ones, using iterative sigma clipping."""
    return scores.clipped_outliers(
        _staged_payouts(read_inputs(spark, data_dir), rules), rules
    )


def detector_scorecard(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate outlier and spike detectors on errors caught vs. review effort at 50 thresholds."""
    history_df = staged(anomalies.payout_history(read_inputs(spark, data_dir), rules))
    return scorecard.detector_scorecard(
        history_df, read_table(spark, data_dir, "sale_audits"), rules
    )
