-- The summaries of the four reports in one row.
-- uses: incentive_report validation_report reconciliation_report anomaly_report
SELECT *
FROM incentive_report
POSITIONAL JOIN validation_report
POSITIONAL JOIN reconciliation_report
POSITIONAL JOIN anomaly_report
