-- uses: payout_outliers mom_spikes quality_anomalies
SELECT * FROM payout_outliers
UNION ALL
SELECT * FROM mom_spikes
UNION ALL
SELECT * FROM quality_anomalies
