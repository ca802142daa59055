-- uses: anomaly_feed
SELECT count(*) AS total_anomalies,
       count(*) FILTER (anomaly_type = 'PAYOUT_OUTLIER') AS payout_outliers,
       count(*) FILTER (anomaly_type = 'MOM_SPIKE') AS mom_spikes,
       count(*) FILTER (anomaly_type = 'MISSING_VALUE') AS missing_values,
       count(*) FILTER (anomaly_type = 'NEGATIVE_SALE') AS negative_sales,
       count(*) FILTER (severity = 'HIGH') AS high_count,
       count(*) FILTER (severity = 'MEDIUM') AS medium_count,
       count(*) FILTER (severity = 'LOW') AS low_count
FROM anomaly_feed
