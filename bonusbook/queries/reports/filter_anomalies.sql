-- uses: anomaly_feed
SELECT * FROM anomaly_feed WHERE severity = 'HIGH'
