-- uses: scored_ledger
SELECT emp_id, name, region, role, month, sales, target, payout,
       'PAYOUT_OUTLIER' AS anomaly_type,
       'Z-score = ' || round_even(zscore::DECIMAL(18, 3), 2) || ' (threshold ±2.5)'
           AS anomaly_detail,
       'HIGH' AS severity
FROM scored_ledger
WHERE abs(zscore) > 2.5
