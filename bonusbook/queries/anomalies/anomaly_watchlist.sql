-- uses: anomaly_feed ledger
WITH years AS (
    SELECT emp_id, sum(payout) AS paid, sum(variance) AS varied FROM ledger GROUP BY emp_id
), flagged AS (
    SELECT emp_id,
           count(*) FILTER (severity = 'HIGH') AS high_count,
           count(*) FILTER (severity = 'MEDIUM') AS medium_count,
           count(*) FILTER (severity = 'LOW') AS low_count,
           count(DISTINCT month) AS flagged_months
    FROM anomaly_feed
    WHERE emp_id IS NOT NULL
    GROUP BY emp_id
)
SELECT emp_id,
       if(high_count > 0, 'HIGH', if(medium_count > 0, 'MEDIUM', 'LOW')) AS worst_severity,
       high_count, medium_count, low_count, flagged_months,
       coalesce(paid, 0)::DECIMAL(18, 2) AS total_payout,
       coalesce(varied, 0)::DECIMAL(18, 2) AS total_variance
FROM flagged LEFT JOIN years USING (emp_id)
