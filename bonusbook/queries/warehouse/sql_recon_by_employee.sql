-- uses: v_reconciliation
SELECT emp_id, name, role, region,
       sum(actual_payout)::DECIMAL(18, 2) AS total_actual_payout,
       sum(expected_payout)::DECIMAL(18, 2) AS total_expected_payout,
       sum(variance)::DECIMAL(18, 2) AS total_variance,
       round(sum(variance) * 100000 / nullif(sum(expected_payout) * 100, 0)) / 10 AS variance_pct
FROM v_reconciliation
GROUP BY ALL
