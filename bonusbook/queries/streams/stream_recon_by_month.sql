-- uses: v_reconciliation
SELECT month, count(*) AS n_rows,
       sum(actual_payout)::DECIMAL(18, 2) AS total_actual,
       sum(expected_payout)::DECIMAL(18, 2) AS total_expected,
       sum(variance)::DECIMAL(18, 2) AS total_variance
FROM v_reconciliation
GROUP BY month
