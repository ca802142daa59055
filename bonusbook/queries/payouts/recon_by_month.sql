-- uses: ledger calendar
SELECT month,
       sum(payout)::DECIMAL(18, 2) AS total_actual,
       coalesce(sum(expected_payout), 0)::DECIMAL(18, 2) AS total_expected,
       coalesce(sum(variance), 0)::DECIMAL(18, 2) AS total_variance,
       (row_number() OVER (ORDER BY month_no NULLS LAST, month))::INT AS position
FROM ledger LEFT JOIN calendar USING (month)
GROUP BY month, month_no
