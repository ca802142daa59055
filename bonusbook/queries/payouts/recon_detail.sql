-- uses: ledger
SELECT emp_id, name, region, role, month, sales, target,
       payout AS actual_payout, expected_payout, variance,
       round_even(variance::DECIMAL(30, 2) * 100000
                  / nullif(expected_payout::DECIMAL(30, 2) * 100, 0), 0) / 10 AS variance_pct
FROM ledger
