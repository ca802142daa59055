-- uses: employee_years
SELECT emp_id, name, region, role,
       total_payout AS total_actual_payout, total_expected AS total_expected_payout, total_variance,
       round_even(total_variance::DECIMAL(30, 2) * 100000
                  / nullif(total_expected::DECIMAL(30, 2) * 100, 0), 0) / 10 AS variance_pct,
       if(total_variance > 0, 'OVERPAID', 'UNDERPAID') AS status
FROM employee_years
