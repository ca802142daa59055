-- uses: employee_years
SELECT coalesce(sum(total_payout), 0)::DECIMAL(18, 2) AS grand_actual_payout,
       coalesce(sum(total_expected), 0)::DECIMAL(18, 2) AS grand_expected_payout,
       coalesce(sum(total_variance), 0)::DECIMAL(18, 2) AS grand_variance,
       count(*) FILTER (total_variance > 0) AS overpaid_count,
       count(*) FILTER (total_variance < 0) AS underpaid_count,
       count(*) FILTER (total_variance = 0) AS exact_count
FROM employee_years
