-- The ledger's sums per fully known employee.
-- uses: ledger
SELECT emp_id, name, region, role,
       sum(sales)::DECIMAL(18, 2) AS total_sales,
       coalesce(sum(target), 0)::DECIMAL(18, 2) AS total_target,
       sum(payout)::DECIMAL(18, 2) AS total_payout,
       coalesce(sum(expected_payout), 0)::DECIMAL(18, 2) AS total_expected,
       coalesce(sum(variance), 0)::DECIMAL(18, 2) AS total_variance,
       count(*) FILTER (hit_target) AS months_above
FROM ledger
WHERE name IS NOT NULL AND region IS NOT NULL AND role IS NOT NULL
GROUP BY ALL
