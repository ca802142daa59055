-- uses: ledger
SELECT grouping(region) = 1 AS all_regions,
       grouping(role) = 1 AS all_roles,
       grouping(month) = 1 AS all_months,
       region, role, month,
       count(DISTINCT emp_id) AS headcount,
       sum(sales)::DECIMAL(18, 2) AS total_sales,
       sum(payout)::DECIMAL(18, 2) AS total_payout,
       coalesce(sum(variance), 0)::DECIMAL(18, 2) AS total_variance
FROM ledger
GROUP BY CUBE (region, role, month)
HAVING count(*) > 0
