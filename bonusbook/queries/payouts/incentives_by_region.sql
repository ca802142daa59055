-- uses: ledger
SELECT region, count(DISTINCT emp_id) AS headcount,
       sum(sales)::DECIMAL(18, 2) AS total_sales,
       sum(payout)::DECIMAL(18, 2) AS total_payout,
       (row_number() OVER (ORDER BY sum(payout) DESC, region))::INT AS position
FROM ledger
WHERE region IS NOT NULL
GROUP BY region
