-- uses: ledger calendar
SELECT month,
       sum(sales)::DECIMAL(18, 2) AS monthly_sales,
       sum(payout)::DECIMAL(18, 2) AS monthly_payout,
       count(DISTINCT emp_id) AS employees_paid,
       (row_number() OVER (ORDER BY month_no NULLS LAST, month))::INT AS position
FROM ledger LEFT JOIN calendar USING (month)
GROUP BY month, month_no
