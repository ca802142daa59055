-- uses: view_rows
SELECT emp_id, name, region, role, month, sales AS actual_sales, target AS target_sales,
       exact_payout::DECIMAL(18, 2) AS actual_payout,
       exact_expected::DECIMAL(18, 2) AS expected_payout,
       (exact_payout - exact_expected)::DECIMAL(18, 2) AS variance
FROM view_rows
