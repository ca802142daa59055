-- The payout ledger with all its columns.
-- uses: clean_sales
SELECT sale_id, target_id, emp_row, emp_id, name, region, role, month, sales, target,
       coalesce(sales > target, false) AS hit_target,
       if(hit_target, 10, 5)::DECIMAL(4, 1) AS bonus_pct,
       round_even(sales::DECIMAL(30, 2) * bonus_pct * 0.01, 2)::DECIMAL(18, 2) AS payout,
       round_even(target::DECIMAL(30, 2) * 0.05, 2)::DECIMAL(18, 2) AS expected_payout,
       (payout - expected_payout)::DECIMAL(18, 2) AS variance
FROM clean_sales
JOIN sales_targets USING (emp_id, month)
LEFT JOIN employees USING (emp_id)
