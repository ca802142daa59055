-- Every valid sale with each of its targets and master rows, and the amounts before rounding.
SELECT emp_id, name, region, role, month, sales, target,
       if(sales > target, 10, 5)::DECIMAL(4, 1) AS bonus_pct,
       sales::DECIMAL(30, 2) * bonus_pct * 0.01 AS exact_payout,
       target::DECIMAL(30, 2) * 0.05 AS exact_expected
FROM sales_actuals
JOIN sales_targets USING (emp_id, month)
JOIN employees USING (emp_id)
WHERE sales >= 0
