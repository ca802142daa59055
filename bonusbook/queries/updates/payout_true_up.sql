-- uses: ledger merge_sales_corrections
WITH corrected AS (
    SELECT * FROM merge_sales_corrections
    QUALIFY row_number() OVER (PARTITION BY emp_id, month ORDER BY sale_id) = 1
)
SELECT emp_id, month,
       coalesce(sum(before), 0)::DECIMAL(18, 2) AS old_payout,
       coalesce(sum(after), 0)::DECIMAL(18, 2) AS new_payout,
       (new_payout - old_payout)::DECIMAL(18, 2) AS adjustment
FROM (
    SELECT emp_id, month, payout AS before FROM ledger
    UNION ALL BY NAME
    SELECT emp_id, month,
           round_even(sales::DECIMAL(30, 2) * if(sales > target, 0.10, 0.05), 2) AS after
    FROM corrected
    JOIN sales_targets USING (emp_id, month)
    LEFT JOIN employees USING (emp_id)
    WHERE sales >= 0
)
GROUP BY emp_id, month
HAVING adjustment <> 0
