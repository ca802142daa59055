-- uses: calendar first_sales first_targets
SELECT emp_id, month,
       CASE WHEN sale_id IS NULL AND target_id IS NULL THEN 'NO_DATA'
            WHEN sale_id IS NULL THEN 'NO_SALE'
            WHEN target_id IS NULL THEN 'NO_TARGET'
            WHEN sales IS NULL THEN 'MISSING'
            WHEN sales < 0 THEN 'NEGATIVE' END AS reason,
       round_even(target::DECIMAL(30, 2) * 0.05, 2)::DECIMAL(18, 2) AS expected_payout
FROM (
    SELECT DISTINCT emp_id, unnest((SELECT list(month) FROM calendar)) AS month
    FROM employees
    WHERE emp_id IS NOT NULL
)
LEFT JOIN first_sales USING (emp_id, month)
LEFT JOIN first_targets USING (emp_id, month)
WHERE reason IS NOT NULL
