-- uses: raw_rows
SELECT dataset, row_id, emp_id, month, amount
FROM raw_rows ANTI JOIN employees USING (emp_id)
WHERE emp_id IS NOT NULL
