-- The target entered first for each employee and month.
SELECT target_id, emp_id, month, target
FROM sales_targets
QUALIFY row_number() OVER (PARTITION BY emp_id, month ORDER BY target_id) = 1
