-- The sale entered first for each employee and month.
SELECT sale_id, emp_id, month, sales
FROM sales_actuals
QUALIFY row_number() OVER (PARTITION BY emp_id, month ORDER BY sale_id) = 1
