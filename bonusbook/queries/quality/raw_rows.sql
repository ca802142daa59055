-- The three inputs in one layout.
SELECT 'employees' AS dataset, emp_row AS row_id, emp_id, name, region, role,
       NULL::VARCHAR AS month, NULL::DECIMAL(18, 2) AS amount
FROM employees
UNION ALL
SELECT 'sales', sale_id, emp_id, NULL, NULL, NULL, month, sales FROM sales_actuals
UNION ALL
SELECT 'targets', target_id, emp_id, NULL, NULL, NULL, month, target FROM sales_targets
