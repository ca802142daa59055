SELECT emp_id, name, region, role, change_id
FROM (
    SELECT * FROM employees
    UNION ALL BY NAME
    SELECT * FROM employee_changes
    WHERE effective_at IS NOT NULL AND change_type IN ('UPSERT', 'DELETE')
)
WHERE emp_id IS NOT NULL
QUALIFY change_type IS DISTINCT FROM 'DELETE' AND 1 = row_number() OVER (
    PARTITION BY emp_id ORDER BY effective_at DESC NULLS LAST, change_id DESC, emp_row
)
