WITH states AS (
    SELECT emp_id, true AS present, name, region, role
    FROM employees WHERE emp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY emp_row) = 1
    UNION ALL BY NAME
    SELECT emp_id, change_type = 'UPSERT' AS present, name, region, role,
           effective_at AS valid_from, change_id
    FROM employee_changes
    WHERE emp_id IS NOT NULL AND effective_at IS NOT NULL AND change_type IN ('UPSERT', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY emp_id, effective_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY emp_id ORDER BY valid_from NULLS FIRST)
    QUALIFY NOT present OR lag(present) OVER in_time IS NOT TRUE
        OR name IS DISTINCT FROM lag(name) OVER in_time
        OR region IS DISTINCT FROM lag(region) OVER in_time
        OR role IS DISTINCT FROM lag(role) OVER in_time
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY emp_id ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM turns
)
SELECT emp_id,
       (row_number() OVER (PARTITION BY emp_id ORDER BY valid_from NULLS FIRST))::INT AS version,
       name, region, role, valid_from, valid_to, change_id
FROM periods WHERE present
