SELECT sale_id, emp_id, month, sales, correction_id
FROM (
    SELECT * FROM sales_actuals
    UNION ALL BY NAME
    SELECT * FROM sales_corrections
    WHERE sale_id IS NOT NULL AND issued_at IS NOT NULL AND change_type IN ('UPSERT', 'DELETE')
)
QUALIFY change_type IS DISTINCT FROM 'DELETE' AND 1 = row_number() OVER (
    PARTITION BY sale_id ORDER BY issued_at DESC NULLS LAST, correction_id DESC
)
