-- uses: raw_rows calendar
WITH failed AS (
    SELECT 'negative_sales' AS rule, * FROM raw_rows
    WHERE dataset = 'sales' AND amount < 0 AND emp_id IS NOT NULL AND month IS NOT NULL
    UNION ALL
    SELECT 'invalid_months_sales', * FROM raw_rows ANTI JOIN calendar USING (month)
    WHERE dataset = 'sales'
    UNION ALL
    SELECT 'invalid_regions', * FROM raw_rows
    WHERE dataset = 'employees' AND (region IN ('North', 'South', 'East', 'West')) IS NOT TRUE
    UNION ALL
    SELECT 'invalid_roles', * FROM raw_rows
    WHERE dataset = 'employees' AND (role IN ('SDR', 'AE', 'Manager')) IS NOT TRUE
)
SELECT rule, row_id, emp_id, name, region, role, month, amount AS sales FROM failed
