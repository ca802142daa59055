-- uses: raw_rows
SELECT dataset, row_id, 'region' AS column_name, emp_id, region AS bad_text, amount AS bad_amount
FROM raw_rows WHERE region NOT IN ('North', 'South', 'East', 'West')
UNION ALL
SELECT dataset, row_id, 'role', emp_id, role, NULL
FROM raw_rows WHERE role NOT IN ('SDR', 'AE', 'Manager')
UNION ALL
SELECT dataset, row_id, 'sales', emp_id, NULL, amount
FROM raw_rows WHERE dataset = 'sales' AND amount < 0
UNION ALL
SELECT dataset, row_id, 'target', emp_id, NULL, amount
FROM raw_rows WHERE dataset = 'targets' AND amount <= 0
