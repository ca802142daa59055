-- Every null in a business column.
-- uses: raw_rows
SELECT dataset, row_id, 'emp_id' AS column_name FROM raw_rows WHERE emp_id IS NULL
UNION ALL
SELECT dataset, row_id, 'name' FROM raw_rows WHERE dataset = 'employees' AND name IS NULL
UNION ALL
SELECT dataset, row_id, 'region' FROM raw_rows WHERE dataset = 'employees' AND region IS NULL
UNION ALL
SELECT dataset, row_id, 'role' FROM raw_rows WHERE dataset = 'employees' AND role IS NULL
UNION ALL
SELECT dataset, row_id, 'month' FROM raw_rows WHERE dataset <> 'employees' AND month IS NULL
UNION ALL
SELECT dataset, row_id, 'sales' FROM raw_rows WHERE dataset = 'sales' AND amount IS NULL
UNION ALL
SELECT dataset, row_id, 'target' FROM raw_rows WHERE dataset = 'targets' AND amount IS NULL
