-- uses: raw_rows
SELECT dataset, row_id, nullif(COLUMNS(['emp_id', 'name', 'region', 'role', 'month']), ''), amount
FROM raw_rows
