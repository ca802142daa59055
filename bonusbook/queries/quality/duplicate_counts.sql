-- uses: datasets raw_rows
WITH copies AS (
    SELECT dataset, row_id
    FROM raw_rows
    QUALIFY row_number() OVER (PARTITION BY dataset, emp_id, name, region, role, month, amount) > 1
)
SELECT dataset, count(row_id) AS duplicates
FROM datasets LEFT JOIN copies USING (dataset)
GROUP BY dataset
