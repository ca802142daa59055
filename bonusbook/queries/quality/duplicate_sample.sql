-- uses: raw_rows
WITH involved AS (
    SELECT *
    FROM raw_rows
    QUALIFY count(*) OVER (PARTITION BY dataset, emp_id, name, region, role, month, amount) > 1
)
SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY row_id))::INT AS position,
       * EXCLUDE (dataset)
FROM involved
QUALIFY position <= 10
