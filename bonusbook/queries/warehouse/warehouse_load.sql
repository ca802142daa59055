-- uses: raw_rows not_null_violations check_violations
WITH faults AS (
    SELECT dataset, row_id, max(fault) AS fault
    FROM (
        SELECT dataset, row_id, 'NOT_NULL' AS fault FROM not_null_violations
        UNION ALL
        SELECT dataset, row_id, 'CHECK' FROM check_violations
    )
    GROUP BY ALL
), judged AS (
    SELECT * FROM raw_rows LEFT JOIN faults USING (dataset, row_id)
), loaded AS (
    SELECT emp_id, min(row_id) AS loaded_row
    FROM judged WHERE dataset = 'employees' AND fault IS NULL
    GROUP BY emp_id
)
SELECT dataset,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN dataset = 'employees' AND row_id > loaded_row THEN 'PRIMARY_KEY'
            WHEN loaded_row IS NULL THEN 'FOREIGN_KEY'
            ELSE 'LOADED' END AS outcome,
       count(*) AS row_count
FROM judged LEFT JOIN loaded USING (emp_id)
GROUP BY ALL
