-- uses: raw_rows
SELECT dataset, emp_id, month, count(*) AS n,
       if(emp_id IS NULL OR (month IS NULL AND dataset <> 'employees'),
          'NULL_KEY', 'REPEATED') AS violation
FROM raw_rows
GROUP BY dataset, emp_id, month
HAVING n > 1 OR violation = 'NULL_KEY'
