SELECT emp_id, count(*) AS est_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM sales_actuals
WHERE emp_id IS NOT NULL
GROUP BY emp_id
QUALIFY est_rows * 1000 >= total_rows
