SELECT emp_id, month, count(*) AS n_rows,
       count(DISTINCT sales) + max((sales IS NULL)::INT) AS n_amounts,
       first(sales ORDER BY sale_id) AS first_sales,
       last(sales ORDER BY sale_id) FILTER (sales >= 0) AS last_valid_sales,
       (first_sales >= 0) IS NOT TRUE AND last_valid_sales IS NOT NULL AS valid_lost
FROM sales_actuals
WHERE emp_id IS NOT NULL AND month IS NOT NULL
GROUP BY emp_id, month
HAVING n_amounts > 1
