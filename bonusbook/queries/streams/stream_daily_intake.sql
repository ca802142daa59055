-- uses: calendar
SELECT submitted_at::DATE AS submitted_on,
       count(*) AS n_rows,
       count(*) - count(sales) AS missing_amounts,
       count(*) FILTER (sales < 0) AS negative_amounts,
       count(*) - count(month_no) AS invalid_months,
       coalesce(sum(sales) FILTER (sales >= 0), 0)::DECIMAL(18, 2) AS valid_sales
FROM sales_actuals LEFT JOIN calendar USING (month)
GROUP BY submitted_on
