-- uses: calendar
SELECT sale_id, rule, emp_id, month, sales
FROM (
    SELECT *, 'missing_amount' AS rule FROM sales_actuals WHERE sales IS NULL
    UNION ALL
    SELECT *, 'negative_amount' FROM sales_actuals WHERE sales < 0
    UNION ALL
    SELECT *, 'invalid_month' FROM sales_actuals ANTI JOIN calendar USING (month)
    UNION ALL
    SELECT *, 'unknown_employee' FROM sales_actuals ANTI JOIN employees USING (emp_id)
)
