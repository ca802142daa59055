-- The whole ledger is worked out again for every run. The year 9999 stands for the closing run.
WITH news AS (
    SELECT *, coalesce(date_trunc('month', coalesce(issued_at, submitted_at))::DATE, '9999-01-01') AS run
    FROM (
        SELECT * FROM sales_actuals
        UNION ALL BY NAME
        SELECT * FROM sales_corrections
        WHERE sale_id IS NOT NULL AND issued_at IS NOT NULL AND change_type IN ('UPSERT', 'DELETE')
    )
), runs AS (
    SELECT DISTINCT run FROM news
), known AS (
    SELECT runs.run, sale_id, emp_id, month, sales
    FROM runs JOIN news ON news.run <= runs.run
    QUALIFY change_type IS DISTINCT FROM 'DELETE' AND 1 = row_number() OVER (
        PARTITION BY runs.run, sale_id ORDER BY issued_at DESC NULLS LAST, correction_id DESC
    )
), firsts AS (
    SELECT * FROM known
    QUALIFY row_number() OVER (PARTITION BY run, emp_id, month ORDER BY sale_id) = 1
), earned AS (
    SELECT run, emp_id,
           sum(round_even(sales::DECIMAL(30, 2) * if(sales > target, 0.10, 0.05), 2)) AS amount
    FROM firsts JOIN sales_targets USING (emp_id, month) LEFT JOIN employees USING (emp_id)
    WHERE sales >= 0
    GROUP BY run, emp_id
), balances AS (
    SELECT emp_id, run, coalesce(amount, 0)::DECIMAL(18, 2) AS earned_to_date,
           (max(coalesce(amount, 0)) OVER (PARTITION BY emp_id ORDER BY run))::DECIMAL(18, 2) AS paid
    FROM (SELECT * FROM runs, (SELECT DISTINCT emp_id FROM earned))
    LEFT JOIN earned USING (run, emp_id)
)
SELECT emp_id, nullif(run, '9999-01-01') AS run_month, earned_to_date,
       (paid - lag(paid, 1, 0) OVER in_time)::DECIMAL(18, 2) AS payment,
       paid AS paid_to_date, (paid - earned_to_date)::DECIMAL(18, 2) AS carried_debt
FROM balances
WINDOW in_time AS (PARTITION BY emp_id ORDER BY run)
QUALIFY earned_to_date <> lag(earned_to_date, 1, 0) OVER in_time
