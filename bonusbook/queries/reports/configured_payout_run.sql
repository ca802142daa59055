-- uses: ledger
WITH master AS (
    SELECT *, ((region IN ('North', 'South', 'East', 'West', 'Central')) IS NOT TRUE)::INT
            + ((role IN ('SDR', 'AE', 'Manager', 'Trainee')) IS NOT TRUE)::INT AS faults
    FROM employees
), loaded AS (
    SELECT min(emp_row) AS emp_row, 1 AS is_loaded, (
        SELECT count(*) FROM sales_actuals AS sale
        WHERE sale.emp_id = master.emp_id AND month IS NOT NULL AND coalesce(sales, 0) >= 0
    ) AS n_sales
    FROM master WHERE faults = 0 AND emp_id IS NOT NULL AND name IS NOT NULL
    GROUP BY emp_id
), scored AS (
    SELECT emp_row, payout, CASE
        WHEN region IS NOT NULL AND role IS NOT NULL AND min(payout) OVER team < max(payout) OVER team
        THEN round_even(
            round(1000 * (payout - avg(payout) OVER team) / stddev_pop(payout) OVER team, 9), 0
        )
    END AS thousandths
    FROM ledger
    WINDOW team AS (PARTITION BY region, role)
), paid AS (
    SELECT emp_row, sum(payout) AS payout, count(*) FILTER (abs(thousandths) > 2500) AS outliers
    FROM scored GROUP BY emp_row
)
SELECT region, role, count(*) AS master_rows, sum(faults)::BIGINT AS invalid_entries,
       count(is_loaded) AS loaded_employees, coalesce(sum(n_sales), 0)::BIGINT AS loaded_sales,
       coalesce(sum(payout), 0)::DECIMAL(18, 2) AS total_payout,
       coalesce(sum(outliers), 0)::BIGINT AS payout_outliers
FROM master LEFT JOIN loaded USING (emp_row) LEFT JOIN paid USING (emp_row)
GROUP BY region, role
