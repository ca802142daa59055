-- uses: ledger calendar
WITH months AS (
    SELECT emp_id, month, month_no,
           sum(sales)::DECIMAL(18, 2) AS sales,
           coalesce(sum(target), 0)::DECIMAL(18, 2) AS target,
           sum(payout)::DECIMAL(18, 2) AS payout
    FROM ledger JOIN calendar USING (month)
    GROUP BY ALL
), runs AS (
    SELECT *, target > 0 AND sales > target AS above,
           month_no - row_number() OVER (PARTITION BY emp_id, above ORDER BY month_no) AS run
    FROM months
)
SELECT emp_id, month, sales, target, payout,
       (sum(sales) OVER so_far)::DECIMAL(18, 2) AS ytd_sales,
       (sum(target) OVER so_far)::DECIMAL(18, 2) AS ytd_target,
       (sum(payout) OVER so_far)::DECIMAL(18, 2) AS ytd_payout,
       if(above, row_number() OVER (PARTITION BY emp_id, above, run ORDER BY month_no), 0)::INT
           AS streak
FROM runs
WINDOW so_far AS (PARTITION BY emp_id ORDER BY month_no)
