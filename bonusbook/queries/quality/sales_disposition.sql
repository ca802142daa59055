-- uses: first_sales ledger
WITH paid AS (
    SELECT sale_id, sum(payout) AS payout, count(emp_row) AS master_rows
    FROM ledger
    GROUP BY sale_id
)
SELECT sale.sale_id, sale.emp_id, sale.month, sale.sales, kept.sale_id AS first_sale_id,
       CASE WHEN sale.emp_id IS NULL OR sale.month IS NULL THEN 'NO_KEY'
            WHEN sale.sale_id <> kept.sale_id
                THEN if(sale.sales IS NOT DISTINCT FROM kept.sales, 'COPY', 'CONFLICT')
            WHEN sale.sales IS NULL THEN 'MISSING'
            WHEN sale.sales < 0 THEN 'NEGATIVE'
            WHEN paid.sale_id IS NULL THEN 'NO_TARGET'
            WHEN master_rows = 0 THEN 'PAID_UNKNOWN_EMPLOYEE'
            ELSE 'PAID' END AS outcome,
       coalesce(payout, 0)::DECIMAL(18, 2) AS payout
FROM sales_actuals AS sale
LEFT JOIN first_sales AS kept USING (emp_id, month)
LEFT JOIN paid ON paid.sale_id = sale.sale_id
