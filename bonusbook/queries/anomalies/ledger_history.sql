-- The ledger with each payout's predecessor and the change from it.
-- uses: ledger calendar
SELECT *,
       round_even((payout - prev_payout)::DECIMAL(30, 2) * 100000
                  / nullif(prev_payout::DECIMAL(30, 2) * 100, 0), 0) / 1000 AS mom_change
FROM (
    SELECT *, lag(payout) OVER in_order AS prev_payout
    FROM ledger LEFT JOIN calendar USING (month)
    WINDOW in_order AS (
        PARTITION BY emp_id ORDER BY month_no NULLS LAST, sale_id, target_id, emp_row
    )
)
