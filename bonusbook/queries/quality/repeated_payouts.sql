-- uses: ledger
SELECT sale_id, emp_id, month, sales,
       count(DISTINCT target_id) AS target_rows,
       count(DISTINCT emp_row) AS master_rows,
       sum(payout)::DECIMAL(18, 2) AS ledger_payout,
       first(payout ORDER BY target_id) AS single_payout,
       (ledger_payout - single_payout)::DECIMAL(18, 2) AS excess
FROM ledger
GROUP BY sale_id, emp_id, month, sales
HAVING count(*) > 1
