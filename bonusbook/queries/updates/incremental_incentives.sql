-- uses: ledger
SELECT sale_id, target_id, emp_row, emp_id, month, sales, target, payout FROM ledger
