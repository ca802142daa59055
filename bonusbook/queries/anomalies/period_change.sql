-- uses: ledger_history
SELECT sale_id, target_id, emp_row, emp_id, month, payout, prev_payout, mom_change
FROM ledger_history
