-- uses: scored_ledger
SELECT sale_id, target_id, emp_row, emp_id, role, month, payout, zscore FROM scored_ledger
