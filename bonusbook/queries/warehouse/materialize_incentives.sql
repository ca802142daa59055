-- uses: ledger
SELECT emp_id, month, sales, target, bonus_pct, payout FROM ledger
