-- uses: ledger
SELECT emp_id, name, region, role, month, sales, target, bonus_pct, payout, hit_target FROM ledger
