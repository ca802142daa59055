-- uses: ledger
SELECT role, count(DISTINCT emp_id) AS headcount,
       sum(payout)::DECIMAL(18, 2) AS total_payout,
       round_even(sum(bonus_pct) * 10 / count(*), 0) / 10 AS avg_bonus_pct
FROM ledger
WHERE role IS NOT NULL
GROUP BY role
