-- uses: ledger
SELECT coalesce(sum(payout), 0)::DECIMAL(18, 2) AS grand_total_payout,
       coalesce(sum(sales), 0)::DECIMAL(18, 2) AS grand_total_sales,
       round_even(sum(bonus_pct) * 10 / count(*), 0) / 10 AS avg_bonus_pct,
       round_even(sum(hit_target::INT) * 1000 / count(*), 0) / 10 AS pct_above_target,
       (SELECT count(DISTINCT emp_id) FROM employees) AS total_employees,
       12::BIGINT AS months_analyzed
FROM ledger
