-- uses: v_incentive_calc
SELECT emp_id, name, role, region,
       sum(sales)::DECIMAL(18, 2) AS total_sales,
       sum(target)::DECIMAL(18, 2) AS total_target,
       sum(payout)::DECIMAL(18, 2) AS total_payout,
       round(sum(bonus_pct) * 10 / count(*)) / 10 AS avg_bonus_pct
FROM v_incentive_calc
GROUP BY ALL
