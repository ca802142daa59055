-- uses: v_incentive_calc
SELECT region, count(DISTINCT emp_id) AS headcount,
       sum(sales)::DECIMAL(18, 2) AS total_sales,
       sum(target)::DECIMAL(18, 2) AS total_target,
       sum(payout)::DECIMAL(18, 2) AS total_payout,
       round(sum(bonus_pct) * 10 / count(*)) / 10 AS avg_bonus_pct,
       (row_number() OVER (ORDER BY sum(payout) DESC, region NULLS FIRST))::INT AS position
FROM v_incentive_calc
GROUP BY region
