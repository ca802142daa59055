-- uses: ledger
WITH priced AS (
    SELECT *, sales > target::DECIMAL(28, 2) * threshold_pct * 0.01 AS above,
           round_even(sales::DECIMAL(28, 2) * if(above, above_pct, base_pct) * 0.01, 2)
               AS under_plan
    FROM (
        SELECT *, unnest((SELECT list(plan) FROM bonus_plans AS plan), recursive := true)
        FROM ledger
    )
), years AS (
    SELECT plan_id, plan_name, region, emp_id, count(*) FILTER (above) AS above,
           sum(under_plan) AS paid, sum(under_plan) - sum(payout) AS change
    FROM priced
    GROUP BY ALL
)
SELECT plan_id, plan_name, region,
       sum(above)::BIGINT AS rows_above,
       sum(paid)::DECIMAL(18, 2) AS plan_payout,
       sum(change)::DECIMAL(18, 2) AS cost_change,
       count(*) FILTER (change > 0) AS winners,
       count(*) FILTER (change < 0) AS losers
FROM years
GROUP BY ALL
