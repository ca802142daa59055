-- Bisects the uplift of each region, pricing the whole region again at every step.
-- uses: ledger
WITH RECURSIVE regions AS (
    SELECT region, sum(payout)::DECIMAL(18, 2) AS current_payout,
           round_even(sum(payout) * 0.9, 2)::DECIMAL(18, 2) AS budget
    FROM ledger
    WHERE region IS NOT NULL
    GROUP BY region
), months AS (
    SELECT region, sales::DECIMAL(30, 2) AS sales, target::DECIMAL(30, 2) AS target, hit_target
    FROM ledger
), search AS (
    SELECT region, budget, 0 AS low, 10001 AS high FROM regions
    UNION ALL
    SELECT region, budget, if(cost <= budget, low, middle + 1), if(cost <= budget, middle, high)
    FROM (
        SELECT region, budget, low, high, middle,
               sum(round_even(sales * if(sales * 10000 > target * (10000 + middle), 0.10, 0.05), 2))
                   AS cost
        FROM (SELECT *, (low + high) // 2 AS middle FROM search WHERE low < high)
        JOIN months USING (region)
        GROUP BY ALL
    )
), found AS (
    SELECT region, low AS uplift_bp,
           sum(round_even(sales * if(sales * 10000 > target * (10000 + low), 0.10, 0.05), 2))
               ::DECIMAL(18, 2) AS new_payout,
           count(*) FILTER (hit_target AND sales * 10000 <= target * (10000 + low)) AS rows_demoted
    FROM search JOIN months USING (region)
    WHERE low = high AND low <= 10000
    GROUP BY ALL
)
SELECT * FROM regions LEFT JOIN found USING (region)
