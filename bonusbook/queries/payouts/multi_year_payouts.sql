WITH months AS (
    SELECT l_suppkey, date_trunc('month', l_shipdate)::DATE AS period_start,
           sum(l_extendedprice::VARCHAR::DECIMAL(18, 2))::DECIMAL(18, 2) AS sales
    FROM lineitem
    WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND abs(l_extendedprice) < 1e12
    GROUP BY ALL
), paid AS (
    SELECT now.*, before.sales AS target,
           round_even(now.sales::DECIMAL(30, 2) * if(now.sales > before.sales, 0.10, 0.05), 2)
               ::DECIMAL(18, 2) AS payout
    FROM months AS now
    JOIN months AS before
      ON before.l_suppkey = now.l_suppkey
     AND before.period_start = now.period_start - INTERVAL 12 MONTH
    WHERE now.sales >= 0
)
SELECT *, lag(payout) OVER (PARTITION BY l_suppkey ORDER BY period_start) AS prev_payout,
       coalesce(prev_payout > 0 AND payout > prev_payout::DECIMAL(30, 2) * 2.5005, false)
           AS is_spike
FROM paid
