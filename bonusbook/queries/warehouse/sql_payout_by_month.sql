-- uses: v_incentive_calc calendar
SELECT month, sum(payout)::DECIMAL(18, 2) AS monthly_payout, count(*) AS employees_paid,
       (row_number() OVER (ORDER BY month_no NULLS FIRST, month))::INT AS position
FROM v_incentive_calc LEFT JOIN calendar USING (month)
GROUP BY month, month_no
