-- uses: incentives_by_role
SELECT role, headcount,
       '$' || CASE
           WHEN total_payout >= 1000000 THEN (total_payout * 0.000001)::DECIMAL(18, 1) || 'M'
           WHEN total_payout >= 1000 THEN (total_payout * 0.001)::DECIMAL(18, 1) || 'K'
           ELSE format('{:,}', round(total_payout)::BIGINT)
       END AS total_payout,
       replace(avg_bonus_pct::DECIMAL(9, 1) || '%', '.0%', '%') AS avg_bonus_pct
FROM incentives_by_role
