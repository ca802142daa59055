-- uses: report_figures
SELECT compact[1] AS grand_total_payout,
       avg_bonus_pct::DECIMAL(9, 1) || '%' AS avg_bonus_pct,
       pct_above_target::DECIMAL(9, 1) || '%' AS pct_above_target,
       total_employees,
       compact[2] AS grand_actual_payout,
       compact[3] AS grand_expected_payout,
       if(grand_variance < 0, '', '+') || compact[4] AS grand_variance,
       overpaid_count || ' / ' || underpaid_count AS overpaid_underpaid,
       total_anomalies, payout_outliers, mom_spikes,
       missing_values + negative_sales AS quality_issues,
       overall_status
FROM (
    SELECT *, [
        if(amount < 0, '$-', '$') || CASE
            WHEN abs(amount) >= 1000000 THEN (abs(amount) * 0.000001)::DECIMAL(18, 1) || 'M'
            WHEN abs(amount) >= 1000 THEN (abs(amount) * 0.001)::DECIMAL(18, 1) || 'K'
            ELSE format('{:,}', round(abs(amount))::BIGINT)
        END
        FOR amount IN [
            grand_total_payout, grand_actual_payout, grand_expected_payout, grand_variance
        ]
    ] AS compact
    FROM report_figures
)
