-- uses: report_figures
SELECT total_employees, grand_total_payout, avg_bonus_pct, pct_above_target,
       total_missing_values, total_duplicate_rows, total_invalid_entries,
       grand_variance, overpaid_count, underpaid_count, total_anomalies, high_count
FROM report_figures
