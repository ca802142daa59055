-- uses: stream_recon_by_month calendar
SELECT month, total_actual, total_expected, total_variance,
       (row_number() OVER (ORDER BY month_no NULLS FIRST, month))::INT AS position
FROM stream_recon_by_month LEFT JOIN calendar USING (month)
