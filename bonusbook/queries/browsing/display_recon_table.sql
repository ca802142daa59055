-- uses: recon_by_employee
SELECT emp_id, name, region, role,
       format('${:,}', round(total_actual_payout)::BIGINT) AS actual_payout,
       if(total_expected_payout < 0, '$-', '$')
           || format('{:,}', round(abs(total_expected_payout))::BIGINT) AS expected_payout,
       if(total_variance < 0, '$-', '+$')
           || format('{:,}', round(abs(total_variance))::BIGINT) AS variance,
       coalesce(
           if(variance_pct < 0, '', '+')
               || replace(variance_pct::DECIMAL(30, 1) || '%', '.0%', '%'),
           '–'
       ) AS variance_pct,
       status
FROM recon_by_employee
