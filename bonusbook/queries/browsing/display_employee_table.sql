-- uses: employee_years
SELECT emp_id, name, region, role,
       if(COLUMNS('total_(?:sales|target|payout)') < 0, '$-', '$')
           || format('{:,}', round(abs(COLUMNS('total_(?:sales|target|payout)')))::BIGINT),
       if(total_sales > total_target, '10%', '5%') AS bonus_pct,
       months_above || '/12' AS months_hit
FROM employee_years
