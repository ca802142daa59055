-- uses: employee_years
SELECT * EXCLUDE (total_expected, total_variance),
       if(total_sales > total_target, 10, 5)::DOUBLE AS avg_bonus_pct
FROM employee_years
