-- uses: employee_years
SELECT (row_number() OVER (ORDER BY total_payout DESC, emp_id, name, region, role))::INT
           AS position,
       emp_id, name, region, role, total_sales, total_target, total_payout
FROM employee_years
QUALIFY position <= 10
