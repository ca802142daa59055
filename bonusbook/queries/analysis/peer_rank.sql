-- uses: employee_years
SELECT emp_id, name, region, role, total_payout,
       count(*) OVER (PARTITION BY role) AS role_size,
       rank() OVER (PARTITION BY role ORDER BY total_payout DESC) AS role_rank,
       rank() OVER (PARTITION BY region, role ORDER BY total_payout DESC) AS region_role_rank,
       (rank() OVER (PARTITION BY role ORDER BY total_payout) - 1) / role_size AS share_below
FROM employee_years
