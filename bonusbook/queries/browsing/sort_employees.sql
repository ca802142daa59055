-- English has no collation rules of its own, so it sorts as the Unicode root collation does.
-- uses: employee_years
SELECT emp_id, name, region, role, total_sales, total_payout,
       row_number() OVER (
           ORDER BY total_sales DESC, total_payout DESC, emp_id, name, region, role
       ) AS sales_position,
       row_number() OVER (
           ORDER BY name COLLATE en, total_payout DESC, emp_id, name, region, role
       ) AS name_position
FROM employee_years
