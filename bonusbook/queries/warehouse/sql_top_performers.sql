-- uses: sql_payout_by_employee
SELECT (row_number() OVER best)::INT AS position, emp_id, name, role, region, total_payout
FROM sql_payout_by_employee
WINDOW best AS (
    ORDER BY total_payout DESC, emp_id, name NULLS FIRST, role NULLS FIRST, region NULLS FIRST
)
QUALIFY position <= 10
