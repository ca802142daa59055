-- uses: employee_years
SELECT *
FROM (
    SELECT unnest(['aE', 'OUTH', 'e10', 'É', '%', '']) AS search_text,
           emp_id, name, region, role, total_payout
    FROM employee_years
)
WHERE list_bool_or(
    [contains(lower(field), lower(search_text)) FOR field IN [emp_id, name, region, role]]
)
