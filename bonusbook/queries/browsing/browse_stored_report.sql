-- uses: incentives_by_employee
WITH years AS (
    SELECT *, row_number() OVER (ORDER BY total_payout DESC, emp_id, name, region, role) AS place,
           lower(concat_ws('|', emp_id, name, region, role)) AS searched
    FROM incentives_by_employee
)
SELECT * EXCLUDE (place, searched)
FROM (
    SELECT 'top_ten' AS request, place AS position, * FROM years WHERE place <= 10
    UNION ALL
    SELECT 'south_by_name', row_number() OVER (ORDER BY name COLLATE en DESC, place), *
    FROM years WHERE contains(searched, 'south')
    UNION ALL
    SELECT 'managers_by_target', row_number() OVER (ORDER BY total_target, place), *
    FROM years WHERE contains(searched, 'manager')
    UNION ALL
    SELECT 'all_by_rate', row_number() OVER (ORDER BY avg_bonus_pct, place), * FROM years
)
