-- uses: invalid_entries
SELECT replace(rule, '_', ' ') AS rule,
       (row_number() OVER (PARTITION BY rule ORDER BY row_id))::INT AS position,
       count(*) OVER (PARTITION BY rule) AS rule_count,
       coalesce(emp_id, '–') AS emp_id,
       coalesce(month, '–') AS month,
       coalesce(rtrim(rtrim(sales::VARCHAR, '0'), '.'), region, role, '–') AS shown_value
FROM invalid_entries
QUALIFY position <= 5
