-- uses: validation_report invalid_entries
SELECT 1 AS position, 'Missing Values' AS check_name, 'sales.csv' AS dataset,
       total_missing_values AS issue_count,
       'Rows excluded from incentive calculation' AS action_taken
FROM validation_report
UNION ALL
SELECT 2, 'Duplicate Rows', 'sales.csv', total_duplicate_rows,
       'Duplicates dropped (keep first occurrence)'
FROM validation_report
UNION ALL
SELECT 3, 'Negative Sales', 'sales.csv', count(*), 'Flagged as anomaly, excluded from payout'
FROM invalid_entries WHERE rule = 'negative_sales'
UNION ALL
SELECT 4, 'Invalid Regions', 'employees.csv', count(*), 'Checked against: North/South/East/West'
FROM invalid_entries WHERE rule = 'invalid_regions'
UNION ALL
SELECT 5, 'Invalid Roles', 'employees.csv', count(*), 'Checked against: SDR/AE/Manager'
FROM invalid_entries WHERE rule = 'invalid_roles'
