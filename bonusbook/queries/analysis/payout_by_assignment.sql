-- uses: ledger calendar
SELECT month,
       if(change.change_id IS NULL, ledger.region, change.region) AS region,
       if(change.change_id IS NULL, ledger.role, change.role) AS role,
       count(DISTINCT ledger.emp_id) AS headcount,
       sum(payout)::DECIMAL(18, 2) AS total_payout
FROM ledger
JOIN calendar USING (month)
ASOF LEFT JOIN (
    SELECT * FROM employee_changes
    WHERE change_type = 'UPSERT' AND effective_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id, effective_at ORDER BY change_id DESC) = 1
) AS change
    ON change.emp_id = ledger.emp_id
    AND make_timestamp(2025, month_no, 1, 0, 0, 0) >= change.effective_at
GROUP BY 1, 2, 3
