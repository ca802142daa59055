-- uses: ledger v_incentive_calc
SELECT emp_id,
       count(in_ledger) AS ledger_rows,
       count(in_view) AS view_rows,
       coalesce(sum(in_ledger), 0)::DECIMAL(18, 2) AS ledger_payout,
       coalesce(sum(in_view), 0)::DECIMAL(18, 2) AS view_payout,
       (view_payout - ledger_payout)::DECIMAL(18, 2) AS gap
FROM (
    SELECT emp_id, payout AS in_ledger FROM ledger
    UNION ALL BY NAME
    SELECT emp_id, payout AS in_view FROM v_incentive_calc
)
GROUP BY emp_id
HAVING gap <> 0 OR ledger_rows <> view_rows
