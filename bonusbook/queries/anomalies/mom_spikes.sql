-- uses: ledger_history
SELECT emp_id, name, region, role, month, sales, target, payout,
       'MOM_SPIKE' AS anomaly_type,
       'Month-over-Month jump = +' || (mom_change * 100)::DECIMAL(30, 1) || '% (threshold +150%)'
           AS anomaly_detail,
       'MEDIUM' AS severity
FROM ledger_history
WHERE mom_change > 1.5
