-- uses: ledger
WITH RECURSIVE tested AS (
    SELECT sale_id, target_id, emp_row, emp_id, role, month, payout,
           0 AS round_no, 0::DOUBLE AS zscore
    FROM ledger
    WHERE role IS NOT NULL
    UNION ALL
    SELECT sale_id, target_id, emp_row, emp_id, role, month, payout, round_no + 1,
           CASE WHEN min(payout) OVER peers < max(payout) OVER peers THEN
               round_even(round(
                   1000 * (payout - avg(payout) OVER peers) / stddev_pop(payout) OVER peers, 9
               ), 0) / 1000
           END
    FROM tested
    WHERE round_no < 10 AND abs(zscore) <= 2.5
    WINDOW peers AS (PARTITION BY role)
)
SELECT * FROM tested WHERE abs(zscore) > 2.5
