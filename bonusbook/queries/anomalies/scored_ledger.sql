-- The ledger with each payout's z-score within its role.
-- uses: ledger
SELECT *,
       CASE WHEN role IS NOT NULL AND min(payout) OVER peers < max(payout) OVER peers THEN
           round_even(
               round(1000 * (payout - avg(payout) OVER peers) / stddev_pop(payout) OVER peers, 9), 0
           ) / 1000
       END AS zscore
FROM ledger
WINDOW peers AS (PARTITION BY role)
