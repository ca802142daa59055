-- uses: ledger
SELECT role,
       least(ceil(sales::DECIMAL(30, 2) * 10000 / (target::DECIMAL(30, 2) * 100)), 201)::INT
           AS bucket,
       count(*) AS n_rows,
       sum(payout)::DECIMAL(18, 2) AS total_payout,
       count(*) / sum(count(*)) OVER (PARTITION BY role) AS share
FROM ledger
WHERE target > 0
GROUP BY role, bucket
