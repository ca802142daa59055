-- uses: view_rows
SELECT * EXCLUDE (exact_payout, exact_expected), exact_payout::DECIMAL(18, 2) AS payout
FROM view_rows
