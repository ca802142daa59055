-- uses: period_change
SELECT * FROM period_change WHERE mom_change > 1.5
