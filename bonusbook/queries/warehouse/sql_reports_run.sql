-- uses: sql_payout_by_employee sql_payout_by_region sql_payout_by_month sql_top_performers
-- uses: sql_recon_by_employee sql_recon_by_month
SELECT report, row_count, coalesce(paid, 0)::DECIMAL(18, 2) AS payout_total
FROM (
    SELECT 'sql_payout_by_employee', count(*), sum(total_payout) FROM sql_payout_by_employee
    UNION ALL
    SELECT 'sql_payout_by_region', count(*), sum(total_payout) FROM sql_payout_by_region
    UNION ALL
    SELECT 'sql_payout_by_month', count(*), sum(monthly_payout) FROM sql_payout_by_month
    UNION ALL
    SELECT 'sql_top_performers', count(*), sum(total_payout) FROM sql_top_performers
    UNION ALL
    SELECT 'sql_recon_by_employee', count(*), sum(total_actual_payout) FROM sql_recon_by_employee
    UNION ALL
    SELECT 'sql_recon_by_month', count(*), sum(total_actual) FROM sql_recon_by_month
) AS stored(report, row_count, paid)
