-- uses: incentives_by_employee incentives_by_region incentives_by_role incentives_by_month
-- uses: incentive_detail recon_by_employee recon_by_month anomaly_feed invalid_entries
WITH parts AS (
    SELECT 'incentives.json' AS document,
           unnest(['by_employee', 'by_region', 'by_role', 'by_month', 'detail_records']) AS part
    UNION ALL SELECT 'reconciliation.json', unnest(['by_employee', 'by_month'])
    UNION ALL SELECT 'anomalies.json',
           unnest(['PAYOUT_OUTLIER', 'MOM_SPIKE', 'MISSING_VALUE', 'NEGATIVE_SALE'])
    UNION ALL SELECT 'validation_report.json',
           unnest(['negative_sales', 'invalid_months_sales', 'invalid_regions', 'invalid_roles'])
), records(document, part, amount) AS (
    SELECT 'incentives.json', 'by_employee', total_payout FROM incentives_by_employee
    UNION ALL SELECT 'incentives.json', 'by_region', total_payout FROM incentives_by_region
    UNION ALL SELECT 'incentives.json', 'by_role', total_payout FROM incentives_by_role
    UNION ALL SELECT 'incentives.json', 'by_month', monthly_payout FROM incentives_by_month
    UNION ALL SELECT 'incentives.json', 'detail_records', payout FROM incentive_detail
    UNION ALL SELECT 'reconciliation.json', 'by_employee', total_variance FROM recon_by_employee
    UNION ALL SELECT 'reconciliation.json', 'by_month', total_variance FROM recon_by_month
    UNION ALL SELECT 'anomalies.json', anomaly_type, sales FROM anomaly_feed
    UNION ALL SELECT 'validation_report.json', rule, sales FROM invalid_entries
)
SELECT parts.document, parts.part, count(records.part) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount_total
FROM parts LEFT JOIN records ON records.document = parts.document AND records.part = parts.part
GROUP BY ALL
