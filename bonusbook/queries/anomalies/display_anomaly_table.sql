-- uses: anomaly_feed
SELECT severity,
       CASE anomaly_type
           WHEN 'PAYOUT_OUTLIER' THEN 'Payout Outlier'
           WHEN 'MOM_SPIKE' THEN 'MoM Spike'
           WHEN 'MISSING_VALUE' THEN 'Missing Value'
           WHEN 'NEGATIVE_SALE' THEN 'Negative Sale'
       END AS type_label,
       coalesce(emp_id, '–') AS emp_id,
       coalesce(name, '–') AS name,
       coalesce(nullif(region, ''), '–') AS region,
       coalesce(nullif(role, ''), '–') AS role,
       coalesce(month, '–') AS month,
       coalesce(if(sales < 0, '$-', '$') || format('{:,}', round(abs(sales))::BIGINT), '—')
           AS sales,
       format('${:,}', round(payout)::BIGINT) AS payout,
       anomaly_detail
FROM anomaly_feed
