SELECT emp_id, name, region, role, month, sales,
       NULL::DECIMAL(18, 2) AS target,
       0::DECIMAL(18, 2) AS payout,
       if(sales IS NULL, 'MISSING_VALUE', 'NEGATIVE_SALE') AS anomaly_type,
       if(sales IS NULL, 'Sales value is NULL/missing',
          format('Invalid sales = $-{:,}', round_even(-sales, 0)::BIGINT)) AS anomaly_detail,
       if(sales IS NULL, 'LOW', 'HIGH') AS severity
FROM sales_actuals LEFT JOIN employees USING (emp_id)
WHERE sales IS NULL OR (sales < 0 AND emp_id IS NOT NULL AND month IS NOT NULL)
