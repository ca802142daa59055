-- uses: group_zscore period_change
WITH labels AS (
    SELECT sale_id, arg_max(is_error, audit_id) AS is_error
    FROM sale_audits WHERE is_error IS NOT NULL GROUP BY sale_id
), scored AS (
    SELECT * FROM (
        SELECT 'PAYOUT_OUTLIER' AS detector, sale_id, max(abs(zscore)) AS score
        FROM group_zscore GROUP BY sale_id
        UNION ALL
        SELECT 'MOM_SPIKE', sale_id, max(mom_change) FROM period_change GROUP BY sale_id
    ) LEFT JOIN labels USING (sale_id)
), limits AS (
    SELECT unnest(['PAYOUT_OUTLIER', 'MOM_SPIKE']) AS detector, tenths FROM range(1, 51) AS t(tenths)
)
SELECT detector, (tenths * 0.1)::DECIMAL(4, 1) AS threshold,
       count(*) FILTER (flagged) AS flagged_sales,
       count(*) FILTER (flagged AND is_error) AS true_flags,
       count(*) FILTER (flagged AND NOT is_error) AS false_flags,
       count(*) FILTER (flagged IS NOT TRUE AND is_error) AS missed_errors,
       true_flags / nullif(true_flags + false_flags, 0) AS flag_precision,
       true_flags / nullif(true_flags + missed_errors, 0) AS flag_recall
FROM (
    SELECT *, round(score * 1000) > tenths * 100 AS flagged
    FROM limits LEFT JOIN scored USING (detector)
)
GROUP BY detector, tenths
