-- uses: datasets null_cells
SELECT dataset, column_name, count(row_id) AS missing,
       (sum(count(row_id)) OVER (PARTITION BY dataset))::BIGINT AS total_missing
FROM datasets LEFT JOIN null_cells USING (dataset)
GROUP BY dataset, column_name
