-- uses: null_cells duplicate_counts invalid_entries
SELECT *,
       if(total_missing_values + total_duplicate_rows + total_invalid_entries > 0,
          'ISSUES FOUND', 'CLEAN') AS overall_status
FROM (
    SELECT (SELECT count(*) FROM null_cells) AS total_missing_values,
           (SELECT sum(duplicates)::BIGINT FROM duplicate_counts) AS total_duplicate_rows,
           (SELECT count(*) FROM invalid_entries) AS total_invalid_entries
)
