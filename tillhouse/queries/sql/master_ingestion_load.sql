-- uses: extracts, raw_from_new_extracts, sales
SELECT file_path, source_name, file_name, if(is_new, 'DONE', 'SKIPPED') AS status,
    coalesce(rows_read, 0) AS rows_read, coalesce(rows_loaded, 0) AS rows_loaded,
    coalesce(rows_read - rows_loaded, 0) AS rows_rejected, coalesce(total_sales, 0)::DECIMAL(20, 2) AS total_sales
FROM extract_files
LEFT JOIN (
    SELECT file_path, count(*) AS rows_read, count(*) FILTER (well_formed) AS rows_loaded
    FROM extract_records WHERE is_new GROUP BY ALL
) USING (file_path)
LEFT JOIN (SELECT file_path, sum(total_sales) AS total_sales FROM clean GROUP BY ALL) USING (file_path)
