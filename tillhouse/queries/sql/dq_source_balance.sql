-- uses: raw_tables, sales
SELECT batch_id, count(*) FILTER (source_name = 'offline') AS offline_lines,
    count(*) FILTER (source_name = 'online') AS online_lines,
    offline_lines / nullif(offline_lines + online_lines, 0) AS offline_share,
    coalesce(max(offline_files), 0) AS offline_files, coalesce(max(online_files), 0) AS online_files
FROM (SELECT DISTINCT batch_id FROM raw)
LEFT JOIN sales USING (batch_id)
LEFT JOIN (
    SELECT batch_id, count(*) FILTER (source_system = 'offline') AS offline_files,
        count(*) FILTER (source_system = 'online') AS online_files
    FROM etl_file_registry GROUP BY batch_id
) USING (batch_id)
GROUP BY batch_id
