-- uses: raw_tables
SELECT source_name, source_file_name, landed_rows, registry.status AS registry_status, rows_read AS declared_rows,
    nullif(rows_read, 0) - landed_rows AS row_delta,
    CASE
        WHEN file_id IS NULL THEN 'UNREGISTERED' WHEN row_delta IS NULL THEN 'NO_COUNT'
        WHEN row_delta = 0 THEN 'PASS' ELSE 'FAIL'
    END AS status
FROM (SELECT source_name, source_file_name, count(*) AS landed_rows FROM raw GROUP BY ALL)
LEFT JOIN etl_file_registry AS registry ON source_system = source_name AND file_name = source_file_name
QUALIFY row_number() OVER (PARTITION BY source_name, source_file_name ORDER BY file_id DESC) = 1
