-- The waiting extracts, their records, and the well-formed ones under the raw tables' column names.
extract_files AS (
    SELECT *,
        file_path = min(file_path) OVER (PARTITION BY file_name)
        AND NOT EXISTS (
            SELECT 1 FROM etl_file_registry AS registry
            WHERE registry.status = 'DONE'
                AND registry.source_system = offered.source_name AND registry.file_name = offered.file_name
        ) AS is_new
    FROM (
        SELECT DISTINCT file_path,
            string_split(file_path, '/')[-1] AS file_name,
            if(ends_with(file_path, '_off.csv'), 'offline', 'online') AS source_name
        FROM extract_lines
        WHERE ends_with(file_path, '_off.csv') OR ends_with(file_path, '_on.csv')
    ) AS offered
),
extract_records AS (
    SELECT file_path, file_name, source_name, is_new, line_no,
        [
            nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS f,
        regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+')
            AND len(f) = if(source_name = 'offline', 44, 45) AS well_formed
    FROM extract_lines JOIN extract_files USING (file_path)
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
),
extract_fields AS (
    SELECT source_name, is_new, file_path, file_name AS source_file_name, line_no - 1 AS source_row_num,
        f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12], f[13], f[14], f[15],
        f[16], f[17], f[18], f[19], f[20], f[21], f[22], f[23], f[24], f[25], f[26], f[27], f[28], f[29], f[30],
        f[31], f[32], f[33], f[34], f[35], f[36], f[37], f[38], f[39], f[40], f[41], f[42], f[43], f[44],
        f[45] AS last_online_field
    FROM extract_records WHERE well_formed
),
offline_extract_rows AS (
    SELECT '' AS source_name, true AS is_new, '' AS file_path, source_file_name, source_row_num,
        * EXCLUDE (insert_dt, batch_id, load_type, source_file_name, load_dts, source_row_num)
    FROM offline_raw WHERE false
    UNION ALL
    SELECT * EXCLUDE (last_online_field) FROM extract_fields WHERE source_name = 'offline'
),
online_extract_rows AS (
    SELECT '' AS source_name, true AS is_new, '' AS file_path, source_file_name, source_row_num,
        * EXCLUDE (insert_dt, batch_id, load_type, source_file_name, load_dts, source_row_num)
    FROM online_raw WHERE false
    UNION ALL
    SELECT * FROM extract_fields WHERE source_name = 'online'
),
extract_rows AS (
    SELECT *, 1 AS batch_id, 'BULK' AS load_type
    FROM (SELECT * FROM offline_extract_rows UNION ALL BY NAME SELECT * FROM online_extract_rows)
)
