-- uses: raw_tables, sales, cells
SELECT source_name, column_name, count(batch_id) AS total_rows, count(*) FILTER (is_blank) AS blank_rows,
    count(*) FILTER (NOT is_blank AND is_null) AS unreadable_rows,
    if(blank_rows + unreadable_rows = 0, 'PASS', 'FAIL') AS status
FROM source_columns
LEFT JOIN (
    SELECT source_name, column_name, batch_id, coalesce(trim(raw_cells.cell, ' '), '') = '' AS is_blank,
        clean_cells.cell IS NULL AS is_null
    FROM raw_cells JOIN clean_cells USING (source_name, batch_id, source_row_num, column_name)
) USING (source_name, column_name)
GROUP BY source_name, column_name
