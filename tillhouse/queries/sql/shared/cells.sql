-- One row per value of every source column, raw and clean, as text.
source_columns AS (
    SELECT * FROM (
        SELECT 'offline' AS source_name, column_name FROM (DESCRIBE offline_raw)
        UNION ALL SELECT 'online', column_name FROM (DESCRIBE online_raw)
    )
    WHERE column_name NOT IN ('insert_dt', 'batch_id', 'load_type', 'source_file_name', 'load_dts', 'source_row_num')
),
raw_cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::TEXT FROM raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_name, batch_id, source_row_num))))
),
clean_cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::TEXT FROM typed)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_name, batch_id, source_row_num))))
)
